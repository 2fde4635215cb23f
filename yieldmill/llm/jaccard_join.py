"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

No link is approximated or missed; the only assumption is that sets or shingles with equal 64-bit hashes are equal.
Identical sets are deduplicated first, `jaccard_sets` prunes sets that cannot match, `jaccard_links` finds the links
between the remaining candidates, and the links are resolved into connected components.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from yieldmill.llm.corpus import document_key, read_documents
from yieldmill.llm.jaccard_links import TILE_SETS, find_similarity_links
from yieldmill.llm.jaccard_sets import (
    SimilarityConfig,
    deduplicate_sets,
    rank_shingles,
    summarise,
)
from yieldmill.operators.graph import connected_components
from yieldmill.plans.bloom import bloom_might_contain
from yieldmill.plans.columns import unique_column_name
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import (
    materialize,
    materialize_and_count,
    shuffles_released,
)


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its connected component's smallest ID) and `n_links`.

    Words are split on ASCII whitespace, ignoring ASCII case. A text shorter than the shingle width yields one shingle.
    Texts that are null or have no words are never linked. Duplicate rows are linked like any other exact duplicates,
    and `component_id` is null only if every ID in the component is null.
    """
    return _cluster_documents(docs, similarity, tile_sets, count_links=True).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Keep exactly one row per `similarity_classes` component, choosing the smallest ID and preserving its columns.

    Link counts are not needed, so runtime is linear in the number of near duplicates of a text.
    """
    linked = _cluster_documents(docs, similarity, tile_sets, count_links=False).filter(
        "n_links > 0"
    )
    key_counts = linked.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    # Drop all rows of a duplicated document, then restore one, to avoid shuffling them all to a single task.
    drop_keys, n_drop_keys = materialize_and_count(
        key_counts.filter("NOT stays OR count > 1")
    )
    restore_keys = drop_keys.filter("stays")
    key_col = unique_column_name(docs, "key")

    def might_match(keys: DataFrame) -> Column:
        return bloom_might_contain(
            keys.select(col("key.doc_id").alias("id")),
            n_drop_keys,
            document_key()["doc_id"],
        )

    def join_on_key(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return df.withColumn(key_col, document_key()).join(
            keys.select(col("key").alias(key_col)), key_col, how
        )

    is_drop_candidate = might_match(drop_keys)
    retained = docs.filter(~is_drop_candidate).union(
        join_on_key(docs.filter(is_drop_candidate), drop_keys, "anti").drop(key_col)
    )
    if restore_keys.isEmpty():
        return retained
    return retained.union(
        join_on_key(docs.filter(might_match(restore_keys)), restore_keys, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using five-word shingles and a 75% similarity threshold."""
    return similarity_classes(read_documents(spark, data_dir))


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, tile_sets: int, count_links: bool
) -> DataFrame:
    """Return each row's `key`, shingle set `size`, smallest key in its component (`first`) and `n_links`."""
    with shuffles_released(docs.sparkSession):
        summaries = materialize(summarise(docs, similarity))
        sets, n_candidates = materialize_and_count(
            deduplicate_sets(docs, summaries, similarity), col("may_link")
        )
        ranked = rank_shingles(docs, sets.filter("may_link"), n_candidates, similarity)
        linked_sets = materialize(
            _summarize_linked_sets(
                sets,
                find_similarity_links(
                    ranked, similarity.percent, tile_sets, count_links
                ),
            )
        )
    return lookup_join(summaries, linked_sets, ["set_id"], "left").select(
        "key",
        "size",
        coalesce("first", "key").alias("first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _summarize_linked_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links` and the component's smallest key (`first`) for each set whose documents have links."""
    components = connected_components(
        links.select(col("set_id").alias("a"), col("partner").alias("b"))
    )
    linked = materialize(
        sets.join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("set_id", "n_links", "first", coalesce("root", "set_id").alias("root"))
    )
    min_keys = linked.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(linked.drop("first"), min_keys, ["root"], sized_by=linked).drop(
        "root"
    )
