"""Deduplicate passages across the corpus using a sliding window of three lines.

Implements the rule from Raffel et al., "Exploring the Limits of Transfer Learning" (2020), using only built-in
functions. Hashes are shuffled for every window, but text is shuffled only for documents with lines to remove.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    greatest,
    inline_outer,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from yieldmill.llm.corpus import document_key, bind_once, read_documents, text_or_empty
from yieldmill.plans.bloom import bloom_might_contain
from yieldmill.plans.columns import unique_column_name
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize, materialize_and_count

WINDOW_LINES = 3

# Use two 64-bit hashes because a single hash would have collisions on a web-scale corpus.
_WINDOW_KEY = ["hash", "second_hash"]
_SPANS_TYPE = "array<struct<first_line: int, last_line: int>>"


def remove_repeated_lines(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Remove duplicate windows of `width` lines from `text` and report the removed spans.

    Lines are split on line feeds and compared exactly. Blank lines do not count towards a window, but are removed
    if they fall inside a duplicate one. The first occurrence is kept, ordered by document id (nulls last) and then
    line number. Overlapping or adjacent windows are merged into `removed_spans`, with zero-based line numbers, and
    `n_removed_lines` is their total length.

    All rows are returned. Null texts and texts with fewer than `width` lines are unchanged, and a text with all
    its lines removed becomes empty. Rows with the same id and text count as one document and get the same result.
    """
    deduped_df, spans_col = _remove_duplicate_spans(docs, width)
    n_lines = aggregate(
        spans_col,
        lit(0),
        lambda acc, span: acc + span["last_line"] - span["first_line"] + 1,
    )
    return deduped_df.withColumns(
        {"n_removed_lines": n_lines.cast("bigint"), "removed_spans": col(spans_col)}
    ).drop(spans_col)


def keep_first_passages(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate as in `remove_repeated_lines`, but add no columns and drop rows whose words were all removed."""
    deduped_df, spans_col = _remove_duplicate_spans(docs, width)
    return deduped_df.filter((size(spans_col) == 0) | _has_word(col("text"))).drop(
        spans_col
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def _remove_duplicate_spans(docs: DataFrame, width: int) -> tuple[DataFrame, str]:
    """Return the rows with deduplicated text, and the name of the added column that holds the removed spans."""
    if width < 1:
        raise ValueError(f"a window needs at least one line, not {width}")
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    duplicates_df = _find_duplicate_windows(
        materialize(_hash_line_windows(docs, width))
    )
    spans_df, n_affected = materialize_and_count(
        _merge_spans(duplicates_df).toDF(key_col, spans_col)
    )
    is_candidate = bloom_might_contain(
        spans_df.select(col(key_col)["doc_id"].alias("id")),
        n_affected,
        document_key()["doc_id"],
    )
    empty_spans = array().cast(_SPANS_TYPE)
    deduped_df = (
        docs.filter(is_candidate)
        .join(spans_df, document_key() == col(key_col), "left")
        .withColumns(
            {
                "text": _remove_spans(col("text"), col(spans_col)),
                spans_col: coalesce(spans_col, empty_spans),
            }
        )
    )
    return (
        deduped_df.drop(key_col).union(
            docs.filter(~is_candidate).withColumn(spans_col, empty_spans)
        ),
        spans_col,
    )


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per window with its document `key`, `first_line`, `last_line` and hashes."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = xxhash64(line).alias("hash"), xxhash64(lit(1), line).alias(
            "second_hash"
        )
        return when(_has_word(line), struct(line_number.alias("number"), *hashes))

    def build_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, start: Column) -> Column:
            window_lines = [lines[start + offset] for offset in range(width)]
            return struct(
                first_line["number"].alias("first_line"),
                window_lines[-1]["number"].alias("last_line"),
                *(
                    xxhash64(*(line[name] for line in window_lines)).alias(name)
                    for name in _WINDOW_KEY
                ),
            )

        return transform(
            F.slice(lines, 1, greatest(size(lines) - width + 1, lit(0))), hash_window
        )

    non_blank_lines = array_compact(transform(split(text_or_empty(), "\n"), hash_line))
    doc_windows_df = docs.select(
        document_key().alias("key"),
        bind_once(non_blank_lines, build_windows).alias("windows"),
    )
    # `inline_outer` stops Catalyst from computing the windows a second time just to check for an empty array.
    return doc_windows_df.select("key", inline_outer("windows")).filter(
        col("first_line").isNotNull()
    )


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window. Partial aggregation and a salted join handle hot keys."""
    position = struct("key", "first_line")
    repeated_df = (
        windows_df.groupBy(*_WINDOW_KEY)
        .agg(F.min(position).alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates_df = lookup_join(
        windows_df, materialize(repeated_df.drop("n")), _WINDOW_KEY
    ).filter(position != col("first"))
    # Deduplicate to avoid skew: every copy of a repeated input row would send its windows to the same task.
    return duplicates_df.select("key", "first_line", "last_line").distinct()


def _merge_spans(windows_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into sorted line spans for each document `key`."""
    window_spec = Window.partitionBy("key").orderBy("first_line")
    is_span_start = col("first_line") > lag("last_line").over(window_spec) + 1
    numbered_df = windows_df.withColumn("opens", is_span_start).withColumn(
        "span", count_if("opens").over(window_spec)
    )
    spans_df = numbered_df.groupBy("key", "span").agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")
    )
    return spans_df.groupBy("key").agg(
        sort_array(collect_list(struct("first_line", "last_line")))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        removed_indices = flatten(
            transform(
                spans, lambda span: sequence(span["first_line"], span["last_line"])
            )
        )
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(spans.isNull(), text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )


def _has_word(text: Column) -> Column:
    return text.rlike(r"\S")
