"""Model-based quality filtering using gradient-boosted trees over text statistics.

Spark extracts features from a bounded sample of labelled texts to train the model. Each task then scores its
partition with a copy of the flattened trees. No text is shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from yieldmill.llm.boosted_trees import BoostingParams, Forest, fit_forest
from yieldmill.llm.corpus import read_documents, read_labels, sanitize_text
from yieldmill.llm.text_statistics import compute_text_statistics
from yieldmill.llm.texts import as_lists, apply_text_udf

MAX_TRAINING_ROWS = 50_000

# Dropping a good document costs more than keeping a borderline one, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3
N_FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set used for evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model on `labels_df(doc_id, quality)` using only text features, excluding the holdout set.

    Samples up to `max_rows` labelled documents by smallest id hash, so the model is independent of input
    partitioning. Null, non-binary and conflicting labels are ignored, as are labels with no matching document.
    Duplicate rows count once. If there are no labels, the model scores every text 0.5.
    """
    valid_labels_df = (
        labels_df.filter(~is_held_out())
        .select("doc_id", col("quality").cast("int"))
        .filter("quality IN (0, 1)")
    )
    consistent_labels_df = (
        valid_labels_df.join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    sampled_labels_df = consistent_labels_df.orderBy(
        xxhash64("doc_id"), "doc_id"
    ).limit(max_rows)
    training_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .withColumn(
            "features",
            apply_text_udf(
                _extract_feature_lists, pa.list_(pa.float64()), sanitize_text()
            ),
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
    )
    table = training_df.toArrow().sort_by("doc_id")
    n_features = _extract_features(pa.array([""])).shape[1]
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), n_features)
    )
    return fit_forest(features, table["quality"].to_numpy(), params)


def predict_quality(model: Forest, text: Column | str = "text") -> Column:
    """Predict the probability that a full text is high quality. Null is treated as empty, invalid UTF-8 as U+FFFD."""
    return apply_text_udf(
        lambda texts: pa.array(model.probability(_extract_features(texts))),
        pa.float64(),
        sanitize_text(text),
    )


def score_quality(
    docs: DataFrame, model: Forest, keep_from: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Add `score` and `predicted`, which is 1 if the score is at least `keep_from` and 0 otherwise."""
    scored_df = docs.withColumn("score", predict_quality(model))
    return scored_df.withColumn("predicted", (col("score") >= keep_from).cast("int"))


def keep_good(
    docs: DataFrame, model: Forest, keep_from: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to the rows that `score_quality` classifies as high quality, preserving the input schema."""
    return docs.filter(predict_quality(model) >= keep_from)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the labels and score every document. Use the `held_out` rows to evaluate its accuracy."""
    docs = read_documents(spark, data_dir)
    scored_df = score_quality(
        docs, fit_quality_model(docs, read_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    return as_lists(features.ravel(), np.arange(len(features) + 1) * features.shape[1])
