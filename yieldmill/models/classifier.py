"""Predict fund types from return behaviour, to impute missing types and flag likely mislabelled ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    atanh,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    var_pop,
)

from yieldmill.analytics.benchmarks import with_fund_type
from yieldmill.functions.dates import first_day
from yieldmill.functions.numbers import clip
from yieldmill.history.closes import compute_daily_closes
from yieldmill.history.series import CODE_KEY, filter_valid_values
from yieldmill.models.moves import MAX_DAILY_MOVE, with_peer_moves
from yieldmill.plans.lineage import materialize
from yieldmill.sources.tables import read_tables

MIN_VALUED_MONTHS = 7
HOLDOUT_MODULUS = 5
FEATURES = ("log_volatility", "market_correlation", "flat_share")

# Daily returns below this size are within the rounding precision of the quoted values.
VOLATILITY_FLOOR = 1e-4

# Each type's variance is shrunk towards the pooled variance with this many pseudo-observations, so that even a type
# with a single example has a usable variance.
PRIOR_EXAMPLES = 2
VARIANCE_FLOOR = 1e-9


def extract_behaviour_features(closes: DataFrame) -> DataFrame:
    """Compute each code's `FEATURES` from materialized daily closes. No labels are used, not even those of peers."""
    moves = with_peer_moves(closes.withColumn("market", lit("all")), "market")
    code_move, market_move = (
        col(name) / sqrt("days") for name in ("move", "peer_move")
    )
    inliers = moves.filter(F.abs(code_move) <= MAX_DAILY_MOVE)
    correlation = try_divide(
        covar_pop(code_move, market_move),
        stddev_pop(code_move) * stddev_pop(market_move),
    )
    return inliers.groupBy(*CODE_KEY).agg(
        log(avg(F.abs(code_move)) + VOLATILITY_FLOOR).alias("log_volatility"),
        atanh(clip(correlation, 0.99)).alias("market_correlation"),
        avg((code_move == 0).cast("double")).alias("flat_share"),
    )


def predict_labels(
    examples: DataFrame, label_col: str, is_training: Column
) -> DataFrame:
    """Add a `predicted` column using Gaussian naive Bayes, fitted on the `FEATURES` of the labelled training rows.

    All such rows are used, however rare their label. The model is deterministic and consists of one aggregated row
    per label. Predictions are null if there are no training rows.
    """
    examples = materialize(examples.fillna(0.0, list(FEATURES)))
    moments = (
        struct(avg(name).alias("mean"), var_pop(name).alias("variance")).alias(name)
        for name in FEATURES
    )
    training = examples.filter(is_training & col(label_col).isNotNull())
    class_stats = materialize(
        training.groupBy(col(label_col).alias("label")).agg(
            count("*").alias("n"), *moments
        )
    )

    def smooth_variance(name: str) -> Column:
        sum_squares = col("n") * col(name)["variance"]
        pooled_variance = class_stats.agg(F.sum(sum_squares) / F.sum("n")).scalar()
        variance = (sum_squares + PRIOR_EXAMPLES * pooled_variance) / (
            col("n") + PRIOR_EXAMPLES
        )
        return col(name).withField("variance", variance + VARIANCE_FLOOR)

    def score_class(stats: Column) -> Column:
        deviance = sum(
            (col(name) - stats[name]["mean"]) ** 2 / stats[name]["variance"]
            + log(stats[name]["variance"])
            for name in FEATURES
        )
        return struct(log(stats["n"]) - deviance / 2, stats["label"].alias("label"))

    model = (
        class_stats.withColumns({name: smooth_variance(name) for name in FEATURES})
        .agg(collect_list(struct("*")))
        .scalar()
    )
    predicted = array_max(transform("_model", score_class))["label"]
    return examples.withColumn("_model", model).select(
        *examples.columns, predicted.alias("predicted")
    )


def classify_codes(
    net_value: DataFrame, adjusting_factor: DataFrame, fund_archives: DataFrame
) -> DataFrame:
    """Return the `predicted_type` of every code with enough history. `held_out` codes are excluded from training."""
    positive_values = filter_valid_values(net_value).filter(col("unit_nv") > 0)
    months = positive_values.select(
        *CODE_KEY, first_day(col("end_date"), "month")
    ).distinct()
    codes = (
        months.groupBy(*CODE_KEY)
        .count()
        .filter(col("count") >= MIN_VALUED_MONTHS)
        .select(*CODE_KEY)
    )
    closes = materialize(
        compute_daily_closes(net_value, adjusting_factor).select(
            *CODE_KEY, "value_day", "prev_day", "ret"
        )
    )
    examples = with_fund_type(
        codes.join(extract_behaviour_features(closes), list(CODE_KEY), "left"),
        fund_archives,
        "left",
    )
    examples = examples.withColumn("held_out", col("inner_code") % HOLDOUT_MODULUS == 0)
    predictions = predict_labels(examples, "fund_type", ~col("held_out"))
    return predictions.select(
        *CODE_KEY, "fund_type", "held_out", col("predicted").alias("predicted_type")
    )


def fund_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's declared fund type and the type predicted from its return behaviour."""
    return classify_codes(
        *read_tables(spark, data_dir, "net_value", "adjusting_factor", "fund_archives")
    )
