"""Cluster codes into peer groups by return behaviour instead of declared fund type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, stddev_samp

from yieldmill.analytics.benchmarks import MIN_MONTHS
from yieldmill.functions.numbers import clip
from yieldmill.history.closes import read_monthly_returns
from yieldmill.history.series import CODE_KEY
from yieldmill.plans.lineage import materialize_and_count

# Monthly returns are clipped to this magnitude, so that one mistyped value does not form its own cluster.
MAX_MONTHLY_RETURN = 0.25
SEED = 7


def cluster_by_risk(returns: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Run k-means on each code's mean monthly return and volatility, both scaled to unit variance."""
    clipped_ret = clip(col("ret"), MAX_MONTHLY_RETURN)
    profiles = returns.groupBy(*CODE_KEY).agg(
        count("*").alias("n_months"),
        avg(clipped_ret).alias("mean_ret"),
        stddev_samp(clipped_ret).alias("volatility"),
    )
    profiles, n_codes = materialize_and_count(
        profiles.filter(col("n_months") >= MIN_MONTHS).drop("n_months")
    )
    if n_codes < 2:
        return profiles.withColumn("cluster_id", lit(0))
    vectors = VectorAssembler(
        inputCols=["mean_ret", "volatility"], outputCol="unscaled"
    ).transform(profiles)
    scaled = (
        StandardScaler(inputCol="unscaled", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(k=n_clusters, seed=SEED, tol=0.01, predictionCol="cluster_id").fit(
        scaled
    )
    return model.transform(scaled).select(*profiles.columns, "cluster_id")


def risk_clusters(spark: SparkSession, data_dir: str, n_clusters: int = 8) -> DataFrame:
    """Cluster codes into `n_clusters` groups with similar mean return and volatility."""
    return cluster_by_risk(read_monthly_returns(spark, data_dir), n_clusters)
