"""Unsupervised clustering of patients by alert distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from pulseloom.functions.metrics import alert_count_aggs
from pulseloom.learning.modelling import SEED, feature_vector
from pulseloom.operators.evaluation import cached
from pulseloom.operators.readings import valid_readings
from pulseloom.sources.tables import read_table
from pulseloom.storage import materialize

_ALERT_SHARE_COLUMNS = {
    f"{kind}_share": f"{kind}_alerts" for kind in ("low", "high", "critical")
}
_KMEANS_RESTARTS = 10


def cluster_by_alert_mix(readings_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on each patient's shares of readings with low, high and critical alerts.

    Produces `num_clusters` non-empty clusters, unless there are fewer distinct feature vectors.
    """
    shares = [
        (col(count_col) / col("readings")).alias(name)
        for name, count_col in _ALERT_SHARE_COLUMNS.items()
    ]
    alert_shares_df = materialize(
        valid_readings(readings_df)
        .groupBy("patient_id")
        .agg(count("*").alias("readings"), *alert_count_aggs())
        .select("patient_id", *shares),
        "alert-mixes",
    )
    k = (
        alert_shares_df.select(*_ALERT_SHARE_COLUMNS)
        .distinct()
        .limit(num_clusters)
        .count()
    )
    if k < 2:
        return alert_shares_df.withColumn("cluster_no", lit(0))

    features_df = alert_shares_df.withColumn(
        "features", feature_vector(list(_ALERT_SHARE_COLUMNS))
    )
    with cached(features_df.select("features")) as train_df:
        # Poor initialization can leave a cluster empty; if so, retry with the next seed.
        for seed in range(SEED, SEED + _KMEANS_RESTARTS):
            kmeans = KMeans(
                k=k, seed=seed, maxIter=300, tol=1e-3, predictionCol="cluster_no"
            )
            model = kmeans.fit(train_df)
            if sum(size > 0 for size in model.summary.clusterSizes) == k:
                return model.transform(features_df).drop("features")
    raise RuntimeError(f"none of {_KMEANS_RESTARTS} starts filled all {k} clusters")


def cluster_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into four clusters based only on their alert distribution."""
    return cluster_by_alert_mix(read_table(spark, data_dir, "readings"))
