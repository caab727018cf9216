"""Segment builders with k-means clustering on volume, active days and block size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.times import MIDNIGHTS
from blocktally.rules import BLOCK_THRESHOLD
from blocktally.workspace import checkpoint

DIMENSIONS = ("ln(blocks)", "active_days", "mean_tx", "mean_gas")


def builder_profiles(
    deliveries: DataFrame, threshold: int = BLOCK_THRESHOLD
) -> DataFrame:
    """Aggregate complete rows into (builder_pubkey, blocks, active_days, mean_tx, mean_gas).

    Keys with at most `threshold` complete rows have too little data to profile and are excluded.
    """
    daily_stats = (
        deliveries.dropna(
            subset=["builder_pubkey", "inserted_at", "num_tx", "gas_used"]
        )
        .groupBy("builder_pubkey", MIDNIGHTS.floor("inserted_at"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("num_tx").alias("tx"),
            F.expr("sum(double(gas_used)) AS gas"),
        )
    )
    profiles = daily_stats.groupBy("builder_pubkey").agg(
        F.sum("n_rows").alias("blocks"),
        F.count("*").alias("active_days"),
        F.expr("sum(tx) / sum(n_rows) AS mean_tx"),
        F.expr("sum(gas) / sum(n_rows) AS mean_gas"),
    )
    return profiles.filter(F.col("blocks") > threshold)


def segment_builders(deliveries: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster `builder_profiles` and add a `segment` ID, numbered from 0 by ascending volume.

    Features are scaled to unit variance so that they are weighted equally.
    """
    profiles = checkpoint(builder_profiles(deliveries))
    stddevs = profiles.selectExpr(
        *(f"stddev_pop({expr})" for expr in DIMENSIONS)
    ).first()
    scaled_features = [
        F.expr(expr) / stddev for expr, stddev in zip(DIMENSIONS, stddevs) if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))
    training_data = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=k, seed=seed, tol=0.01).fit(training_data)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    segment = F.get(F.lit(segment_ids), "prediction").alias("segment")
    return model.transform(training_data).select(*profiles.columns, segment)
