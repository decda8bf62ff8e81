"""K-means clustering of keys by their log level distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from windrow.operators.logs import LEVEL_FIELD, LEVELS, with_string_fields
from windrow.operators.records import drop_null_keys
from windrow.storage import checkpoint


def compute_level_distributions(records: DataFrame, min_records: int = 20) -> DataFrame:
    """Compute each key's ``records`` count and log level ``shares``, in ``LEVELS`` order.

    Only standard levels are counted. Keys with fewer than ``min_records`` such records are dropped.
    """
    level = col(LEVEL_FIELD)
    shares = array(*[count_if(level == name) / count("*") for name in LEVELS])
    return (
        with_string_fields(drop_null_keys(records), LEVEL_FIELD)
        .filter(level.isin(*LEVELS))
        .groupBy("msg_key")
        .agg(count("*").alias("records"), shares.alias("shares"))
        .filter(col("records") >= min_records)
    )


def cluster_level_distributions(
    distributions: DataFrame, num_clusters: int = 4, num_runs: int = 2
) -> DataFrame:
    """Add ``cluster_no`` from the lowest-cost of ``num_runs`` differently seeded k-means runs."""
    points = checkpoint(distributions).withColumn("features", array_to_vector("shares"))
    if points.isEmpty():
        return distributions.withColumn("cluster_no", lit(0))
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters, solver="row", maxIter=50, predictionCol="cluster_no"
    )
    models = [k_means.setSeed(seed).fit(points) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
