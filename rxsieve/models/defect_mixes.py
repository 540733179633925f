"""Cluster pharmacies by defect distribution so that remediation can be planned per cluster."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsieve.functions.rules import all_not_null, has_label
from rxsieve.schema import DEFECTS
from rxsieve.session import execute_concurrently
from rxsieve.sources.tables import read_claims
from rxsieve.workspace import checkpoint

SHARE_COLUMNS = (
    "ndc_share",
    "npi_share",
    "date_share",
    "copay_share",
    "formulary_share",
)

_DISTRIBUTIONS_PER_TASK = 50_000


def pharmacy_defect_distributions(claims: DataFrame) -> DataFrame:
    """Return the defect count and each label's share for every pharmacy with labelled defects."""
    shares = [
        (F.count_if(has_label(defect)) / F.count("*")).alias(share_col)
        for defect, share_col in zip(DEFECTS, SHARE_COLUMNS)
    ]
    return (
        claims.filter(
            all_not_null("pharmacy_id") & F.col("data_quality_flag").isin(*DEFECTS)
        )
        .groupBy("pharmacy_id")
        .agg(F.count("*").alias("defect_claims"), *shares)
    )


def pharmacy_defect_clusters(
    claims: DataFrame, num_clusters: int = 5, num_runs: int = 3, seed: int = 42
) -> DataFrame:
    """Add ``cluster_no`` to :func:`pharmacy_defect_distributions`, using the best k-means run."""
    features = array_to_vector(F.array(*SHARE_COLUMNS))
    pharmacies = checkpoint(pharmacy_defect_distributions(claims))
    distributions = pharmacies.groupBy(*SHARE_COLUMNS).agg(
        F.count("*").alias("pharmacies")
    )
    num_distributions = distributions.count()
    if min(num_distributions, num_clusters) < 2:
        return pharmacies.withColumn("cluster_no", F.lit(0))

    # Random initialization depends on partitioning and row order, so make both deterministic.
    points = checkpoint(
        distributions.repartition(
            num_distributions // _DISTRIBUTIONS_PER_TASK + 1, *SHARE_COLUMNS
        )
        .sortWithinPartitions(*SHARE_COLUMNS)
        .select(features.alias("features"), "pharmacies")
    )

    def fit(run: int) -> KMeansModel:
        k = min(num_clusters, num_distributions)
        kmeans = KMeans(
            k=k, seed=seed + run, weightCol="pharmacies", initSteps=k, maxIter=300
        )
        return kmeans.fit(points)

    models = execute_concurrently(
        claims.sparkSession, [partial(fit, run) for run in range(num_runs)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    # Number clusters in centroid order so that the ids do not depend on which run is selected.
    centroids = [tuple(c) for c in best_model.clusterCenters()]
    cluster_no = F.lit([sorted(centroids).index(c) for c in centroids])[
        F.col("prediction")
    ]
    clustered = best_model.transform(pharmacies.withColumn("features", features))
    return clustered.select(*pharmacies.columns, cluster_no.alias("cluster_no"))


def run_pharmacy_defect_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pharmacies into five clusters by defect distribution."""
    return pharmacy_defect_clusters(read_claims(spark, data_dir))
