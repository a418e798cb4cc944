"""Cluster municipalities by sanitation, income and waterborne disease."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from sanimart.functions.numbers import per_100k, has_multiple_values
from sanimart.operators.joins import broadcast_if_small
from sanimart.operators.numbering import number_rows
from sanimart.operators.reshaping import overall
from sanimart.plans.diseases import filter_by_disease_flag
from sanimart.plans.panel import with_totals
from sanimart.plans.snapshots import (
    COVERAGE,
    DEVELOPMENT,
    INCOME,
    POPULATION,
    WATER,
    latest_snapshots,
)
from sanimart.sources.scratch import materialize
from sanimart.sources.warehouse import open_tables

SOCIAL_FEATURES = [COVERAGE, WATER, INCOME, DEVELOPMENT]
FEATURES = [*SOCIAL_FEATURES, "waterborne_rate"]

# k-means samples its initial centroids per partition, so derive the partition count from the
# number of points alone to keep results reproducible.
POINTS_PER_PARTITION = 100_000
# Each iteration lowers the cost, so k-means always converges, but Spark still requires a limit.
UNBOUNDED_MAX_ITER = 2**31 - 1
MAX_INITIALIZATIONS = 20


def municipality_clusters(
    spark: SparkSession, source: str, clusters: int = 5
) -> DataFrame:
    """Return each municipality's k-means cluster and its distance to the centroid.

    The features, all standardized, are the four social indicators from its latest complete snapshot
    and its waterborne admissions per 100,000. Cluster IDs ascend with mean sewage coverage.
    """
    tables = open_tables(spark, source)
    complete_df = tables.snapshots.dropna(subset=SOCIAL_FEATURES).filter(
        col(POPULATION) > 0
    )
    grouped_cases = filter_by_disease_flag(
        tables.admissions, tables.diseases, "waterborne"
    ).groupBy("id_municipio")
    features_df = materialize(
        with_totals(
            latest_snapshots(complete_df), grouped_cases.count(), ["id_municipio"]
        ).select(
            "id_municipio",
            *(col(name).cast("double") for name in SOCIAL_FEATURES),
            per_100k("count", POPULATION).alias("waterborne_rate"),
        )
    )
    clustered_df = _assign_kmeans_clusters(_with_scaled_features(features_df), clusters)

    point = col("point")
    feature_indices = range(len(FEATURES))
    centroids_df = clustered_df.groupBy("group").agg(
        avg(COVERAGE).alias("mean_coverage"),
        array(*(avg(point[i]) for i in feature_indices)).alias("mean"),
    )
    ranked_centroids_df = number_rows(
        centroids_df, ["mean_coverage", "group"], "cluster_id"
    ).rows
    distance = sqrt(sum((point[i] - col("mean")[i]) ** 2 for i in feature_indices))
    return clustered_df.join(broadcast_if_small(ranked_centroids_df), "group").select(
        "id_municipio",
        "waterborne_rate",
        col("cluster_id").cast("int"),
        F.round(distance, 10).alias("distance"),
    )


def _with_scaled_features(df: DataFrame) -> DataFrame:
    """Add `point`, the features scaled to zero mean and unit variance. Constant features become 0."""

    def compute_moments(name: str) -> Column:
        stddev = when(has_multiple_values(col(name)), stddev_pop(name))
        return struct(avg(name).alias("centre"), stddev.alias("spread")).alias(name)

    def standardize(name: str) -> Column:
        moments = col("moments")[name]
        return zeroifnull((col(name) - moments.centre) / moments.spread)

    return (
        df.withColumn("moments", overall(df, struct(*map(compute_moments, FEATURES))))
        .withColumn("point", array(*map(standardize, FEATURES)))
        .drop("moments")
    )


def _assign_kmeans_clusters(df: DataFrame, num_clusters: int) -> DataFrame:
    """Add the cluster label `group`. No cluster is empty unless there are too few distinct points."""
    distinct_df = materialize(
        df.groupBy(*FEATURES, "point").agg(
            F.min("id_municipio").alias("first"), count("*").alias("weight")
        )
    )
    num_points = distinct_df.count()
    if num_points <= num_clusters:
        return df.join(
            broadcast_if_small(distinct_df.selectExpr(*FEATURES, "first AS group")),
            FEATURES,
        )

    features = array_to_vector(col("point"))
    num_partitions = num_points // POINTS_PER_PARTITION + 1
    train_df = distinct_df.repartition(num_partitions, "first").sortWithinPartitions(
        "first"
    )
    estimator = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="group",
        maxIter=UNBOUNDED_MAX_ITER,
        tol=1e-9,
    )
    for seed in range(MAX_INITIALIZATIONS):
        model = estimator.setSeed(seed).fit(train_df.withColumn("features", features))
        if all(model.summary.clusterSizes):
            clustered_df = model.transform(df.withColumn("features", features))
            return materialize(clustered_df.drop("features"))
    raise ArithmeticError(
        f"k-means left a cluster empty in each of {MAX_INITIALIZATIONS} starts."
    )
