"""Cluster ships by their behaviour profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import null_if_empty
from wakeline.functions.geo import plausible_speed
from wakeline.functions.status import AT_ANCHOR, MOORED
from wakeline.operators.slicing import with_global_row_number
from wakeline.session import materialize

FEATURES = ["moored_share", "anchored_share", "cruise_speed", "n_ports"]

_PROFILES_PER_PARTITION = 100_000
_MAX_ITERATIONS = 200
_NUM_RESTARTS = 5
# Floating-point sums vary slightly between runs; rounding keeps the clustering reproducible.
_DECIMALS = 6


def build_ship_profiles(history: DataFrame) -> DataFrame:
    """Aggregate deduplicated rows per ship into moored and anchored shares, cruising speed and distinct port count."""
    is_moored, is_anchored = (
        F.col("navigational_status") == status for status in (MOORED, AT_ANCHOR)
    )
    return (
        history.filter(F.col("imo").isNotNull())
        .distinct()
        .groupBy("imo")
        .agg(
            (F.count_if(is_moored) / F.count("*")).alias("moored_share"),
            (F.count_if(is_anchored) / F.count("*")).alias("anchored_share"),
            F.coalesce(F.avg(plausible_speed(at_least=3)), F.lit(0.0)).alias(
                "cruise_speed"
            ),
            F.count_distinct(F.when(is_moored, null_if_empty("current_port"))).alias(
                "n_ports"
            ),
        )
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Add a ``cluster`` column by running k-means on features standardized to zero mean and unit variance."""
    profiles = materialize(profiles)
    feature_stats = profiles.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_cols = (
        (
            F.round((F.col(name) - mean) / stddev, _DECIMALS)
            if stddev and stddev > 10**-_DECIMALS
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    ships = profiles.withColumn("point", F.array(*scaled_cols))
    # Deduplicate identical profiles into a single weighted point.
    points = materialize(ships.groupBy("point").agg(F.count("*").alias("weight")))
    n_points = points.count()
    if n_points <= n_clusters:
        numbered_points = with_global_row_number(points, "cluster", [F.col("point")])
        ships = ships.join(
            numbered_points.select(
                "point", (F.col("cluster") - 1).cast("int").alias("cluster")
            ),
            "point",
        )
        return ships.select(*profiles.columns, "cluster")

    features = array_to_vector("point")
    sorted_points = points.repartition(
        n_points // _PROFILES_PER_PARTITION + 1, "point"
    ).sortWithinPartitions("point")
    training_df = materialize(sorted_points.withColumn("features", features))
    # An initialization occasionally leaves a cluster empty, so retry with a different seed.
    for seed in range(_NUM_RESTARTS):
        kmeans = KMeans(
            k=n_clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=0.0,
            initSteps=3,
            weightCol="weight",
        )
        model = kmeans.setPredictionCol("cluster").fit(training_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(ships.withColumn("features", features)).select(
                *profiles.columns, "cluster"
            )
    raise RuntimeError(
        f"Each of {_NUM_RESTARTS} starts left one of the {n_clusters} clusters empty; ask for fewer."
    )
