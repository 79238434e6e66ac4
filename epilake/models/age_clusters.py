"""Peer groups of countries and regions with a similar age structure."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from epilake.reports.age_structure import get_age_shares_by_place
from epilake.schemas import AGE_GROUPS, POPULATION_BY_AGE
from epilake.sources.feeds import read_feed
from epilake.workspace import materialize

Centres = Mapping[int, Sequence[float]]

AGE_SHARE_COLUMNS = list(AGE_GROUPS)
# Clustering has converged once at most this fraction of places would be reassigned to another cluster.
MAX_REASSIGNED_FRACTION = 0.005
# Distances below this are just floating-point error in the cluster mean.
DISTANCE_TOLERANCE = 1e-9


def age_profiles(population: DataFrame) -> DataFrame:
    """Return one row per well-formed `place_code` that has all six 2019 age shares."""
    code = col("place_code")
    return get_age_shares_by_place(population, AGE_SHARE_COLUMNS, "double").filter(
        (code != "") & ~code.contains(",")
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each place's k-means `cluster` and its Euclidean `distance` from that cluster's mean."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.select(
            "place_code", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    vectors = VectorAssembler(
        inputCols=AGE_SHARE_COLUMNS, outputCol="features"
    ).transform(profiles)
    initial_centres = (
        KMeans(k=clusters, seed=seed, maxIter=100, tol=0.01)
        .fit(vectors)
        .clusterCenters()
    )
    centres, means = refine_centres(
        profiles,
        {label: centre.tolist() for label, centre in enumerate(initial_centres)},
        clusters,
    )
    distances = [
        when(col("cluster") == label, _distance_to_centre(mean))
        for label, mean in means.items()
    ]
    assigned = profiles.withColumn("cluster", _nearest_centre(centres)["cluster"])
    return assigned.select(
        "place_code", "cluster", coalesce(*distances).alias("distance")
    )


def refine_centres(
    profiles: DataFrame, centres: Centres, clusters: int
) -> tuple[Centres, Centres]:
    """Iterate until assignments converge, and return the centres and the resulting cluster means.

    Spark's k-means tests convergence on centre movement rather than reassignments, and may leave a cluster empty.
    This reseeds an empty cluster with the farthest outlier and iterates until few places would be reassigned.
    """
    while True:
        assigned = profiles.withColumn("cluster", _nearest_centre(centres)["cluster"])
        means = {
            label: mean
            for label, *mean in assigned.groupBy("cluster")
            .avg(*AGE_SHARE_COLUMNS)
            .collect()
        }
        reassigned = assigned.withColumn("best", _nearest_centre(means))
        reassigned_fraction, max_distance, farthest_profile = reassigned.agg(
            avg((col("best.cluster") != col("cluster")).cast("int")),
            F.max("best.distance"),
            max_by(array(*AGE_SHARE_COLUMNS), "best.distance"),
        ).first()
        if (
            empty_clusters := set(range(clusters)) - means.keys()
        ) and max_distance > DISTANCE_TOLERANCE:
            means[min(empty_clusters)] = farthest_profile
        elif reassigned_fraction <= MAX_REASSIGNED_FRACTION:
            return centres, means
        centres = means


def age_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries and regions by 2019 age structure into four peer groups for comparing outcomes.

    Returns one row per place with all six age shares. Cluster labels are arbitrary; `distance` measures how
    typical a place is of its cluster.
    """
    return cluster_profiles(age_profiles(read_feed(spark, data_dir, POPULATION_BY_AGE)))


def _distance_to_centre(centre: Sequence[float]) -> Column:
    return sqrt(
        sum(
            (col(column) - value) ** 2
            for column, value in zip(AGE_SHARE_COLUMNS, centre, strict=True)
        )
    )


def _nearest_centre(centres: Centres) -> Column:
    candidates = [
        struct(
            _distance_to_centre(centre).alias("distance"), lit(label).alias("cluster")
        )
        for label, centre in centres.items()
    ]
    return array_min(array(*candidates))
