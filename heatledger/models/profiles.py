"""Similarity search, clustering and anomaly detection on cycle temperature profiles."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.functions.instants import cycle_phase_index
from heatledger.functions.limits import (
    REJECTION_ALERT_THRESHOLD,
    is_within_cycle,
    midpoint,
)
from heatledger.functions.numbers import stored_sum
from heatledger.operators.cycles import join_cycles_with_salt
from heatledger.operators.neighbors import nearest_neighbors
from heatledger.operators.skew import aggregate_salted, repartition_deterministically
from heatledger.session import checkpoint

PHASES = [f"phase_{number}" for number in range(5)]
# The 99.9% quantile of the chi-squared distribution with five degrees of freedom.
ANOMALY_SCORE_THRESHOLD = 20.515
# Clustering stops once no center moves further than this.
CONVERGENCE_TOLERANCE_DEGREES = 0.002


@dataclass(frozen=True)
class Clustering:
    """Each cycle's ``cluster`` and ``distance``, and each cluster's mean profile and ``size``."""

    assignments: DataFrame
    clusters: DataFrame


def cycle_profiles(readings: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return each closed cycle's mean offset from mid-band in five equal phases, and its
    ``rejected`` flag. Cycles with an empty phase are dropped. The result is materialized.
    """
    cycles = cycles.filter("fin > inicio")
    with_phase = join_cycles_with_salt(readings, cycles).withColumn(
        "phase", F.when(is_within_cycle(), cycle_phase_index(len(PHASES)))
    )
    aggregates = {
        "middle": (F.any_value(midpoint("temperatura")), F.any_value),
        "alerts": (F.count_if("tiene_alerta"), F.sum),
    }
    for index, name in enumerate(PHASES):
        temperatures = F.when(F.col("phase") == index, F.col("temperatura"))
        aggregates[f"{name}_sum"] = (stored_sum(temperatures), F.sum)
        aggregates[f"{name}_count"] = (F.count(temperatures), F.sum)

    def mean_offset(phase: str) -> Column:
        mean = F.try_divide(f"{phase}_sum", f"{phase}_count")
        return (mean - F.col("middle")).cast("double").alias(phase)

    is_rejected = F.col("alerts") >= REJECTION_ALERT_THRESHOLD
    return checkpoint(
        aggregate_salted(with_phase, cycles, "ciclo_id", **aggregates)
        .filter(F.least(*(f"{name}_count" for name in PHASES)) > 0)
        .select("ciclo_id", *map(mean_offset, PHASES), is_rejected.alias("rejected"))
    )


def similar_cycles(profiles: DataFrame, num_neighbors: int = 5) -> DataFrame:
    """Find the nearest neighbors of each rejected cycle by profile distance."""
    points = profiles.withColumnRenamed("ciclo_id", "id")
    neighbors = nearest_neighbors(
        points, points.filter("rejected"), PHASES, num_neighbors
    )
    return neighbors.toDF("ciclo_id", "place", "similar_ciclo_id", "distance")


def cluster_profiles(profiles: DataFrame, k: int = 5, seed: int = 1) -> Clustering:
    """Cluster the profiles with k-means, using fewer clusters only if under ``k`` are distinct."""
    centers = sorted(profiles.select(PHASES).distinct().head(k + 1))
    if len(centers) > k:
        points = repartition_deterministically(profiles, "ciclo_id")
        features = array_to_vector(F.array(*PHASES)).alias("features")
        kmeans = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=300, tol=CONVERGENCE_TOLERANCE_DEGREES
        )
        centers = kmeans.fit(points.select(features)).clusterCenters()
    distances = F.array(*(_squared_distance(center) for center in centers)).cast(
        "array<double>"
    )
    labeled = profiles.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
    centroids = checkpoint(
        labeled.groupBy("cluster").agg(
            F.array(*map(F.avg, PHASES)).alias("mean_profile"),
            F.count("*").alias("size"),
        )
    )
    distance = F.sqrt(
        _squared_distance([F.col("mean_profile")[i] for i in range(len(PHASES))])
    )
    assignments = labeled.join(F.broadcast(centroids), "cluster").select(
        "ciclo_id", "cluster", distance.alias("distance")
    )
    return Clustering(assignments, centroids)


def unusual_cycles(profiles: DataFrame) -> DataFrame:
    """Score profiles by squared Mahalanobis distance from the fleet mean, or null if undefined."""
    covariances = (F.covar_samp(row, column) for row in PHASES for column in PHASES)
    num_profiles, mean, covariance = profiles.agg(
        F.count("*"), F.array(*map(F.avg, PHASES)), F.array(*covariances)
    ).first()
    score = F.lit(None).cast("double")
    if num_profiles > len(PHASES):
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.reshape(covariance, (len(PHASES), -1))
        )
        if eigenvalues[0] > max(eigenvalues[-1] * 1e-13, 1e-18):
            centered = [F.col(name) - center for name, center in zip(PHASES, mean)]
            whitened = (
                sum(value * weight for value, weight in zip(centered, weights))
                for weights in (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
            )
            score = sum(value * value for value in whitened)
    scored = profiles.select("ciclo_id", score.alias("score"))
    return scored.withColumn("unusual", F.col("score") > ANOMALY_SCORE_THRESHOLD)


def _squared_distance(center: Sequence[float | Column]) -> Column:
    return sum((F.col(name) - value) ** 2 for name, value in zip(PHASES, center))
