"""k-means with multiple initializations run in parallel.

A single run of Lloyd's algorithm often converges to a poor local optimum, and MLlib does one run per fit.
Here each pass over the data updates all runs together, and only cluster aggregates are collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.plans.scratch import store

_NUM_INITS = 32
# Stop iterating when the relative improvement in the best cost falls below this threshold.
_TOLERANCE = 2e-3


def with_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    output_col: str,
    sample_size: int = 2_000,
) -> DataFrame:
    """Add a cluster ID from 1 to ``k``. No cluster is empty if there are at least ``k`` distinct rows.

    Initial centres are drawn from a sample of ``sample_size`` rows. Iterations use all rows and continue
    until the cost converges.
    """
    stored = store(
        df,
        mean=F.array(*map(F.avg, features)),
        variance=sum(F.var_pop(feature) for feature in features),
    )
    if not stored.rows:
        return stored.frame.withColumn(output_col, F.lit(1))
    sample = _sample_seed_rows(
        stored.frame,
        features,
        stored.totals["mean"],
        stored.totals["variance"],
        sample_size,
    )
    rng = np.random.default_rng(0)
    centres = np.array(
        [
            _init_kmeans_plus_plus(sample, min(k, len(sample)), rng)
            for _ in range(_NUM_INITS)
        ]
    )

    best_cost, best_centres = np.inf, centres[0]
    while True:
        costs, updated_centres = _run_lloyd_iteration(stored.frame, features, centres)
        improved = costs.min() < best_cost * (1 - _TOLERANCE)
        if costs.min() < best_cost:
            best_cost = costs.min()
            best_centres = centres[costs.argmin()]
        if not improved:
            break
        centres = updated_centres
    sorted_centres = F.lit(sorted(best_centres.tolist()))
    return stored.frame.withColumn(
        output_col,
        _find_nearest_centre(features, sorted_centres, len(best_centres))["cluster"]
        + 1,
    )


def _sample_seed_rows(
    df: DataFrame,
    features: Sequence[str],
    mean: Sequence[float],
    variance: float,
    sample_size: int,
) -> np.ndarray:
    """Sample distinct rows deterministically, favouring outliers so that small, distant clusters get seeded."""
    weight = _squared_distance(features, F.lit(mean)) + (variance or 1.0)
    exponential_draw = -F.log(
        (F.shiftrightunsigned(F.xxhash64(*features), 11) + 1) / 2**53
    )
    distinct_rows = df.groupBy(*features).agg(F.sum(weight).alias("_weight"))
    return np.array(
        distinct_rows.orderBy(exponential_draw / F.col("_weight"))
        .select(*features)
        .take(sample_size)
    )


def _init_kmeans_plus_plus(
    sample: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Pick initial centres with k-means++, weighting rows by squared distance to the nearest chosen centre."""
    centres = [rng.choice(sample)]
    while len(centres) < k:
        squared_distances = (
            ((sample[:, None] - np.array(centres)) ** 2).sum(axis=2).min(axis=1)
        )
        centres.append(
            rng.choice(sample, p=squared_distances / squared_distances.sum())
        )
    return np.array(centres)


def _run_lloyd_iteration(
    df: DataFrame, features: Sequence[str], centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign rows and return each run's cost (infinite if a cluster is empty) and updated centres."""
    num_runs, k, _ = centres.shape
    exploded_runs = F.posexplode(
        F.from_json(F.lit(str(centres.tolist())), "array<array<array<double>>>")
    )
    cluster_stats = (
        df.select(*features, exploded_runs.alias("start", "centres"))
        .groupBy(
            "start", _find_nearest_centre(features, F.col("centres"), k)["cluster"]
        )
        .agg(
            F.array(*map(F.avg, features)),
            F.count("*") * sum(F.var_pop(feature) for feature in features),
        )
        .collect()
    )
    costs = np.full((num_runs, k), np.inf)
    means = centres.copy()
    for run, cluster, mean, cost in cluster_stats:
        costs[run, cluster], means[run, cluster] = cost, mean
    return costs.sum(axis=1), means


def _find_nearest_centre(features: Sequence[str], centres: Column, k: int) -> Column:
    candidates = (
        F.struct(_squared_distance(features, centres[i]), F.lit(i).alias("cluster"))
        for i in range(k)
    )
    return F.array_min(F.array(*candidates))


def _squared_distance(features: Sequence[str], centre: Column) -> Column:
    return sum(
        F.pow(F.col(feature) - centre[index], 2)
        for index, feature in enumerate(features)
    )
