"""Outbreak detection with the space-time permutation scan statistic (Kulldorff et al., 2005).

A candidate is a map cell, alone or with its eight neighbours, over a date range. Assuming location and day are
independent, its expected count is the location's total times the date range's share of all incidents. A location
that is always busy, or a day that is busy everywhere, is therefore not an outbreak.

Significance testing needs no Monte Carlo simulation: by the Chernoff bound, a candidate reaches a score of s
by chance with probability at most exp(-s), which is multiplied by the number of candidates (Bonferroni
correction). The p-values are therefore conservative, and valid for the scan as a whole.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_date, with_map_cells
from blotter.functions.grids import CELLS_PER_DEGREE
from blotter.models import outbreak_scores
from blotter.models.outbreak_scores import (
    CANDIDATE_SCHEMA,
    SQUARE_CELLS,
    OutbreakScorer,
)
from blotter.plans.scratch import checkpoint
from blotter.plans.shipping import register_pickle_by_value
from blotter.sources import tables


def detect_outbreaks(
    incidents: DataFrame,
    spans: Sequence[int] = (1, 3, 7, 14, 28),
    significance: float = 0.05,
) -> DataFrame:
    """Return significant candidates that overlap no higher-scoring one, with observed and expected counts.

    ``spans`` are the window lengths to scan, in days. Duplicate reports are counted once.
    """
    events = (
        with_valid_date(with_map_cells(incidents))
        .select("dr_no", "lat", "lon", "cell_y", "cell_x", "day")
        .distinct()
    )
    by_cell_day = events.groupBy("cell_y", "cell_x", F.unix_date("day").alias("day"))
    counts = checkpoint(by_cell_day.agg(F.count("*").alias("incidents")))

    days, totals = _collect_daily_totals(counts)
    num_zones = 2 * counts.select("cell_y", "cell_x").distinct().count()
    num_tests = (
        float(num_zones * (np.ptp(days) + max(spans)) * len(spans))
        if num_zones
        else 1.0
    )
    scorer = OutbreakScorer(
        days,
        totals / totals.sum(),
        spans,
        least_score=math.log(num_tests / significance),
    )

    return _suppress_overlapping_candidates(
        _find_significant_candidates(counts, scorer)
    ).select(
        *(F.col(name).cast("int") for name in ("cell_y", "cell_x", "radius_cells")),
        ((F.col("cell_y") + 0.5) / CELLS_PER_DEGREE).alias("centre_lat"),
        ((F.col("cell_x") + 0.5) / CELLS_PER_DEGREE).alias("centre_lon"),
        F.expr("date_from_unix_date(int(day - span + 1))").alias("first_day"),
        F.expr("date_from_unix_date(int(day))").alias("last_day"),
        "crime_count",
        "expected_count",
        (F.col("crime_count") / F.col("expected_count")).alias("relative_risk"),
        "score",
        (num_tests * F.exp(-F.col("score"))).alias("p_value"),
    )


def space_time_cluster_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return locations and date ranges with statistically significant outbreaks of incidents."""
    return detect_outbreaks(tables.incidents(spark, folder))


def _collect_daily_totals(counts: DataFrame) -> np.ndarray:
    """Collect the sorted days with incidents, and their totals. The result is bounded at one row per day."""
    rows = counts.groupBy("day").sum("incidents").collect()
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 2).T


def _find_significant_candidates(
    counts: DataFrame, scorer: OutbreakScorer
) -> DataFrame:
    """Score candidates per map square, replicating each count to every square containing its cell or a neighbour.

    Sliding windows would need nine copies of every count and would re-aggregate the frame for every row.
    """
    for axis in "yx":
        first_square, last_square = (
            F.floor((F.col(f"cell_{axis}") + offset) / SQUARE_CELLS)
            for offset in (-1, 1)
        )
        counts = counts.withColumn(
            f"square_{axis}", F.explode(F.sequence(first_square, last_square))
        )
    register_pickle_by_value(outbreak_scores)
    by_square = counts.groupBy("square_y", "square_x")
    return by_square.applyInArrow(
        lambda key, table: scorer.candidates(key, table), CANDIDATE_SCHEMA
    )


def _suppress_overlapping_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidates that rank first by score on every cell and day they cover."""
    radius = F.col("radius_cells")
    score_window = Window.partitionBy("y", "x", "covered_day").orderBy(
        F.desc("score"), "span", "radius_cells", "day", "cell_y", "cell_x"
    )
    return (
        candidates.withColumn(
            "y",
            F.explode(F.sequence(F.col("cell_y") - radius, F.col("cell_y") + radius)),
        )
        .withColumn(
            "x",
            F.explode(F.sequence(F.col("cell_x") - radius, F.col("cell_x") + radius)),
        )
        .withColumn(
            "covered_day",
            F.explode(F.sequence(F.col("day") - F.col("span") + 1, "day")),
        )
        .withColumn("place", F.row_number().over(score_window))
        .groupBy(*candidates.columns)
        .agg(F.max("place").alias("worst_place"))
        .filter(F.col("worst_place") == 1)
    )
