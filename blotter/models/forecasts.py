"""Top-down forecasts for a held-out year, per booking division and per map cell.

A single division or cell has too few incidents to estimate its own trend and seasonality. Monthly totals are
therefore forecast for the whole region and allocated by each location's recent share. Forecasts use no
data from the held-out year or later.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_date, with_map_cells
from blotter.operators.ordered import with_row_index
from blotter.plans.scratch import Stored, checkpoint, store
from blotter.reports.top_months import extract_year_and_month
from blotter.sources import tables

HELD_OUT_YEAR = 2025

# Yearly decay factors: one for the regional level, and the candidates for location shares.
_LEVEL_DECAY = 0.5
_SHARE_DECAYS = (1.0, 0.9, 0.8, 0.6, 0.4, 0.2)
# Pseudo-count added to each calendar month to shrink the seasonal factors towards 1.
_SEASON_PRIOR = 50


def forecast_regional_totals(counts: DataFrame, year: int) -> list[float]:
    """Forecast the twelve monthly totals of ``year`` as a smoothed level times a seasonal factor.

    ``counts`` must have ``year``, ``month`` and ``incidents``. One total per month is collected to the driver.
    """
    month_index = F.col("year") * 12 + F.col("month") - 1
    history = (
        counts.filter(F.col("year") < year)
        .groupBy(month_index)
        .sum("incidents")
        .collect()
    )
    if not history:
        return [0.0] * 12
    observed_months, totals = np.array(history).T
    months = np.arange(observed_months.min(), year * 12)
    series = np.bincount(observed_months - months[0], totals, len(months))
    baseline = np.bincount(months % 12, minlength=12) * series.mean()
    seasonal_factors = (np.bincount(months % 12, series, 12) + _SEASON_PRIOR) / (
        baseline + _SEASON_PRIOR
    )
    weights = _LEVEL_DECAY ** ((months[-1] - months) / 12)
    return (
        seasonal_factors
        * (weights @ series)
        / (weights @ seasonal_factors[months % 12])
    ).tolist()


def estimate_location_shares(
    counts: DataFrame, keys: Sequence[str], year: int, *extra_aggs: Column
) -> Stored:
    """Return ``past_total`` and the expected ``share`` of incidents in ``year`` for each location with prior incidents.

    Past years are weighted by the decay factor that best predicts the previous year. Shares are scaled down by the
    fraction of that year's incidents at new locations. ``extra_aggs`` are additional aggregates per location.
    """

    def decayed_sum(decay: float, cutoff_year: int) -> Column:
        age = cutoff_year - 1 - F.col("year")
        return F.sum(
            F.when(age >= 0, F.col("incidents") * F.pow(decay, age)).otherwise(0.0)
        )

    decay_indices = range(len(_SHARE_DECAYS))
    locations = counts.groupBy(*keys).agg(
        _sum_incidents_where(F.col("year") < year).alias("past_total"),
        _sum_incidents_where(F.col("year") == year - 1).alias("last"),
        F.array(*(decayed_sum(decay, year - 1) for decay in _SHARE_DECAYS)).alias(
            "trial"
        ),
        F.array(*(decayed_sum(decay, year) for decay in _SHARE_DECAYS)).alias("score"),
        *extra_aggs,
    )
    last_year_total = F.col("last")
    backtest = F.col("trial")
    stored = store(
        locations.filter(F.col("past_total") > 0),
        fit=F.array(
            *(
                F.try_divide(
                    F.sum(backtest[i] * last_year_total),
                    F.sqrt(F.sum(backtest[i] * backtest[i])),
                )
                for i in decay_indices
            )
        ),
        score=F.array(*(F.sum(F.col("score")[i]) for i in decay_indices)),
        at_known_places=F.try_divide(
            F.sum(F.when(F.col("past_total") > last_year_total, last_year_total)),
            F.sum(last_year_total),
        ),
    )
    best_index = max(
        decay_indices, key=lambda i: round(stored.totals["fit"][i] or 0.0, 6)
    )
    scale = (stored.totals["at_known_places"] or 1.0) / (
        stored.totals["score"][best_index] or 1.0
    )
    shares = stored.frame.withColumn("share", F.col("score")[best_index] * scale)
    return stored.narrowed(shares.drop("last", "trial", "score"))


def forecast_monthly_totals(
    incidents: DataFrame, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Return ``actual_total`` and ``forecast_total`` for each booking division and month of ``year``."""
    valid_incidents = with_valid_date(incidents.dropna(subset="area_name"))
    counts = checkpoint(
        valid_incidents.groupBy("area_name", *extract_year_and_month()).agg(
            F.count("*").alias("incidents")
        )
    )
    month_conditions = (
        (F.col("year") == year) & (F.col("month") == month) for month in range(1, 13)
    )
    areas = estimate_location_shares(
        counts,
        ["area_name"],
        year,
        F.array(*map(_sum_incidents_where, month_conditions)).alias("actuals"),
    )
    forecast = (
        F.col("share") * F.lit(forecast_regional_totals(counts, year))[F.col("index")]
    )
    return areas.frame.select(
        "*", F.posexplode("actuals").alias("index", "actual_total")
    ).select(
        "area_name",
        (F.col("index") + 1).alias("month"),
        "actual_total",
        forecast.alias("forecast_total"),
    )


def forecast_cell_totals(
    incidents: DataFrame, year: int = HELD_OUT_YEAR, flagged_pct: int = 5
) -> DataFrame:
    """Return past, actual and forecast totals per map cell, flagging the top ``flagged_pct`` percent by forecast."""
    cell_keys = ["cell_y", "cell_x"]
    valid_incidents = with_valid_date(with_map_cells(incidents))
    counts = checkpoint(
        valid_incidents.groupBy(*cell_keys, *extract_year_and_month()).agg(
            F.count("*").alias("incidents")
        )
    )
    cells = estimate_location_shares(
        counts,
        cell_keys,
        year,
        _sum_incidents_where(F.col("year") == year).alias("actual_total"),
    )
    # Round off floating-point noise from summation order, so identical histories tie and are ordered by cell key.
    forecast = F.round(F.col("share") * sum(forecast_regional_totals(counts, year)), 6)
    ranked = with_row_index(
        cells.frame.withColumns({"forecast_total": forecast, "quietness": -forecast}),
        ["quietness", *cell_keys],
        "position",
    )
    flagged = F.col("position") * 100 < cells.rows * flagged_pct
    return ranked.select(
        *cell_keys,
        "past_total",
        "actual_total",
        "forecast_total",
        flagged.alias("flagged"),
    )


def area_monthly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each booking division's monthly incident counts for 2025 from prior years."""
    return forecast_monthly_totals(tables.incidents(spark, folder))


def hotspot_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast which map cells will have the most incidents in 2025, based on prior years."""
    return forecast_cell_totals(tables.incidents(spark, folder))


def _sum_incidents_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("incidents")).otherwise(0))
