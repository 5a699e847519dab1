"""A self-exciting (Hawkes) model of near repeats, based on Mohler et al. (2011).

The daily rate of an offence in a map cell is a background rate plus excitation from each recent incident of the
same offence in that cell or an adjacent one. The background rate scales with the marginal totals of the cell, offence
and month. The triggering kernel has one weight per distance and lag band, fitted by expectation maximisation (EM).
The model runs on counts per slot (offence, cell and day), each of which depends on at most 9 x 14 earlier slots.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_date, with_map_cells
from blotter.functions.dates import absolute_month_index
from blotter.plans.joins import join_unskewed, lookup_join
from blotter.plans.literals import create_literal_table
from blotter.plans.scratch import Stored, checkpoint, store
from blotter.sources import tables


class KernelBand(NamedTuple):
    """A range of distances and day lags over which the triggering kernel is constant."""

    same_cell: bool
    first_day: int
    last_day: int

    @property
    def cell_days(self) -> int:
        """The number of (cell, day) pairs that the band covers."""
        return (1 if self.same_cell else 8) * (self.last_day - self.first_day + 1)


KERNEL_BANDS = tuple(
    KernelBand(same_cell, *days)
    for same_cell in (True, False)
    for days in ((1, 1), (2, 3), (4, 7), (8, 14))
)

_MAX_LAG_DAYS = max(band.last_day for band in KERNEL_BANDS)
_SLOT_KEYS = ["day", "cell_y", "cell_x", "crm_cd"]
# Per bucket column: the axis expression, the bucket size, and the min and max offsets that an incident affects.
_BUCKET_SPECS = {
    "box_y": ("cell_y", 4, -1, 1),
    "box_x": ("cell_x", 4, -1, 1),
    "box_day": ("unix_date(day)", 3 * _MAX_LAG_DAYS, 1, _MAX_LAG_DAYS),
}
_KERNEL_SCHEMA = "same_cell boolean, first_day int, last_day int, offspring_per_incident double, added_daily_rate double"
_TOLERANCE = 2e-4


@dataclass(frozen=True)
class ContagionModel:
    """A fitted model. ``weights`` holds the share of incidents attributed to the background, then to each band."""

    events: DataFrame
    slots: DataFrame
    weights: list[float]

    @classmethod
    def fit(cls, incidents: DataFrame, rate_digits: int = 2) -> "ContagionModel":
        """Fit the model to deduplicated incidents that have a valid date, location and offence code.

        EM iterates until the weights converge. To keep iterations cheap, log background rates are rounded to
        ``rate_digits`` decimals (about 1% precision by default) and grouped; more digits cost more.
        """
        valid_incidents = with_valid_date(
            with_map_cells(incidents.dropna(subset="crm_cd"))
        )
        events = checkpoint(
            valid_incidents.select("dr_no", "lat", "lon", *_SLOT_KEYS).distinct()
        )
        slots = checkpoint(
            _with_component_rates(
                events.groupBy(*_SLOT_KEYS).agg(F.count("*").alias("incidents"))
            )
        )
        return cls(events, slots, _fit_weights(slots, rate_digits))

    def kernel(self) -> DataFrame:
        """Return the expected offspring per incident for each band, in total and per cell-day."""
        rows = [
            (*band, weight, weight / band.cell_days)
            for band, weight in zip(KERNEL_BANDS, self.weights[1:], strict=True)
        ]
        return create_literal_table(
            self.slots.sparkSession, rows if any(self.weights) else [], _KERNEL_SCHEMA
        )

    def attribution(self) -> DataFrame:
        """Return each incident's background and triggered rates, probability of being triggered, and most likely origin."""
        background, *band_rates = _compute_weighted_rates(self.weights)
        rates = self.slots.select(
            *_SLOT_KEYS,
            background.alias("background_rate"),
            sum(band_rates).alias("triggered_rate")
        )
        probability = F.col("triggered_rate") / (
            F.col("background_rate") + F.col("triggered_rate")
        )
        return lookup_join(self.events, rates, _SLOT_KEYS).select(
            "dr_no",
            "crm_cd",
            F.col("day").alias("occurred_on"),
            "lat",
            "lon",
            "background_rate",
            "triggered_rate",
            probability.alias("triggered_probability"),
            F.when(probability > 0.5, "triggered")
            .otherwise("background")
            .alias("origin"),
            F.lit(sum(self.weights[1:])).alias("offspring_per_incident"),
        )


def near_repeat_contagion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Classify incidents as background or triggered using a fitted near-repeat model."""
    return ContagionModel.fit(tables.incidents(spark, folder)).attribution()


def near_repeat_contagion_kernel(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how much an incident raises nearby risk, by distance and lag, to help schedule follow-up patrols."""
    return ContagionModel.fit(tables.incidents(spark, folder)).kernel()


def _with_component_rates(counts: DataFrame) -> DataFrame:
    """Add ``causes``, an array of each slot's unweighted rates for the background and every kernel band."""
    stored = store(
        counts.withColumn("month", absolute_month_index("day")),
        incidents=F.sum("incidents"),
    )
    counts = stored.frame
    total = float(stored.totals["incidents"] or 1)
    slots = counts.join(_count_prior_incidents(stored), _SLOT_KEYS, "left")
    for name, keys in {
        "in_cell": ["cell_y", "cell_x"],
        "of_offence": ["crm_cd"],
        "in_month": ["month"],
    }.items():
        slots = lookup_join(
            slots,
            counts.groupBy(*keys).agg((F.sum("incidents") / total).alias(name)),
            keys,
        )
    background = (
        total
        * F.col("in_cell")
        * F.col("of_offence")
        * F.col("in_month")
        / F.dayofmonth(F.last_day("day"))
    )
    band_rates = (
        F.coalesce(F.col("forerunners")[index], F.lit(0)) / band.cell_days
        for index, band in enumerate(KERNEL_BANDS)
    )
    return slots.select(
        *_SLOT_KEYS, "incidents", F.array(background, *band_rates).alias("causes")
    )


def _count_prior_incidents(counts: Stored) -> DataFrame:
    """Count prior incidents per kernel band for each slot, omitting slots that have none.

    The self-join is keyed on buckets of a few cells and weeks, so slots per key are bounded regardless of incident volume.
    """
    earlier = counts.frame
    later = counts.frame.select(*_SLOT_KEYS)
    for name, (axis, size, min_offset, max_offset) in _BUCKET_SPECS.items():
        bucket, min_bucket, max_bucket = (
            F.floor((F.expr(axis) + offset) / size)
            for offset in (0, min_offset, max_offset)
        )
        earlier = earlier.withColumn(
            name, F.explode(F.sequence(min_bucket, max_bucket))
        )
        later = later.withColumn(name, bucket)
    earlier = earlier.withColumnsRenamed(
        {"cell_y": "from_y", "cell_x": "from_x", "day": "from_day"}
    )

    lag = F.datediff("day", "from_day")
    cell_distance = F.expr("greatest(abs(cell_y - from_y), abs(cell_x - from_x))")
    band_conditions = (
        ((cell_distance == 0) == band.same_cell)
        & lag.between(band.first_day, band.last_day)
        for band in KERNEL_BANDS
    )
    return (
        join_unskewed(
            earlier,
            counts.narrowed(later, added_columns=len(_BUCKET_SPECS)),
            [*_BUCKET_SPECS, "crm_cd"],
        )
        .filter(lag.between(1, _MAX_LAG_DAYS) & (cell_distance <= 1))
        .groupBy(*_SLOT_KEYS)
        .agg(
            F.array(
                *(
                    F.sum(F.when(condition, F.col("incidents")))
                    for condition in band_conditions
                )
            ).alias("forerunners")
        )
    )


def _fit_weights(slots: DataFrame, rate_digits: int) -> list[float]:
    """Fit the weights by EM: compute responsibilities from the weighted rates, then average them into new weights."""
    # Slots with the same rounded background rate and band rates are equivalent, so aggregate them before iterating.
    background = F.exp(F.round(F.log(F.col("causes")[0]), rate_digits))
    rounded_rates = F.array_prepend(
        F.slice("causes", 2, len(KERNEL_BANDS)), background
    ).alias("causes")
    grouped = store(
        slots.groupBy(rounded_rates).agg(F.sum("incidents").alias("incidents"))
    )
    if not grouped.rows:
        return [0.0] * (1 + len(KERNEL_BANDS))
    vectors = grouped.frame.withColumn("causes", array_to_vector("causes"))
    normalizer = Normalizer(p=1.0, inputCol="rates", outputCol="shares")
    mean_shares = Summarizer.mean(F.col("shares"), F.col("incidents"))
    weights = np.array([0.8] + [0.2 / len(KERNEL_BANDS)] * len(KERNEL_BANDS))
    while True:
        rates = ElementwiseProduct(
            scalingVec=weights, inputCol="causes", outputCol="rates"
        ).transform(vectors)
        weights, previous_weights = (
            normalizer.transform(rates).select(mean_shares).first()[0].toArray(),
            weights,
        )
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            return weights.tolist()


def _compute_weighted_rates(weights: list[float]) -> list[Column]:
    return [F.col("causes")[index] * weight for index, weight in enumerate(weights)]
