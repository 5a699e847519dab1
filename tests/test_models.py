"""Tests for model accuracy on held-out rows and on synthetic data with known ground truth."""

import math
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.domain.incidents import with_valid_coordinates
from blotter.models import forecasts, income, premises, profiles
from blotter.models.contagion import ContagionModel
from blotter.models.nowcast import nowcast
from blotter.models.outbreak_scores import OutbreakScorer
from blotter.models.outbreaks import detect_outbreaks
from blotter.sources import tables
from blotter.stations.siting import find_optimal_sites, select_new_sites
from tests import rows
from tests.comparing import assert_rows_equal

START_DATE = date(2020, 1, 1)


def test_street_classifier_meets_auc_threshold_and_is_calibrated(spark, sample_folder):
    scored = premises.street_premises_classifier(spark, sample_folder).toPandas()
    assert (
        len(scored) == tables.read_extract(spark, sample_folder, "crime_recent").count()
    )
    assert scored.street_probability.between(0, 1).all()
    labelled = scored.dropna(subset="is_street").astype({"is_street": bool})
    is_street = labelled.is_street
    ranks = labelled.street_probability.rank()
    assert (ranks[is_street].mean() - (is_street.sum() + 1) / 2) / (
        ~is_street
    ).sum() >= 0.75
    assert labelled.street_probability.mean() == pytest.approx(
        is_street.mean(), abs=0.06
    )


def test_street_classifier_has_no_target_leakage(spark, odd_folder):
    archive, recent = tables.read_extracts(spark, odd_folder).values()
    variants = [
        recent.withColumns({"premis_desc": F.lit(description)})
        for description in ("STREET", "PARK")
    ]
    scored = premises.predict_street_probabilities(
        archive, variants[0].union(variants[1])
    ).collect()
    scores_by_label = (
        [
            (row.dr_no, row.street_probability)
            for row in scored
            if row.is_street is label
        ]
        for label in (True, False)
    )
    assert_rows_equal(*scores_by_label)


def test_street_classifier_with_one_class(spark):
    incidents = rows.incidents(
        spark, [{"premis_desc": "PARK"}, {"premis_desc": "PARK"}, {"premis_desc": ""}]
    )
    assert_rows_equal(
        premises.predict_street_probabilities(incidents, incidents),
        [(None, False, 0.25)] * 2 + [(None, None, 0.25)],
    )


def test_income_regression_beats_median_baseline_without_leakage(spark, sample_folder):
    blocks = tables.blocks(spark, sample_folder)
    incomes = tables.incomes(spark, sample_folder)
    predictions = income.predict_incomes(blocks, incomes).toPandas()
    held_out = predictions[predictions.held_out].dropna()
    baseline_mae = (
        (
            held_out.median_income
            - predictions[~predictions.held_out].median_income.median()
        )
        .abs()
        .mean()
    )
    assert (
        held_out.median_income - held_out.predicted_income
    ).abs().mean() < baseline_mae
    train_only_predictions = income.predict_incomes(
        blocks, incomes.where(~F.col("zip_code").isin(list(held_out.zip_code)))
    )
    assert_rows_equal(
        train_only_predictions.select("zip_code", "predicted_income"),
        predictions[["zip_code", "predicted_income"]].to_numpy(),
    )


def test_income_predictions_are_positive_on_edge_case_tables(spark, odd_folder):
    assert all(
        0 < row.predicted_income < math.inf
        for row in income.zip_income_regression(spark, odd_folder).collect()
    )


def test_monthly_forecast_is_no_worse_than_prior_year_baseline_without_leakage(
    spark, sample_folder
):
    incidents = tables.incidents(spark, sample_folder)
    forecast = forecasts.forecast_monthly_totals(incidents).toPandas()
    prior_year_counts = dict(
        incidents.where("trim(date_occ) LIKE '2024-%'")
        .groupBy("area_name")
        .count()
        .collect()
    )
    baseline = forecast.area_name.map(prior_year_counts).fillna(0) / 12
    assert (forecast.forecast_total - forecast.actual_total).abs().sum() <= (
        baseline - forecast.actual_total
    ).abs().sum()
    train_only_forecast = forecasts.forecast_monthly_totals(
        incidents.where("date_occ NOT LIKE '%2025%'")
    ).drop("actual_total")
    assert_rows_equal(
        train_only_forecast, forecast.drop(columns="actual_total").to_numpy()
    )


def test_monthly_forecast_beats_prior_year_baseline_by_ten_percent_on_larger_tables(
    spark, sample_folder
):
    incidents = tables.incidents(spark, str(Path(sample_folder).with_name("sf0.1")))
    forecast = forecasts.forecast_monthly_totals(incidents).toPandas()
    prior_year_counts = dict(
        incidents.where("trim(date_occ) LIKE '2024-%'")
        .groupBy("area_name")
        .count()
        .collect()
    )
    baseline_error = (
        (
            forecast.area_name.map(prior_year_counts).fillna(0) / 12
            - forecast.actual_total
        )
        .abs()
        .sum()
    )
    assert forecast.actual_total.sum() > 10_000
    assert (
        forecast.forecast_total - forecast.actual_total
    ).abs().sum() <= 0.9 * baseline_error


def test_monthly_forecast_captures_seasonality(spark):
    days = [
        date(year, month, 1) for year in range(2021, 2026) for month in range(1, 13)
    ]
    records = [
        {"area_name": "A", "date_occ": day}
        for day in days
        for _ in range(300 if day.month == 7 else 100)
    ]
    forecast = forecasts.forecast_monthly_totals(
        rows.incidents(spark, [*records, {"area_name": "NEW", "date_occ": days[-1]}])
    )
    assert [
        row.forecast_total / row.actual_total for row in forecast.collect()
    ] == pytest.approx([1] * 12, abs=0.08)


def test_cell_forecast_accurately_flags_top_five_percent(spark, sample_folder):
    cells = forecasts.hotspot_forecast(spark, sample_folder).toPandas()
    top_n = math.ceil(len(cells) / 20)

    def get_top_cells(column):
        return cells.sort_values(
            [column, "cell_y", "cell_x"], ascending=[False, True, True]
        ).head(top_n)

    assert (
        cells.flagged.sum() == top_n and get_top_cells("forecast_total").flagged.all()
    )
    assert (
        cells.actual_total[cells.flagged].sum()
        >= 0.9 * get_top_cells("past_total").actual_total.sum()
    )
    assert cells.forecast_total.sum() == pytest.approx(
        cells.actual_total.sum(), rel=0.25
    )


def test_cell_forecast_tracks_moving_hotspot(spark):
    records = [
        {"lat": 1 if year < 2022 else 2, "lon": 5, "date_occ": date(year, 6, 1)}
        for year in range(2015, 2025)
    ]
    cells = forecasts.forecast_cell_totals(rows.incidents(spark, records * 20))
    assert_rows_equal(
        cells.select("cell_y", "past_total", "flagged"),
        [(200, 140, False), (400, 60, True)],
    )


def test_nowcast_adjusts_for_reporting_delay(spark):
    month_starts = [date(2023 + month // 12, month % 12 + 1, 1) for month in range(27)]
    records = [
        {
            "area_name": "A",
            "date_occ": month_starts[month],
            "date_rptd": month_starts[month + delay],
        }
        for month in range(24)
        for delay in (0, 0, 1, 2)
    ]
    invalid_records = [{}, {"date_occ": "2024-12-02", "date_rptd": "2024-12-01"}]
    actual = nowcast(rows.incidents(spark, records + invalid_records), as_of=(2024, 12))
    reported_counts = {11: 3, 12: 2}
    assert_rows_equal(
        actual,
        [
            ("A", 2024, month, reported_counts.get(month, 4), 4.0, 4)
            for month in range(1, 13)
        ],
    )


def test_nowcast_ends_at_latest_report_and_handles_long_delays(spark):
    date_pairs = [
        ("2010-01-05", "2010-01-06"),
        ("2010-01-05", "2018-05-01"),
        ("2031-03-01", "2031-03-02"),
    ]
    records = [
        {"area_name": "A", "date_occ": occurred, "date_rptd": reported}
        for occurred, reported in date_pairs
    ]
    assert_rows_equal(
        nowcast(rows.incidents(spark, records)), [("A", 2031, 3, 1, 2.0, 1)]
    )


def test_time_profiles(spark, odd_folder):
    districts = profiles.district_time_profiles(spark, odd_folder).collect()
    assert {row.cluster_no for row in districts} == {1, 2, 3, 4}
    assert all(
        row.crime_total >= 50 and sum(row[2:6]) == pytest.approx(1) for row in districts
    )


def generate_background_events(rng, count):
    """Generate (day, cell_y, cell_x) events with independent, non-uniform days and locations."""
    days = rng.triangular(0, 700, 1100, count).astype(int)
    return list(
        zip(days, *rng.triangular(0, 10, 30, (2, count)).astype(int), strict=True)
    )


def create_incidents_df(spark, events):
    records = [
        dict(
            dr_no=index,
            crm_cd="1",
            date_occ=START_DATE + timedelta(int(day)),
            lat=1.002 + y / 200,
            lon=2.002 + x / 200,
        )
        for index, (day, y, x) in enumerate(events)
    ]
    return rows.incidents(
        spark, [*records, *[records[0]] * 500, {}, {"crm_cd": "1", "lat": "x"}]
    )


@pytest.mark.parametrize("offspring", [0.0, 0.3])
def test_contagion_model_recovers_simulated_offspring_rate(spark, offspring):
    rng = np.random.default_rng(1)
    events = generate_background_events(rng, 4000)
    for day, y, x in events:
        events += [
            (day + rng.integers(2, 4), y, x) for _ in range(rng.poisson(offspring))
        ]
    model = ContagionModel.fit(create_incidents_df(spark, events))

    kernel = {row[:3]: row.offspring_per_incident for row in model.kernel().collect()}
    assert kernel.pop((True, 2, 3)) == pytest.approx(offspring, abs=0.03)
    assert sum(kernel.values()) < 0.08
    attributed = model.attribution().collect()
    assert len(attributed) == len(events)
    assert (
        np.mean(
            [
                (row.origin == "triggered") == (int(row.dr_no) >= 4000)
                for row in attributed
            ]
        )
        > 0.95
    )


def test_detects_only_injected_outbreaks(spark):
    events = generate_background_events(np.random.default_rng(2), 6000)
    citywide_spike = [(500, y, x) for _, y, x in events[:300]]
    persistent_hotspot = [(day, 5, 5) for day, _, _ in events[:2000]]
    single_cell_outbreak = [(300, 25, 4)] * 12
    multi_cell_outbreak = [
        (800 + index % 7, 20 + index % 3, 20 + index // 3 % 3) for index in range(36)
    ]
    actual = detect_outbreaks(
        create_incidents_df(
            spark,
            events
            + citywide_spike
            + persistent_hotspot
            + single_cell_outbreak
            + multi_cell_outbreak,
        )
    )
    expected = [(225, 404, 0, 300, 300), (221, 421, 1, 800, 806)]
    day_offsets = (
        F.datediff(name, F.lit(START_DATE)) for name in ("first_day", "last_day")
    )
    assert_rows_equal(
        actual.select("cell_y", "cell_x", "radius_cells", *day_offsets), expected
    )


def test_outbreak_scores_for_tile_match_brute_force():
    rng = np.random.default_rng(3)
    cell_day_counts = Counter(
        map(tuple, rng.integers((-9, -1, -20), (1, 9, 20), size=(400, 3)).tolist())
    )
    y, x, day = np.array(list(cell_day_counts)).T
    counts = np.array(list(cell_day_counts.values()))
    days = np.unique(day)
    scorer = OutbreakScorer(
        days,
        np.array([counts[day == d].sum() / 400 for d in days]),
        (1, 5),
        least_score=0.5,
    )

    expected = []
    centres = {key[:2] for key in cell_day_counts if -8 <= key[0] < 0 <= key[1] < 8}
    for centre, radius, span in product(centres, (0, 1), scorer.spans):
        in_radius = np.maximum(abs(y - centre[0]), abs(x - centre[1])) <= radius
        for last_day in set(day[in_radius].tolist()):
            in_window = (last_day - span < day) & (day <= last_day)
            observed = int(counts[in_radius & in_window].sum())
            baseline = counts[in_radius].sum() * counts[in_window].sum() / 400
            score = observed * np.log(observed / baseline) - (observed - baseline)
            if observed > max(baseline, 1) and score >= 0.5:
                expected.append(
                    (
                        *centre,
                        radius,
                        last_day,
                        span,
                        observed,
                        float(baseline),
                        float(score),
                    )
                )

    counts_table = pa.table({"cell_y": y, "cell_x": x, "day": day, "incidents": counts})
    actual = scorer.candidates((pa.scalar(-1), pa.scalar(0)), counts_table)
    assert len(expected) > 100
    assert_rows_equal([row.values() for row in actual.to_pylist()], expected)


def test_optimal_site_is_no_worse_than_any_incident_location(spark, odd_folder):
    incidents = tables.incidents(spark, odd_folder)
    locations = (
        with_valid_coordinates(incidents).select("area_name", "lat", "lon").collect()
    )
    sites = find_optimal_sites(incidents).collect()
    assert {site.area_name for site in sites} == {
        row.area_name for row in locations
    } - {None}
    for site in sites:
        points = [row[1:] for row in locations if row.area_name == site.area_name]
        mean_distances = [
            np.mean([rows.miles(*candidate, *point) for point in points])
            for candidate in [site[2:4], *set(points)]
        ]
        assert site.crime_count == len(points)
        assert site.average_distance == pytest.approx(mean_distances[0], abs=1e-6)
        assert site.average_distance <= 1.001 * min(mean_distances) + 0.001


def test_shortlist_size_does_not_affect_selected_sites(spark, odd_folder):
    incidents = tables.incidents(spark, odd_folder)
    stations = tables.stations(spark, odd_folder)
    assert (
        select_new_sites(incidents, stations, 5, shortlist=2).collect()
        == select_new_sites(incidents, stations, 5).collect()
    )
