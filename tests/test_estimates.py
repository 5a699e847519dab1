"""Compare approximate results with exact results."""

import math

import pytest

from blotter.estimates import addresses, distances, sampling
from blotter.plain_sql import with_shared_views
from blotter.sources import tables
from tests.comparing import connect_duckdb


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact(folder, query):
    with connect_duckdb(folder) as connection:
        return connection.sql(with_shared_views(query)).fetchall()


def test_distinct_addresses(spark, folder):
    expected = exact(
        folder,
        """SELECT area_name, year(day), count(*), count(DISTINCT address_key) FROM parsed_incidents
           WHERE area_name IS NOT NULL AND day IS NOT NULL AND address_key IS NOT NULL
           GROUP BY area_name, ROLLUP (year(day))""",
    )
    actual = {
        row[:3]: row.address_estimate
        for row in addresses.approx_distinct_addresses(spark, folder).collect()
    }
    assert actual == pytest.approx(
        {row[:3]: row[3] for row in expected}, rel=0.05, abs=2
    )


def test_address_summaries_merge_across_year_range(spark):
    incidents = spark.range(300_000).selectExpr(
        "'A' AS area_name",
        "concat(2020 + id div 100000, '-01-01') AS date_occ",
        "string(id % 150000) AS address",
    )
    merged = addresses.estimate_addresses_in_years(
        addresses.build_address_summaries(incidents), 2021, 2022
    ).first()
    assert merged.crime_count == 200_000 and merged.address_estimate == pytest.approx(
        150_000, rel=0.03
    )


def assert_frequency_estimates(rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.address_key: row.count_estimate for row in rows}
    assert {row.total_crimes for row in rows} == {total}
    assert {key for key, count in exact_counts.items() if count >= total / 500} <= set(
        estimates
    )
    assert all(
        exact_counts[key] >= total / 1000 >= abs(estimate - exact_counts[key])
        for key, estimate in estimates.items()
    )


def test_frequent_addresses(spark, folder):
    query = "SELECT address_key, count(*) FROM parsed_incidents WHERE address_key IS NOT NULL GROUP BY 1"
    counts = exact(folder, query)
    assert_frequency_estimates(
        addresses.approx_frequent_addresses(spark, folder).collect(), dict(counts)
    )


def test_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "CASE WHEN id < 810 THEN 'EARLY' WHEN id % 490 = 0 THEN 'STEADY' WHEN id % 3 = 1 THEN 'HOT' ELSE string(id) END"
    incidents = spark.range(400_000, numPartitions=3).selectExpr(
        f"{address_expr} AS address"
    )
    counts = incidents.groupBy("address").count().toArrow().to_pydict()
    assert_frequency_estimates(
        addresses.find_frequent_addresses(incidents).collect(),
        dict(zip(*counts.values(), strict=True)),
    )


def test_distance_quantiles(spark, folder):
    expected = dict(
        exact(
            folder,
            "SELECT division, list_sort(list(distance_miles)) FROM served_incidents GROUP BY 1",
        )
    )
    for division, count, *estimates in distances.approx_station_distance_quantiles(
        spark, folder
    ).collect():
        sorted_distances = expected.pop(division)
        assert count == len(sorted_distances)
        for percentile, estimate in zip((50, 90, 99), estimates, strict=True):
            low, high = (
                sorted_distances[math.ceil(count * (percentile + offset) / 100) - 1]
                for offset in (-0.5, 0.5)
            )
            assert low - 1e-6 <= estimate <= high + 1e-6
    assert not expected


def test_approx_nearest_station_is_within_tolerance(spark, folder):
    allowed = exact(
        folder,
        """SELECT lat, lon, crime_count, division, distance_miles FROM ranked_divisions
           QUALIFY distance_miles <= 0.1 + min(distance_miles) OVER (PARTITION BY lat, lon)""",
    )
    expected_distances = {row[:4]: row[4] for row in allowed}
    actual = distances.approx_nearest_station(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted({row[:2] for row in allowed})
    assert all(
        row.distance_miles == pytest.approx(expected_distances[row[:4]], abs=1e-6)
        for row in actual
    )


def test_sample_is_unbiased_with_duplicate_rows(spark, folder):
    sampled = {
        row.period: row for row in sampling.approx_street_share(spark, folder).collect()
    }
    for period, share, total, _ in exact(folder, "SELECT * FROM street_share_report"):
        _, size, estimate, margin = sampled[period]
        assert abs(size - total / 10) <= 1.5 * math.sqrt(total) + 1
        assert (
            abs(estimate - share)
            <= 5 * math.sqrt(share * (100 - share) / size) + 100 / size
        )
        assert margin == pytest.approx(
            1.96 * math.sqrt(estimate * (100 - estimate) / size)
        )


def test_sample_is_independent_of_partitioning(spark, sample_folder, configure):
    original = sorted(sampling.approx_street_share(spark, sample_folder).collect())
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.files.openCostInBytes", 0)
    assert tables.incidents(spark, sample_folder).rdd.getNumPartitions() == 1
    assert (
        sorted(sampling.approx_street_share(spark, sample_folder).collect()) == original
    )


def test_renamed_and_reordered_files_give_the_same_sample(
    spark, sample_folder, tmp_path
):
    for name, new_name in zip(tables.EXTRACTS, reversed(tables.EXTRACTS), strict=True):
        tables.read_extract(spark, sample_folder, name).repartition(3).write.parquet(
            f"{tmp_path}/{new_name}.parquet"
        )
    original = sampling.approx_street_share(spark, sample_folder).collect()
    assert sorted(
        sampling.approx_street_share(spark, str(tmp_path)).collect()
    ) == sorted(original)


def test_duplicates_in_large_group_are_sampled_independently(spark):
    duplicates = spark.range(25_001).selectExpr("'same' AS text")
    assert sampling.sample_deterministically(duplicates, 1.0).count() == 25_001
    assert sampling.sample_deterministically(duplicates, 0.1).count() == pytest.approx(
        2_500, abs=200
    )


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    incidents = spark.range(30_000).selectExpr(
        "'A' AS area_name", "'2020-01-01' AS date_occ", "string(id) AS address"
    )
    variants = (
        incidents.coalesce(1),
        incidents.union(incidents),
        incidents.repartition(20),
    )
    estimates = [
        addresses.estimate_addresses_in_years(
            addresses.build_address_summaries(df)
        ).first()
        for df in variants
    ]
    assert len({row.address_estimate for row in estimates}) == 1
