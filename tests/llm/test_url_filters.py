"""Tests for point-in-time URL blocklist filtering. All hosts and blocklist entries are synthetic."""

import random
import string
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from blotter.llm.url_filters import (
    ACTIONS,
    normalize_url,
    build_validity_intervals,
    with_url_verdicts,
)
from blotter.plans.literals import create_literal_table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns


def day_to_timestamp(day_offset):
    return (
        None
        if day_offset is None
        else datetime(2024, 3, 1) + timedelta(days=day_offset)
    )


def create_blocklist_df(spark, rows):
    schema = (
        "category string, pattern string, action string, effective_at timestamp_ntz"
    )
    return with_conflicting_columns(
        create_literal_table(
            spark, [(*row[:3], day_to_timestamp(row[3])) for row in rows], schema
        ),
        "rank",
        "valid_to",
    )


def collect_filter_results(spark, captures, blocklist_rows):
    capture_rows = [
        (index, url, day_to_timestamp(fetch_day))
        for index, (url, fetch_day) in enumerate(captures)
    ]
    captures_df = create_literal_table(
        spark, capture_rows, "number int, url string, fetched_at timestamp_ntz"
    )
    verdicts_df = with_url_verdicts(
        with_conflicting_columns(captures_df, "blocked", "pattern", "address", "at"),
        create_blocklist_df(spark, blocklist_rows),
    )
    return [
        tuple(row)
        for row in verdicts_df.orderBy("number").select("blocked", "pattern").collect()
    ]


def test_normalizes_urls(spark):
    cases = {
        "HTTPS://user:word@WWW.Example.com.:8080//A//b/?x=1#top": "www.example.com/a/b",
        "*.example.com/": "example.com",
        "example.com?next=http://other.example/a@b": "example.com",
        "http://[::1]:80/x": "[::1]/x",
        "/only/a/path": "",
        "": "",
        None: "",
    }
    urls_df = create_literal_table(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", normalize_url(F.col("url"))).collect()) == cases


def test_builds_validity_intervals_from_blocklist_entries(spark, either_plans):
    change_log = [
        ("block", 1),
        ("block", 1),
        ("block", 2),
        ("remove", 4),
        ("remove", 6),
        ("BLOCK", 6),
        ("allow", 8),
    ]
    rows_with_nulls = [
        (None, "b.example", "block", None),
        ("x", None, "block", 1),
        ("x", "c.example", None, 1),
    ]
    assert_rows_equal(
        build_validity_intervals(
            create_blocklist_df(
                spark,
                [
                    *(("spam", "a.example", *entry) for entry in change_log),
                    *rows_with_nulls,
                ],
            )
        ),
        [
            ("spam", "a.example", "block", day_to_timestamp(1), day_to_timestamp(4)),
            ("spam", "a.example", "block", day_to_timestamp(6), day_to_timestamp(8)),
            ("spam", "a.example", "allow", day_to_timestamp(8), None),
            ("", "b.example", "block", None, None),
        ],
    )


def test_matching_respects_time_host_and_path_boundaries(spark):
    blocklist_rows = [
        ("spam", "bad.example", "block", 2),
        ("spam", "bad.example", "remove", 5),
    ]
    blocklist_rows += [
        ("ours", "bad.example/good", "allow", None),
        ("late", "late.example", "block", 9),
    ]
    blocked = (True, "bad.example")
    unmatched = (False, None)
    cases = [
        (("http://bad.example", 1.999), unmatched),
        (("http://bad.example", 2), blocked),
        (("http://bad.example", 2), blocked),
        (("http://bad.example", 5), unmatched),
        (("http://a.b.bad.example/x", 3), blocked),
        (("http://notbad.example/bad.example", 3), unmatched),
        (("http://www.bad.example/good/x", 3), (False, "bad.example/good")),
        (("http://bad.example/goodness", 3), blocked),
        ((f"http://{'a.' * 50_000}bad.example{'/a' * 50_000}", 3), blocked),
        (("http://late.example", None), (True, "late.example")),
        (("http://bad.example", None), unmatched),
        ((None, 3), unmatched),
        (("", 3), unmatched),
    ]
    assert collect_filter_results(
        spark, [capture for capture, _ in cases], blocklist_rows
    ) == [verdict for _, verdict in cases]


def test_verdicts_match_change_log_replay(spark, either_plans):
    rng = random.Random(0)
    host_paths = [
        (host, path)
        for host in ("a.example", "m.a.example", "b.example")
        for path in ("", "/x", "/x/y")
    ]
    change_log = [
        (*map(rng.choice, ("pq", host_paths, ACTIONS)), rng.randrange(30))
        for _ in range(90)
    ]
    captures = [(rng.choice(host_paths), rng.randrange(32)) for _ in range(400)]

    def compute_expected_verdict(host_path, fetch_day):
        effective_entries = sorted(
            (entry for entry in change_log if entry[3] <= fetch_day),
            key=lambda e: (e[3], -ACTIONS.index(e[2])),
        )
        matching_rules = [
            (-len(host), -len(path), action != "block", category, host + path)
            for (category, (host, path)), action in {
                entry[:2]: entry[2] for entry in effective_entries
            }.items()
            if action != "remove"
            and f".{host_path[0]}".endswith(f".{host}")
            and f"{host_path[1]}/".startswith(f"{path}/")
        ]
        return (
            (not min(matching_rules)[2], min(matching_rules)[4])
            if matching_rules
            else (False, None)
        )

    blocklist_rows = [
        (category, "".join(host_path), *rest)
        for category, host_path, *rest in change_log
    ]
    assert collect_filter_results(
        spark,
        [("".join(host_path), fetch_day) for host_path, fetch_day in captures],
        blocklist_rows,
    ) == [compute_expected_verdict(*capture) for capture in captures]


def test_handles_empty_inputs(spark):
    assert collect_filter_results(spark, [("http://a.example", 1)], []) == [
        (False, None)
    ]
    assert collect_filter_results(spark, [], [("spam", "a.example", "block", 1)]) == []


def test_percent_encoding_and_dot_segments_do_not_bypass_blocklist(spark):
    blocked_urls = [
        "ex%61mple%2Ecom/%41",
        "example.com/b/../a/c",
        "example.com/../.././a",
        "example.com/é/%2e%2E/a/100%",
    ]
    allowed_urls = [
        "example.com/a/../b",
        "example.com/a%2Fb",
        "example.com/%2561",
        "example.com/.a",
        "example.com/a/..",
    ]
    rows = [(f"https://{url}", None) for url in blocked_urls + allowed_urls]
    captures_df = create_literal_table(spark, rows, "url string, fetched_at string")
    schema = "category string, pattern string, action string, effective_at string"
    verdicts_df = with_url_verdicts(
        captures_df,
        create_literal_table(spark, [("spam", "example.com/a", "block", None)], schema),
    )
    assert_rows_equal(
        verdicts_df.select("url", "blocked"),
        [
            (f"https://{url}", url in blocked_urls)
            for url in blocked_urls + allowed_urls
        ],
    )


def test_decodes_only_unreserved_characters(spark):
    unreserved_bytes = (string.ascii_letters + string.digits + "-._~").encode()
    urls_df = create_literal_table(
        spark, [(f"example.com/+x%{byte:02X}x",) for byte in range(256)], "url string"
    )
    expected_tokens = (
        chr(byte).lower() if byte in unreserved_bytes else f"%{byte:02x}"
        for byte in range(256)
    )
    assert_rows_equal(
        urls_df.select(normalize_url(urls_df.url)),
        [(f"example.com/+x{token}x",) for token in expected_tokens],
    )
