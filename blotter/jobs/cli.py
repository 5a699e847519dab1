"""Command-line interface. Run with ``python -m blotter <command>`` or through ``spark-submit``."""

import argparse
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blotter.census.outlines import write_zip_outlines
from blotter.changes.census_revisions import write_merged_blocks
from blotter.changes.incident_table import IncidentTable
from blotter.changes.monthly_counts import MonthlyCounts
from blotter.estimates.addresses import (
    build_address_summaries,
    estimate_addresses_in_years,
)
from blotter.jobs.analyses import ANALYSES
from blotter.jobs.comparisons import (
    BenchmarkRun,
    compare_formats,
    compare_income_joins,
    compare_station_joins,
)
from blotter.jobs.conversion import convert_to_parquet, write_typed_table
from blotter.jobs.session import start_session
from blotter.jobs.suite import run_suite
from blotter.plans.joins import JOIN_STRATEGIES, validate_join_strategy
from blotter.reports.nearest_station import write_station_summary
from blotter.reports.street_share import write_street_share
from blotter.reports.top_months import TOP_MONTHS_STATEMENT, write_top_months
from blotter.reports.zip_income import PREVIEW_ROWS, write_income_per_capita
from blotter.sources import tables
from blotter.sources.files import SOURCE_FORMATS, MissingSourceError, SourceFiles
from blotter.sources.geojson import read_census_geojson
from blotter.sources.schemas import CHANGE_SCHEMA
from blotter.sources.sinks import (
    DEFAULT_OUTPUT_BASE,
    Destination,
    WriteResult,
    publish_table,
)
from blotter.streaming import feed, reports
from blotter.streaming.runner import read_extracts_stream, read_parquet_stream

Arguments = argparse.Namespace

_INCIDENT_STREAMS = {
    "csv-to-parquet": reports.ParquetConversion,
    "street-share": reports.StreetShare,
    "top-months": reports.TopMonths,
    "nearest-station": reports.NearestStationSummary,
}
_FEED_STREAMS = {
    "incident-state": feed.IncidentState,
    "area-windows": feed.AreaWindowCounts,
    "first-corrections": feed.FirstCorrections,
}
_MAX_DISPLAY_ROWS = 200


def _parse_join_hint(name: str) -> str:
    try:
        return validate_join_strategy(name)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None


_OPTIONS = {
    "--incident-csv": dict(
        nargs="+",
        default=(),
        metavar="PATH",
        help="incident CSV extracts, one path per header",
    ),
    "--incident-parquet": dict(metavar="PATH", help="Parquet copy of the extracts"),
    "--format": dict(
        choices=SOURCE_FORMATS,
        default="csv",
        help="which of the two to read (default: csv)",
    ),
    "--census-geojson": dict(
        metavar="PATH", help="census blocks as GeoJSON feature collections"
    ),
    "--income-csv": dict(metavar="PATH", help="semicolon-separated income file"),
    "--station-csv": dict(metavar="PATH", help="police station file"),
    "--tables": dict(
        required=True,
        metavar="FOLDER",
        help="folder with the raw tables as <name>.parquet",
    ),
    "--changes": dict(
        required=True, metavar="PATH", help="Parquet files of the change feed"
    ),
    "--input": dict(
        required=True,
        nargs="+",
        metavar="FOLDER",
        help="where the files arrive, one folder per layout",
    ),
    "--store": dict(
        required=True,
        metavar="FOLDER",
        help="folder that the job keeps from run to run",
    ),
    "--output": dict(
        metavar="PATH", help="exact output folder; its contents are replaced"
    ),
    "--output-base": dict(
        default=DEFAULT_OUTPUT_BASE,
        metavar="PATH",
        help="parent of the <job>_<run> folders",
    ),
    "--join-hint": dict(
        type=_parse_join_hint,
        choices=JOIN_STRATEGIES,
        default="auto",
        help="all give the same rows",
    ),
    "--explain": dict(action="store_true", help="print the physical plan"),
    "--strict": dict(
        action="store_true",
        help="count inhabited blocks only and leave out unknown incomes",
    ),
    "--compact": dict(
        action="store_true",
        help="then rewrite the table without replaced rows, for faster reads",
    ),
    "--rule": dict(
        metavar="MODULE:FUNCTION",
        help="your own function from clock value to period label",
    ),
    "--sql": dict(
        nargs="?",
        const="",
        metavar="FILE",
        help="answer in SQL over the view crime, from FILE if given",
    ),
    "--years": dict(
        nargs=2,
        type=int,
        default=(),
        metavar=("FIRST", "LAST"),
        help="span of years (default: all)",
    ),
    "--every": dict(
        metavar="INTERVAL",
        help='keep running, with a batch at this interval, such as "1 minute"',
    ),
    "--files-per-batch": dict(
        type=int,
        default=1000,
        metavar="N",
        help="most files in one batch (default: 1000)",
    ),
    "--master": dict(help="Spark master URL, unless spark-submit sets it"),
    "--conf": dict(
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    ),
    "analysis": dict(
        choices=sorted(ANALYSES), metavar="NAME", help="one of: %(choices)s"
    ),
    "stream": dict(
        choices=[*_INCIDENT_STREAMS, *_FEED_STREAMS],
        help="the first four read CSV, the others Parquet",
    ),
    "report": dict(choices=["zip-income", "nearest-station"]),
}
_INCIDENT_OPTIONS = ("--incident-csv", "--incident-parquet", "--format")
_CENSUS_OPTIONS = ("--census-geojson", "--income-csv")
_OUTPUT_OPTIONS = ("--output", "--output-base")


def _run_convert(spark: SparkSession, args: Arguments) -> None:
    """Convert the incident CSV extracts into one Parquet table of text columns."""
    result = convert_to_parquet(spark, _get_source_files(args))
    print("Read", ", ".join(args.incident_csv))
    _print_write_summary(result)


def _run_street_share(spark: SparkSession, args: Arguments) -> None:
    """Report the share of incidents on the street in each period of the day."""
    period_fn = pkgutil.resolve_name(args.rule) if args.rule else None
    _show_result(
        write_street_share(
            _load_incidents(spark, args),
            _get_destination(args),
            period_fn,
            args.explain,
        )
    )


def _run_top_months(spark: SparkSession, args: Arguments) -> None:
    """Report the three months with most incidents in each year."""
    statement = None
    if args.sql is not None:
        statement = (
            Path(args.sql).read_text(encoding="utf-8")
            if args.sql
            else TOP_MONTHS_STATEMENT
        )
    _show_result(
        write_top_months(
            _load_incidents(spark, args),
            _get_destination(args),
            statement,
            args.explain,
        )
    )


def _run_zip_income(spark: SparkSession, args: Arguments) -> None:
    """Report median income divided by census population for each zip code."""
    blocks = _get_source_files(args).blocks(spark)
    incomes = _get_source_files(args).incomes(spark)
    result = write_income_per_capita(
        blocks,
        incomes,
        _get_destination(args),
        args.strict,
        args.join_hint,
        args.explain,
    )
    _show_result(result, PREVIEW_ROWS)


def _run_nearest_station(spark: SparkSession, args: Arguments) -> None:
    """Report the count and mean distance of the incidents nearest to each police division."""
    incidents = _load_incidents(spark, args)
    stations = _get_source_files(args).stations(spark)
    _show_result(
        write_station_summary(
            incidents, stations, _get_destination(args), args.join_hint, args.explain
        )
    )


def _run_suite(spark: SparkSession, args: Arguments) -> None:
    """Run the conversion and all four reports, each into its own folder."""
    run_suite(spark, _get_source_files(args), args.output_base).show(truncate=False)


def _run_compare_formats(spark: SparkSession, args: Arguments) -> None:
    """Time the top-months report over the CSV extracts and over their Parquet copy."""
    _print_run_summaries(
        compare_formats(spark, _get_source_files(args), _get_destination(args))
    )


def _run_compare_joins(spark: SparkSession, args: Arguments) -> None:
    """Time a report under every join strategy."""
    files = _get_source_files(args)
    if args.report == "zip-income":
        _print_run_summaries(
            compare_income_joins(
                files.blocks(spark), files.incomes(spark), _get_destination(args)
            )
        )
    else:
        _print_run_summaries(
            compare_station_joins(
                _load_incidents(spark, args),
                files.stations(spark),
                _get_destination(args),
            )
        )


def _run_typed_table(spark: SparkSession, args: Arguments) -> None:
    """Store a typed copy of the incidents, divided by year, and a quarantine of undated rows."""
    _print_write_summaries(
        write_typed_table(
            _load_incidents(spark, args), _get_destination(args)
        )._asdict()
    )


def _run_merge_changes(spark: SparkSession, args: Arguments) -> None:
    """Merge a change feed into a stored incident table, which the first run creates from the extracts."""
    table = IncidentTable(spark, args.store)
    if not table.exists():
        table.create(_load_incidents(spark, args))
    table.merge(spark.read.schema(CHANGE_SCHEMA).parquet(args.changes))
    if args.compact:
        table.compact()
    print(f"{table.rows().count()} rows in {args.store}")


def _run_refresh_months(spark: SparkSession, args: Arguments) -> None:
    """Apply a change feed to stored monthly counts, which the first run creates from the extracts."""
    counts = MonthlyCounts(spark, args.store)
    if not counts.exists():
        counts.create(_load_incidents(spark, args))
    counts.refresh(spark.read.schema(CHANGE_SCHEMA).parquet(args.changes))
    counts.rows().orderBy("year", "ranking").show(_MAX_DISPLAY_ROWS)


def _run_census_properties(spark: SparkSession, args: Arguments) -> None:
    """Store a table with one row per feature of the GeoJSON files and a column for every property."""
    source = _get_source_files(args).required("census_geojson")
    path = _get_destination(args).folder(spark, "census_properties")
    _show_result(
        publish_table(
            lambda: read_census_geojson(spark, source, properties=None), path
        ),
        PREVIEW_ROWS,
    )


def _run_merge_recounts(spark: SparkSession, args: Arguments) -> None:
    """Write the census blocks with their recounts merged in, and show the effect on each zip."""
    path = _get_destination(args).folder(spark, "census_revision_merge")
    write_merged_blocks(
        tables.blocks(spark, args.tables),
        tables.read_census_documents(spark, args.tables),
        path,
    ).show()
    print("Wrote", path)


def _run_zip_outlines(spark: SparkSession, args: Arguments) -> None:
    """Write one outline per zip code, with income figures, as GeoJSON."""
    path = _get_destination(args).folder(spark, "zip_outline_dissolve")
    write_zip_outlines(
        tables.blocks(spark, args.tables), tables.incomes(spark, args.tables), path
    )
    print("Wrote", path)


def _run_distinct_addresses(spark: SparkSession, args: Arguments) -> None:
    """Estimate distinct addresses for a span of years from stored summaries, which naming incidents renews."""
    if args.incident_csv or args.incident_parquet:
        _print_write_summary(
            publish_table(
                lambda: build_address_summaries(_load_incidents(spark, args)),
                args.store,
            )
        )
    estimate_addresses_in_years(spark.read.parquet(args.store), *args.years).orderBy(
        "area_name"
    ).show(_MAX_DISPLAY_ROWS)


def _run_analysis(spark: SparkSession, args: Arguments) -> None:
    """Run any analysis on the raw tables and store its result as Parquet."""
    path = _get_destination(args).folder(spark, args.analysis)
    _show_result(
        publish_table(lambda: ANALYSES[args.analysis](spark, args.tables), path),
        PREVIEW_ROWS,
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job. Without --every it stops once it has caught up."""
    if args.stream in _FEED_STREAMS:
        job = _FEED_STREAMS[args.stream](spark, args.store)
        feeds = (
            read_parquet_stream(spark, path, CHANGE_SCHEMA, args.files_per_batch)
            for path in args.input
        )
        stream = reduce(DataFrame.union, feeds)
    else:
        extra_args = (
            [_get_source_files(args).stations(spark)]
            if args.stream == "nearest-station"
            else []
        )
        job = _INCIDENT_STREAMS[args.stream](spark, args.store, *extra_args)
        stream = read_extracts_stream(spark, args.input, args.files_per_batch)
    job.start(stream, args.every).awaitTermination()
    job.result().show(PREVIEW_ROWS, truncate=False)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]
] = {
    "convert": (_run_convert, ["--incident-csv", "--incident-parquet"]),
    "street-share": (
        _run_street_share,
        [*_INCIDENT_OPTIONS, "--rule", "--explain", *_OUTPUT_OPTIONS],
    ),
    "top-months": (
        _run_top_months,
        [*_INCIDENT_OPTIONS, "--sql", "--explain", *_OUTPUT_OPTIONS],
    ),
    "zip-income": (
        _run_zip_income,
        [*_CENSUS_OPTIONS, "--strict", "--join-hint", "--explain", *_OUTPUT_OPTIONS],
    ),
    "nearest-station": (
        _run_nearest_station,
        [
            *_INCIDENT_OPTIONS,
            "--station-csv",
            "--join-hint",
            "--explain",
            *_OUTPUT_OPTIONS,
        ],
    ),
    "suite": (
        _run_suite,
        [
            "--incident-csv",
            "--incident-parquet",
            *_CENSUS_OPTIONS,
            "--station-csv",
            "--output-base",
        ],
    ),
    "compare-formats": (
        _run_compare_formats,
        ["--incident-csv", "--incident-parquet", *_OUTPUT_OPTIONS],
    ),
    "compare-joins": (
        _run_compare_joins,
        [
            "report",
            *_INCIDENT_OPTIONS,
            *_CENSUS_OPTIONS,
            "--station-csv",
            *_OUTPUT_OPTIONS,
        ],
    ),
    "typed-table": (_run_typed_table, [*_INCIDENT_OPTIONS, *_OUTPUT_OPTIONS]),
    "merge-changes": (
        _run_merge_changes,
        [*_INCIDENT_OPTIONS, "--changes", "--store", "--compact"],
    ),
    "refresh-months": (
        _run_refresh_months,
        [*_INCIDENT_OPTIONS, "--changes", "--store"],
    ),
    "census-properties": (
        _run_census_properties,
        ["--census-geojson", *_OUTPUT_OPTIONS],
    ),
    "merge-recounts": (_run_merge_recounts, ["--tables", *_OUTPUT_OPTIONS]),
    "zip-outlines": (_run_zip_outlines, ["--tables", *_OUTPUT_OPTIONS]),
    "distinct-addresses": (
        _run_distinct_addresses,
        [*_INCIDENT_OPTIONS, "--store", "--years"],
    ),
    "analysis": (_run_analysis, ["analysis", "--tables", *_OUTPUT_OPTIONS]),
    "stream": (
        _run_stream,
        [
            "stream",
            "--input",
            "--store",
            "--station-csv",
            "--every",
            "--files-per-batch",
        ],
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse the command and its options. Call ``run(spark, args)`` on the result to execute the command."""
    parser = argparse.ArgumentParser(
        prog="blotter", description="Spark analytics for police incident reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in [*options, "--master", "--conf"]:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a dedicated Spark session."""
    args = parse_arguments(argv)
    settings = {
        key: value
        for key, _, value in (setting.partition("=") for setting in args.conf)
    }
    with start_session(f"blotter {args.command}", args.master, settings) as spark:
        try:
            args.run(spark, args)
        except MissingSourceError as error:
            raise SystemExit(
                f"blotter {args.command}: --{error.source.replace('_', '-')} is required"
            ) from None


def _get_source_files(args: Arguments) -> SourceFiles:
    return SourceFiles(
        **{
            field.name: getattr(args, field.name, field.default)
            for field in fields(SourceFiles)
        }
    )


def _load_incidents(spark: SparkSession, args: Arguments) -> DataFrame:
    return _get_source_files(args).incidents(spark, args.format)


def _get_destination(args: Arguments) -> Destination:
    return Destination(args.output, args.output_base)


def _show_result(result: WriteResult, max_rows: int = _MAX_DISPLAY_ROWS) -> None:
    result.rows.show(max_rows, truncate=False)
    print(f"{result.rows.count()} rows")
    _print_write_summary(result)


def _print_write_summary(result: WriteResult) -> None:
    print(f"Wrote {result.path} in {result.seconds:.3f} s")


def _print_run_summaries(runs: Sequence[BenchmarkRun]) -> None:
    labels = (
        (
            run.requested
            if run.used == run.requested
            else f"{run.requested} (ran as {run.used})"
        )
        for run in runs
    )
    _print_write_summaries(
        {label: run.written for label, run in zip(labels, runs, strict=True)}
    )


def _print_write_summaries(results: Mapping[str, WriteResult]) -> None:
    for name, result in results.items():
        print(f"{name}: ", end="")
        _print_write_summary(result)
