"""Run the Parquet conversion and all four standard reports as one pipeline."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.conversion import convert_to_parquet
from blotter.plans.literals import create_literal_table
from blotter.reports.nearest_station import write_station_summary
from blotter.reports.street_share import write_street_share
from blotter.reports.top_months import write_top_months
from blotter.reports.zip_income import write_income_per_capita
from blotter.sources.files import SourceFiles
from blotter.sources.sinks import Destination


def run_suite(spark: SparkSession, files: SourceFiles, output_base: str) -> DataFrame:
    """Convert the extracts, write each report to its own folder, and return a summary of the outputs.

    The reports read the new Parquet copy, so the CSV is parsed only once. The first job failure
    aborts the run and propagates its error. Row counts are read back from the written outputs.
    """
    destination = Destination(base=output_base)
    if files.incident_parquet is None:
        files = replace(
            files, incident_parquet=destination.folder(spark, "crime_csv_to_parquet")
        )
    conversion = convert_to_parquet(spark, files)
    results = {
        "crime_csv_to_parquet": conversion,
        "street_share_by_period": write_street_share(conversion.rows, destination),
        "top_months_per_year": write_top_months(conversion.rows, destination),
        "zip_income_per_capita": write_income_per_capita(
            files.blocks(spark), files.incomes(spark), destination
        ),
        "nearest_station_summary": write_station_summary(
            conversion.rows, files.stations(spark), destination
        ),
    }
    summary = [
        (job, step, result.rows.count(), result.path)
        for step, (job, result) in enumerate(results.items(), 1)
    ]
    return create_literal_table(
        spark, summary, "job string, step_no int, row_count bigint, output_path string"
    )
