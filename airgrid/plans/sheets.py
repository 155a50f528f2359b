"""Workbook sheet jobs: decoding steps, the ingest job and the whole-workbook reports.

The step queries return lazy DataFrames. The ingest job writes the long
readings (partitioned by day), a quarantine of rejected rows and the per-sheet
profile; the whole-workbook report jobs run the ingest and then compute and
write their report from the ingested readings.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.plans.feed import FeedPlan
from airgrid.plans.outputs import read_report, spread_by, write_report
from airgrid.rules import Rules
from airgrid.session import new_run_dir
from airgrid.sources.sheets import SheetDecode, clean_from_sheets, header_locate, numeric_coerce, sheet_unpivot
from airgrid.sources.tables import sheet_rows
from airgrid.sources.workbook import workbook_scan

READING_COLUMNS = ["batch_id", "station", "pollutant", "unit", "ts", "value", "status", "has_status", "row_no"]


def decode(spark: SparkSession, folder: str) -> SheetDecode:
    return SheetDecode(sheet_rows(spark, folder), Rules.from_tables(spark, folder))


def header_locate_query(spark: SparkSession, folder: str) -> DataFrame:
    """Header row of each sheet."""
    return header_locate(sheet_rows(spark, folder))


def sheet_unpivot_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every data cell with its station, pollutant, unit and status cell."""
    return sheet_unpivot(sheet_rows(spark, folder))


def numeric_coerce_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every data cell's text read as a number, or null."""
    return numeric_coerce(sheet_unpivot(sheet_rows(spark, folder)))


def midnight_repair(spark: SparkSession, folder: str) -> DataFrame:
    return decode(spark, folder).midnight_repair()


def timestamp_parse(spark: SparkSession, folder: str) -> DataFrame:
    return decode(spark, folder).timestamp_parse()


def reject_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    return decode(spark, folder).rejected()


def sheet_dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    return decode(spark, folder).duplicates()


def ingest_profile(spark: SparkSession, folder: str) -> DataFrame:
    return decode(spark, folder).profile()


def sheet_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded long readings, not written."""
    return decode(spark, folder).readings()


# ---- jobs that write --------------------------------------------------------

def ingest(spark: SparkSession, sheets: DataFrame, rules: Rules, out: str) -> dict[str, str]:
    """Decode `sheets` and write `readings` (partitioned by day), `quarantine` (rejected rows)
    and `profile` below `out`. Returns the written paths."""
    d = SheetDecode(sheets, rules)
    # The three outputs share the decoded rows; decode once (spilling to disk if needed).
    d.timed = d.timed.select("batch_id", "row_no", "cells", "time_text", "ts", "kept").persist(
        StorageLevel.MEMORY_AND_DISK)
    paths = {name: f"{out}/{name}" for name in ("readings", "quarantine", "profile")}
    try:
        (spread_by(d.readings().withColumn("day", F.to_date("ts")), "day").sortWithinPartitions("day", "ts")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day")
         .parquet(paths["readings"]))
        d.rejected().write.mode("overwrite").parquet(paths["quarantine"])
        d.profile().write.mode("overwrite").parquet(paths["profile"])
    finally:
        d.timed.unpersist()
    return paths


def ingest_workbooks(spark: SparkSession, source: str, rules: Rules, out: str) -> dict[str, str]:
    """Read every workbook of the folder `source` and write what `ingest` writes below `out`.

    The files are decoded once, to `grids`; whether a time or value was stored as a typed cell
    or as text makes no difference."""
    grids = workbook_scan(spark, source)
    grids.write.parquet(f"{out}/grids")
    return ingest(spark, spark.read.schema(grids.schema).parquet(f"{out}/grids"), rules, out)


def ingested_plan(spark: SparkSession, folder: str, rules: Rules, paths: dict[str, str]) -> FeedPlan:
    """Report stages over ingested sheet readings; each sheet is its own batch, its grid running
    from the first to the last surviving data-row timestamp (any series) of the profile."""
    ingested = spark.read.parquet(paths["readings"]).select(*READING_COLUMNS)
    bounds = (spark.read.parquet(paths["profile"]).where(F.col("first_ts").isNotNull())
              .select("batch_id", F.col("first_ts").alias("lo"), F.col("last_ts").alias("hi")))
    return FeedPlan(spark, folder, rules, clean=clean_from_sheets(ingested), bounds=bounds)


def sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the folder's sheets into a fresh run folder; returns the written readings."""
    out = new_run_dir(spark, "sheet_ingest")
    paths = ingest(spark, sheet_rows(spark, folder), Rules.from_tables(spark, folder), out)
    return spark.read.parquet(paths["readings"]).select(*READING_COLUMNS)


def _sheet_report(spark: SparkSession, folder: str, report: str, extra=None) -> DataFrame:
    rules = Rules.from_tables(spark, folder)
    out = new_run_dir(spark, f"sheet_{report}")
    paths = ingest(spark, sheet_rows(spark, folder), rules, out)
    plan = ingested_plan(spark, folder, rules, paths)
    rows = getattr(plan, report)
    target = f"{out}/{report}"
    write_report(rows, target)
    report = read_report(spark, target, rows.schema)
    if extra is not None:
        extra(rules, report, out)
    return report


def sheet_ica_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly index report straight from raw sheets, written to a fresh run folder."""
    return _sheet_report(spark, folder, "ica_hourly")


def sheet_nom_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly category report from raw sheets; the network worst per hour is written beside it."""
    from airgrid.operators.rollups import network_worst

    def write_network(rules, report, out):
        network_worst(rules, report, "ts").write.mode("overwrite").parquet(f"{out}/network_worst")
    return _sheet_report(spark, folder, "nom_hourly", write_network)


def sheet_nom_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily category report from raw sheets, days written as yyyy-MM-dd."""
    return _sheet_report(spark, folder, "nom_daily")


def sheet_ica_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily index report from raw sheets."""
    return _sheet_report(spark, folder, "ica_daily")

