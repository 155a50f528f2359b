"""Reading the input tables of a table folder (`<folder>/<name>.parquet`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_COLUMNS = ["msg_id", "batch_id", "station", "pollutant", "unit", "ts", "value", "status",
                "has_status", "received_at"]
SHEET_COLUMNS = ["batch_id", "file", "sheet", "sheet_no", "row_no", "cells"]
HISTORY_COLUMNS = ["report", "period", "station", "pollutant", "unit", "concentration", "ica", "category",
                   "batch_id", "written_at"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Long feed messages: one reading of one series at one hour."""
    return read_table(spark, folder, "readings")


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw workbook grids: one row per physical sheet row."""
    return read_table(spark, folder, "sheet_rows")


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored report rows written by earlier runs."""
    return read_table(spark, folder, "report_history")


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zones")
