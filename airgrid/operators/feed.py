"""Cleaning of long feed readings: trimming, series whitelist, deduplication, masks.

Deduplication is a grouped aggregate on the reading key with `min_by` over the
message id. Nearly every reading has a key of its own, so combining rows before the
shuffle would hold whole files in memory and save little. The readings are dealt by
key first, over as many tasks as the size of the feed asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.bands import accepted_pair, rule_value
from airgrid.functions.numbers import nan_to_null
from airgrid.functions.text import is_ok_status, utrim
from airgrid.operators.sizing import tasks_for
from airgrid.rules import Rules

SERIES = ["batch_id", "station", "pollutant"]
KEY = SERIES + ["ts"]


def trimmed(readings: DataFrame) -> DataFrame:
    """Readings with a timestamp, names trimmed of Unicode white space (case kept)."""
    return (readings.where(F.col("ts").isNotNull())
            .withColumn("station", utrim("station"))
            .withColumn("pollutant", utrim("pollutant"))
            .withColumn("unit", utrim("unit")))


def series_select(readings: DataFrame, rules: Rules) -> DataFrame:
    """Which sent (station, pollutant, unit) series are accepted, with row and message counts."""
    t = trimmed(readings).select("batch_id", "station", "pollutant", "unit", "msg_id")
    return (t.repartition(tasks_for(readings), "batch_id", "msg_id").groupBy("batch_id", "station", "pollutant", "unit")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("msg_id").alias("messages"))
            .select("batch_id", "station", "pollutant", "unit",
                    accepted_pair(rules, F.col("pollutant"), F.col("unit")).alias("accepted"),
                    "rows", "messages"))


def clean_readings(readings: DataFrame, rules: Rules) -> DataFrame:
    """One reading per (batch_id, station, pollutant, ts) of the configured series.

    The smallest msg_id wins, even when its value is missing or invalid;
    `valid` is the status check (no status sent, or `ok`)."""
    t = trimmed(readings).where(accepted_pair(rules, F.col("pollutant"), F.col("unit")))
    t = t.select(*KEY, "msg_id",
                 nan_to_null(F.col("value")).alias("value"),
                 is_ok_status(F.col("status"), F.col("has_status")).alias("valid"))
    dedup = t.repartition(tasks_for(readings), *KEY).groupBy(*KEY).agg(
        F.min("msg_id").alias("msg_id"),
        F.min_by("value", "msg_id").alias("value"),
        F.min_by("valid", "msg_id").alias("valid"))
    return dedup.select("batch_id", "station", "pollutant",
                        rule_value(rules, F.col("pollutant"), "unit").alias("unit"),
                        "ts", "value", "valid", "msg_id")


def mask_columns(value: str = "value", valid: str = "valid") -> list:
    """Index mask keeps valid values above zero; category mask keeps valid values from zero up."""
    v, ok = F.col(value), F.col(valid)
    return [F.when(ok & (v > 0), v).alias("ica_value"), F.when(ok & (v >= 0), v).alias("nom_value")]


def masked_readings(clean: DataFrame) -> DataFrame:
    return clean.select("batch_id", "station", "pollutant", "ts", *mask_columns())


def batch_bounds(readings: DataFrame) -> DataFrame:
    """First and last timestamp of each batch over all its rows (any pollutant)."""
    return (readings.where(F.col("ts").isNotNull())
            .groupBy("batch_id").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")))
