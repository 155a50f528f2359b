"""Rollup, view and styling jobs over the feed reports.

Each function takes a session and a table folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import rollups, views
from airgrid.operators.reports import ICA_HOURLY
from airgrid.operators.sizing import tasks_for
from airgrid.plans.feed import FeedPlan
from airgrid.plans.outputs import staged, written

ZONE_NOM = ["batch_id", "ts", "station", "pollutant", "unit", "concentration", "category"]


def network_worst(spark: SparkSession, folder: str) -> DataFrame:
    """Worst hourly category across all series of each batch."""
    p = FeedPlan(spark, folder)
    return rollups.network_worst(p.rules, p.nom_hourly, "ts")


def network_worst_daily(spark: SparkSession, folder: str) -> DataFrame:
    p = FeedPlan(spark, folder)
    return rollups.network_worst(p.rules, p.nom_daily, "day")


def station_worst(spark: SparkSession, folder: str) -> DataFrame:
    """Worst hourly category per station under the three-quarter coverage rule."""
    p = FeedPlan(spark, folder)
    return rollups.station_worst(p.rules, p.nom_hourly, p.series, "ts")


def station_worst_daily(spark: SparkSession, folder: str) -> DataFrame:
    p = FeedPlan(spark, folder)
    return rollups.station_worst(p.rules, p.nom_daily, p.series, "day")


def zone_worst(spark: SparkSession, folder: str) -> DataFrame:
    """Worst hourly category per zone over all series of its stations."""
    p = FeedPlan(spark, folder)
    return rollups.zone_worst(p.rules, p.nom_hourly, p.series, p.zones, "ts")


def zone_worst_daily(spark: SparkSession, folder: str) -> DataFrame:
    p = FeedPlan(spark, folder)
    return rollups.zone_worst(p.rules, p.nom_daily, p.series, p.zones, "day")


def zone_view(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly category report cut by zone."""
    p = FeedPlan(spark, folder)
    return rollups.zone_view(p.nom_hourly, p.zones, ZONE_NOM)


def zone_view_ica(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly index report cut by zone."""
    p = FeedPlan(spark, folder)
    return rollups.zone_view(p.ica_hourly, p.zones, ICA_HOURLY)


def station_view_ica(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station index view over every hour of the report."""
    results = FeedPlan(spark, folder).results.select("batch_id", "ts", "station", "pollutant", "ica")
    return views.station_view_ica(staged(results, "station_view_ica"))


def station_view_nom(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station category view over every hour of the report, with the station's worst."""
    p = FeedPlan(spark, folder)
    results = staged(p.results.drop("ica"), "station_view_nom")
    report = results.where(F.col("concentration").isNotNull())
    return views.station_view_nom(results, rollups.station_worst(p.rules, report, p.series, "ts"))


def ica_color(spark: SparkSession, folder: str) -> DataFrame:
    p = FeedPlan(spark, folder)
    return views.ica_color(p.rules, p.ica_hourly)


def category_style(spark: SparkSession, folder: str) -> DataFrame:
    p = FeedPlan(spark, folder)
    return views.category_style(p.rules, p.nom_hourly)


def ica_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly index report with one column per series."""
    return views.ica_wide(written(FeedPlan(spark, folder).ica_hourly, "ica_wide"))


def nom_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly category report with category and quantity columns per series and the
    network worst."""
    p = FeedPlan(spark, folder)
    report = written(p.nom_hourly, "nom_wide")
    return views.nom_wide(report, rollups.network_worst(p.rules, report, "ts"))


def empty_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Grid hours each hourly report drops because every series of the batch is null there."""
    r = FeedPlan(spark, folder).results
    per_hour = r.groupBy("batch_id", "ts").agg(F.count("ica").alias("n_ica"),
                                               F.count("concentration").alias("n_nom"))
    reports = F.array(F.when(F.col("n_ica") == 0, F.lit("ica_hourly")),
                      F.when(F.col("n_nom") == 0, F.lit("nom_hourly")))
    return (per_hour.select("batch_id", "ts", F.explode(F.array_compact(reports)).alias("report")))


def category_hours_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Hours per health category, station, pollutant and month; overlapping batches resolved
    in favour of the greatest batch_id."""
    p = FeedPlan(spark, folder)
    rows = p.nom_hourly.where(F.col("category").isNotNull())
    latest = rows.groupBy("station", "pollutant", "ts").agg(F.max_by("severity", "batch_id").alias("severity"))
    from airgrid.functions.bands import severity_category
    return (latest.groupBy("station", "pollutant", F.trunc(F.to_date("ts"), "month").alias("month"), "severity")
            .agg(F.count(F.lit(1)).alias("hours"))
            .select("station", "pollutant", "month", severity_category(p.rules, F.col("severity")).alias("category"),
                    "hours"))


def exceedance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days per station, pollutant and year at Mala or worse, with the year's worst category."""
    p = FeedPlan(spark, folder)
    rows = p.nom_daily.where(F.col("category").isNotNull())
    latest = rows.groupBy("station", "pollutant", "day").agg(F.max_by("severity", "batch_id").alias("severity"))
    bad = p.rules.severity("Mala")
    from airgrid.functions.bands import severity_category
    g = latest.groupBy("station", "pollutant", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("severity") >= bad).alias("bad_days"),
        F.max("severity").alias("_worst"))
    return g.select("station", "pollutant", "year", "days", "bad_days",
                    severity_category(p.rules, F.col("_worst")).alias("worst"))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed batch: redeliveries, corrections, missing and off-grid times, invalid
    statuses and hours filled by the grid."""
    p = FeedPlan(spark, folder)
    tasks = tasks_for(p.readings)
    r = p.readings.select("batch_id", "msg_id", "ts").join(p.stored_bounds[0], "batch_id", "left")
    sec = F.timestamp_diff("SECOND", F.col("lo"), F.col("ts"))
    base = r.repartition(tasks, "batch_id", "msg_id").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("msg_id")).alias("redelivered"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("ts").isNotNull() & (sec % 3600 != 0)).alias("off_grid"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    from airgrid.operators.feed import KEY, trimmed
    from airgrid.functions.bands import accepted_pair
    acc = trimmed(p.readings).where(accepted_pair(p.rules, F.col("pollutant"), F.col("unit"))).select(*KEY, "msg_id")
    corrections = (acc.repartition(tasks, *KEY).groupBy(*KEY).agg((F.min("msg_id") != F.max("msg_id")).alias("_c"))
                   .groupBy("batch_id").agg(F.count_if("_c").alias("corrections")))
    invalid = p.clean.groupBy("batch_id").agg(F.count_if(~F.col("valid")).alias("invalid"))
    filled = p.grid.groupBy("batch_id").agg(F.count_if("filled").alias("filled_hours"))
    out = base.join(corrections, "batch_id", "left").join(invalid, "batch_id", "left").join(filled, "batch_id", "left")
    return out.select("batch_id", "rows", "redelivered", "null_ts", "off_grid",
                      F.coalesce("corrections", F.lit(0)).alias("corrections"),
                      F.coalesce("invalid", F.lit(0)).alias("invalid"), "first_ts", "last_ts",
                      F.coalesce("filled_hours", F.lit(0)).alias("filled_hours"))


def data_capture_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Data capture of each series per month: hours of the calendar month, hours for which some
    batch has a value valid for the category report, their share, and whether the month meets
    the three-quarter rule."""
    p = FeedPlan(spark, folder)
    return monthly_capture(p.grid, p.rules.coverage)


def monthly_capture(grid: DataFrame, coverage: float) -> DataFrame:
    hours = grid.groupBy("station", "pollutant", "ts").agg(F.max(F.col("nom_value").isNotNull()).alias("valid"))
    months = hours.groupBy("station", "pollutant", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count_if("valid").alias("valid_hours"))
    month_hours = (F.dayofmonth(F.last_day("month")) * 24).cast("long")
    share = F.col("valid_hours") / month_hours
    return months.select("station", "pollutant", "month", month_hours.alias("month_hours"), "valid_hours",
                         share.alias("capture"), (share >= F.lit(coverage)).alias("complete"))


def index_hours_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Hours per index colour band, station, pollutant and month; overlapping batches resolved
    in favour of the greatest batch_id."""
    p = FeedPlan(spark, folder)
    latest = p.ica_hourly.groupBy("station", "pollutant", "ts").agg(F.max_by("ica", "batch_id").alias("ica"))
    banded = views.ica_color(p.rules, latest).where(F.col("fill").isNotNull())
    return (banded.groupBy("station", "pollutant", F.trunc(F.to_date("ts"), "month").alias("month"), "fill")
            .agg(F.count(F.lit(1)).alias("hours")))
