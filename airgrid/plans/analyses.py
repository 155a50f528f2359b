"""Analyses for the network's operators: bad-air episodes, the published station index,
zone capture, and the cross-check of the feed against the workbook exports.

Where batches overlap, the greatest batch_id wins each hour or day of a series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.functions.bands import ica_fill, severity_category
from airgrid.operators.feed import masked_readings
from airgrid.operators.rollups import zone_members
from airgrid.operators.sizing import checked_broadcast
from airgrid.plans.feed import FeedPlan
from airgrid.plans.sheets import sheet_readings
from airgrid.rules import Rules
from airgrid.sources.sheets import clean_from_sheets


def bad_air_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of hours at Mala or worse per station and pollutant, with length and peak."""
    p = FeedPlan(spark, folder)
    return episodes(p.rules, p.nom_hourly)


def episodes(rules: Rules, nom_hourly: DataFrame) -> DataFrame:
    """Bad hours one hour apart share an episode. Less its number in the series, each hour of an
    episode gives the same time; feeds that report at other minutes are numbered apart."""
    hours = (nom_hourly.where(F.col("category").isNotNull()).groupBy("station", "pollutant", "ts")
             .agg(F.max_by(F.struct("severity", "concentration"), "batch_id").alias("hour"))
             .where(F.col("hour.severity") >= rules.severity("Mala")))
    minute = F.date_format("ts", "mm:ss.SSSSSS")
    number = F.row_number().over(Window.partitionBy("station", "pollutant", minute).orderBy("ts"))
    runs = hours.withColumn("number", number).withColumn(
        "run", F.col("ts") - F.make_dt_interval(F.lit(0), F.col("number")))
    return (runs.groupBy("station", "pollutant", "run")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("hours"),
                 F.max("hour.severity").alias("severity"), F.max("hour.concentration").alias("peak"))
            .select("station", "pollutant", "start_ts", "end_ts", "hours",
                    severity_category(rules, F.col("severity")).alias("worst"), "peak"))


def station_index_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The one index a station is published with each day: its highest, with the pollutants that reach it."""
    p = FeedPlan(spark, folder)
    return station_index(p.rules, p.ica_daily)


def station_index(rules: Rules, ica_daily: DataFrame) -> DataFrame:
    latest = ica_daily.groupBy("station", "pollutant", "day").agg(F.max_by("ica", "batch_id").alias("ica"))
    days = latest.where(F.col("ica").isNotNull()).groupBy("station", "day").agg(
        F.max("ica").alias("ica"), F.collect_list(F.struct("pollutant", "ica")).alias("all"))
    highest = F.filter("all", lambda x: x["ica"] == F.col("ica"))
    return days.select("station", "day", "ica", F.array_sort(highest["pollutant"]).alias("responsible"),
                       F.size("all").alias("n_pollutants"), ica_fill(rules, F.col("ica")).alias("fill"))


def zone_capture_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each zone's configured series that have a valid hour each day."""
    p = FeedPlan(spark, folder)
    return zone_capture(p.rules, p.daily, p.zones)


def zone_capture(rules: Rules, daily: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per zone and day of `daily`, silent zones included. Every station of a zone is
    configured with every pollutant of the rules, whether it ever reports or not."""
    series = daily.groupBy("station", "pollutant", "day").agg(F.max("category_hours").alias("hours"))
    stations, _ = checked_broadcast(series.groupBy("station", "day").agg(F.count_if(F.col("hours") >= 1).alias("n")))
    members = zone_members(zones)
    # The zone table has a fixed size, so its zones can be listed with every day.
    sizes = [F.struct(F.lit(r["zone"]).alias("zone"), F.lit(r["count"]).alias("stations"))
             for r in members.groupBy("zone").count().collect()]
    listed = F.explode(F.array(*sizes).cast("array<struct<zone:string,stations:int>>"))
    grid = stations.select("day").distinct().select("day", listed.alias("z")).select("day", "z.*")
    found = (stations.where("n > 0").join(F.broadcast(members), "station").groupBy("zone", "day")
             .agg(F.sum("n").alias("reporting"), F.count("*").alias("stations_reporting")))
    configured = F.col("stations") * len(rules.names)
    reporting = F.coalesce("reporting", F.lit(0))
    return grid.join(found, ["zone", "day"], "left").select(
        "zone", "day", configured.cast("int").alias("configured"), reporting.cast("int").alias("reporting"),
        (reporting / configured).alias("share"), "stations",
        F.coalesce("stations_reporting", F.lit(0)).cast("int").alias("stations_reporting"),
        (reporting >= F.ceil(configured * F.lit(rules.coverage))).alias("sufficient"))


def feed_sheet_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Hours that only the feed or only the workbooks have, and hours whose values differ, by series and month."""
    return reconcile(masked_readings(FeedPlan(spark, folder).clean),
                     masked_readings(clean_from_sheets(sheet_readings(spark, folder))))


def reconcile(feed: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compare the category values (`nom_value`) of two sets of masked readings. Both are grouped together by
    hour, so a series that holds much of the data is combined before it is shuffled."""
    columns = ["station", "pollutant", "ts", F.struct("batch_id", "nom_value").alias("reading")]
    both = (feed.select(*columns, F.lit(True).alias("fed")).unionByName(sheets.select(*columns, F.lit(False).alias("fed")))
            .where(F.col("reading.nom_value").isNotNull()))
    hours = both.groupBy("station", "pollutant", "ts").agg(
        F.max(F.when(F.col("fed"), F.col("reading")))["nom_value"].alias("feed"),
        F.max(F.when(~F.col("fed"), F.col("reading")))["nom_value"].alias("sheet"))
    return hours.groupBy("station", "pollutant", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count_if(F.col("feed").isNotNull() & F.col("sheet").isNotNull()).alias("in_both"),
        F.count_if(F.col("sheet").isNull()).alias("feed_only"), F.count_if(F.col("feed").isNull()).alias("sheet_only"),
        F.count_if(F.col("feed") != F.col("sheet")).alias("differing"),
        F.avg(F.abs(F.col("feed") - F.col("sheet"))).alias("mean_gap"))
