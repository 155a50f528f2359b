"""Report jobs over the long readings feed of a table folder.

Each function takes a session and a table folder (`<folder>/<name>.parquet`)
and returns a lazy DataFrame. They share `FeedPlan`, which builds the cleaned
feed, its hourly grid and the trailing windows once per job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import feed as feed_ops
from airgrid.operators import reports, rollups
from airgrid.operators.grid import GRID_COLUMNS, hourly_grid
from airgrid.operators.sizing import checked_broadcast
from airgrid.operators.windows import nowcast as nowcast_rows
from airgrid.operators.windows import rolling_mean as rolling_rows
from airgrid.operators.windows import with_windows
from airgrid.plans.outputs import write_report, written
from airgrid.rules import Rules
from airgrid.sources.tables import read_table
from airgrid.sources.tables import readings as read_readings


class FeedPlan:
    """The shared stages of the feed reports, built lazily."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules | None = None,
                 readings: DataFrame | None = None, clean: DataFrame | None = None,
                 bounds: DataFrame | None = None):
        """`readings` defaults to the folder's feed. Other sources (decoded sheets, a stream's
        stored state) pass their own cleaned rows and batch bounds instead."""
        self.spark = spark
        self.folder = folder
        self.rules = rules or Rules.from_tables(spark, folder)
        self._readings = readings
        self._clean = clean
        self._bounds = bounds

    @cached_property
    def readings(self) -> DataFrame:
        return self._readings if self._readings is not None else read_readings(self.spark, self.folder)

    @cached_property
    def clean(self) -> DataFrame:
        return self._clean if self._clean is not None else feed_ops.clean_readings(self.readings, self.rules)

    @cached_property
    def bounds(self) -> DataFrame:
        return self._bounds if self._bounds is not None else feed_ops.batch_bounds(self.readings)

    @cached_property
    def stored_bounds(self) -> tuple[DataFrame, bool]:
        """`bounds`, computed once, and whether they are small enough to be broadcast."""
        return checked_broadcast(self.bounds)

    @cached_property
    def grid(self) -> DataFrame:
        if self._bounds is not None:  # a stored table, whose size the planner knows
            return hourly_grid(self.clean, self._bounds, bounds_broadcast=False)
        return hourly_grid(self.clean, *self.stored_bounds)

    @cached_property
    def windowed(self) -> DataFrame:
        return with_windows(self.grid, self.rules)

    @cached_property
    def daily(self) -> DataFrame:
        return reports.daily_stats(self.rules, self.windowed)

    @cached_property
    def ica_hourly(self) -> DataFrame:
        return reports.ica_hourly(self.rules, self.windowed)

    @cached_property
    def nom_hourly(self) -> DataFrame:
        return reports.nom_hourly(self.rules, self.windowed)

    @cached_property
    def nom_daily(self) -> DataFrame:
        return reports.nom_daily(self.rules, self.daily)

    @cached_property
    def ica_daily(self) -> DataFrame:
        return reports.ica_daily(self.rules, self.daily)

    @cached_property
    def results(self) -> DataFrame:
        """Every grid hour with its nullable index and category-report values."""
        return reports.with_hourly_results(self.rules, self.windowed)

    @cached_property
    def daily_results(self) -> DataFrame:
        """Every day of each series with its nullable index and category-report values."""
        return reports.with_daily_results(self.rules, self.daily)

    @cached_property
    def series(self) -> DataFrame:
        """Series of the cleaned feed per batch, all-null ones included."""
        return rollups.station_series(self.clean)

    @cached_property
    def zones(self) -> DataFrame:
        return read_table(self.spark, self.folder, "zones")


# ---- cleaning -------------------------------------------------------------

def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings of the configured series with a validity flag."""
    return FeedPlan(spark, folder).clean


def masked_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The value each report may use: index mask (> 0) and category mask (>= 0)."""
    return feed_ops.masked_readings(FeedPlan(spark, folder).clean)


def series_select(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and dropped sent series with their row and message counts."""
    p = FeedPlan(spark, folder)
    return feed_ops.series_select(p.readings, p.rules)


def unit_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings in report units (gases ppb / 1000 = ppm)."""
    p = FeedPlan(spark, folder)
    from airgrid.functions.bands import rule_value
    m = feed_ops.masked_readings(p.clean).where(F.col("nom_value").isNotNull())
    return m.select("batch_id", "station", "pollutant", "ts",
                    rule_value(p.rules, F.col("pollutant"), "report_unit").alias("report_unit"),
                    (F.col("nom_value") / rule_value(p.rules, F.col("pollutant"), "divisor")).alias("concentration"))


def regulatory_round(spark: SparkSession, folder: str) -> DataFrame:
    """Report-unit concentrations rounded to regulatory decimals; zero results suppressed."""
    p = FeedPlan(spark, folder)
    u = unit_convert(spark, folder)
    r = reports.regulatory_round(p.rules, F.col("concentration"))
    return u.select("batch_id", "station", "pollutant", "ts", "concentration", r.alias("rounded"),
                    r.isNull().alias("suppressed"))


# ---- grid and windows -----------------------------------------------------

def hourly_grid_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's series on a gap-free hourly grid."""
    return FeedPlan(spark, folder).grid.select(*GRID_COLUMNS)


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing mean over each pollutant's index window (75% coverage)."""
    return rolling_rows(FeedPlan(spark, folder).windowed)


def nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-hour NowCast of particulate series (no factor)."""
    return nowcast_rows(FeedPlan(spark, folder).windowed)


# ---- daily statistics -----------------------------------------------------

def daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    d = FeedPlan(spark, folder).daily
    return (d.where(F.col("ica_mean").isNotNull() | F.col("nom_mean").isNotNull())
            .select("batch_id", "station", "pollutant", "day", "ica_mean", "nom_mean"))


def daily_max(spark: SparkSession, folder: str) -> DataFrame:
    p = FeedPlan(spark, folder)
    names = [r.pollutant for r in p.rules.pollutants if p.rules.daily_basis.get(r.pollutant) == "max"]
    return (p.daily.where(F.col("pollutant").isin(names) & F.col("max_value").isNotNull())
            .select("batch_id", "station", "pollutant", "day", "max_value"))


def daily_max_rolling(spark: SparkSession, folder: str) -> DataFrame:
    p = FeedPlan(spark, folder)
    names = [r.pollutant for r in p.rules.pollutants if p.rules.daily_basis.get(r.pollutant) == "max8"]
    return (p.daily.where(F.col("pollutant").isin(names) & F.col("max_mean").isNotNull())
            .select("batch_id", "station", "pollutant", "day", "max_mean"))


def series_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    p = FeedPlan(spark, folder)
    need = p.rules.min_count(24)
    return p.daily.select("batch_id", "station", "pollutant", "day",
                          F.col("grid_hours").cast("int").alias("grid_hours"),
                          F.col("index_hours").cast("int").alias("index_hours"),
                          F.col("category_hours").cast("int").alias("category_hours"),
                          (F.col("index_hours") >= need).alias("index_ok"),
                          (F.col("category_hours") >= need).alias("category_ok"))


# ---- reports --------------------------------------------------------------

def ica_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly index per station and pollutant."""
    return written(FeedPlan(spark, folder).ica_hourly, "ica_hourly")


def nom_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly regulated concentration and health category."""
    return written(FeedPlan(spark, folder).nom_hourly, "nom_hourly")


def nom_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily regulated concentration and health category; days are also stored as `yyyy-MM-dd`."""
    return written(FeedPlan(spark, folder).nom_daily, "nom_daily")


def ica_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily index from the daily mean."""
    return written(FeedPlan(spark, folder).ica_daily, "ica_daily")


# ---- jobs that write ------------------------------------------------------------

def write_reports(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Compute the four reports of the folder's feed and write each below `out`."""
    plan = FeedPlan(spark, folder)
    paths = {}
    for report in ("ica_hourly", "nom_hourly", "ica_daily", "nom_daily"):
        paths[report] = f"{out}/{report}"
        write_report(getattr(plan, report), paths[report])
    return paths
