"""The daily bulletin: workbook sheets to the published daily category report and its views.

Each edition of the bulletin holds

* `report`: the merged daily report, long, in time order;
* `general`: the same report wide, a category and a quantity column for each series and the
  worst category of the day. It is the history that the next edition starts from;
* `station` and `zone`: the same for each station (`name=<station>`) and each zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.bands import rule_value
from airgrid.operators import history as hist
from airgrid.operators.published import view_categories, view_series
from airgrid.plans.sheets import ingest, ingested_plan
from airgrid.rules import Rules
from airgrid.session import new_run_dir
from airgrid.sources.editions import Editions
from airgrid.sources.tables import report_history, sheet_rows, zones
from airgrid.sources.wide import WORST, read_wide, write_wide

REPORT = "nom_daily"
CELLS = ["day", "station", "pollutant", "unit", "concentration", "category"]
COLUMNS = ["view", "name", "day", "station", "pollutant", "concentration", "category", "view_category", "n_series",
           "n_categorized"]


class Bulletin:
    """The editions of one network's bulletin below `root`."""

    def __init__(self, spark: SparkSession, root: str, rules: Rules, zone_table: DataFrame):
        self.spark = spark
        self.editions = Editions(spark, root)
        self.rules = rules
        self.zones = zone_table

    def history(self) -> DataFrame:
        """The latest edition's report (CELLS), one row per day and series; empty before the first.

        An edition that cannot be read is an error, not an empty history."""
        latest = self.editions.latest()
        if latest is None:
            return self.spark.createDataFrame([], "day date, station string, pollutant string, unit string, "
                                                  "concentration double, category string")
        return read_wide(self.spark, f"{latest}/general")

    def publish(self, new: DataFrame, series: DataFrame) -> str:
        """Merge `new` (CELLS and batch_id) into the history, whole days at a time, and publish an edition.

        `series` (station, pollutant) names the series of the new data, those without values
        included. Publishing the same data again gives the same report."""
        new = hist.latest_batch_wins(new, "day").withColumn("unit", self.report_unit()).select(*CELLS)
        stored = self.history()
        merged = stored.join(new.select("day").distinct(), "day", "left_anti").unionByName(new)
        known = stored.select("station", "pollutant", "unit").unionByName(
            series.select("station", "pollutant", self.report_unit().alias("unit")))
        # A series without a value of its own is kept as a row without a day.
        named = known.distinct().select(*[F.col(c) if c in known.columns else F.lit(None).cast(t).alias(c)
                                          for c, t in stored.dtypes])
        return self.editions.publish(lambda folder: self._write(merged.unionByName(named), folder))

    def report_unit(self):
        """Unit of a series' reports; columns of pollutants without one carry a dash."""
        return F.coalesce(rule_value(self.rules, F.col("pollutant"), "report_unit"), F.lit("-"))

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.repartitionByRange("day").sortWithinPartitions("day", "station", "pollutant").write.parquet(f"{folder}/report")
        report = self.spark.read.schema(rows.schema).parquet(f"{folder}/report")
        members = view_series(report.select("station", "pollutant").distinct(), self.zones)
        worst = view_categories(self.rules, report, members, "day")
        worst.write.parquet(f"{folder}/worst")
        worst = self.spark.read.schema(worst.schema).parquet(f"{folder}/worst")
        days = report.select("day").where(F.col("day").isNotNull()).distinct()

        def of_view(view, name):
            found = worst.where((F.col("view") == view) & (F.col("name") == name))
            return days.join(found, "day", "left").select("day", F.col("view_category").alias("category"))
        write_wide(report, of_view("general", "General"), f"{folder}/general")
        self._write_stations(report, days, worst, f"{folder}/station")
        # Zones are a rule table of fixed size.
        for zone, in members.where(F.col("view") == "zone").select("name").distinct().orderBy("name").collect():
            inside = report.join(self.zones.where(F.col("zone") == zone).select("station").distinct(), "station")
            write_wide(inside.select(*CELLS), of_view("zone", zone), f"{folder}/zone/name={zone}")

    def _write_stations(self, report: DataFrame, days: DataFrame, worst: DataFrame, target: str) -> None:
        """All stations in one write: a station's series are its pollutants, so its columns are known."""
        cells = report.where(F.col("day").isNotNull()).groupBy("station", "day").pivot(
            "pollutant", [r.pollutant for r in self.rules.pollutants]).agg(
            F.first("category").alias("c"), F.first("concentration").alias("q"))
        columns = []
        for r in self.rules.pollutants:
            columns += [F.col(f"`{r.pollutant}_c`").alias(f"AIRE_{r.pollutant}"),
                        F.col(f"`{r.pollutant}_q`").alias(f"CANTIDAD_{r.report_unit}_{r.pollutant}")]
        of_station = worst.where(F.col("view") == "station").select(
            F.col("name").alias("station"), "day", F.col("view_category").alias(WORST))
        (cells.join(of_station, ["station", "day"], "left")
         .select(F.col("station").alias("name"), F.date_format("day", "yyyy-MM-dd").alias("day"), *columns, WORST)
         .repartitionByRange("name", "day").sortWithinPartitions("name", "day")
         .write.partitionBy("name").parquet(target))

    def rows(self) -> DataFrame:
        """The latest edition, one row per view, day and series of the view (COLUMNS)."""
        latest = self.editions.latest()
        report = self.history()
        members = view_series(report.select("station", "pollutant").distinct(), self.zones)
        sizes = members.groupBy("view", "name").agg(F.count(F.lit(1)).cast("int").alias("n_series"))
        worst = self.spark.read.parquet(f"{latest}/worst").drop("n_series")
        return (report.join(members, ["station", "pollutant"]).join(sizes, ["view", "name"])
                .join(worst, ["view", "name", "day"], "left")
                .withColumn("n_categorized", F.coalesce("n_categorized", F.lit(0))).select(*COLUMNS))


def start_from_history(bulletin: Bulletin, history: DataFrame) -> None:
    """Publish the first edition from stored long report rows, all of whose series stay known."""
    stored = history.where(F.col("report") == REPORT)
    current = hist.history_replay(stored).select(
        F.to_date("period").alias("day"), "station", "pollutant",
        bulletin.report_unit().alias("unit"), "concentration", "category",
        F.lit("").alias("batch_id"))
    bulletin.publish(current, stored.select("station", "pollutant").distinct())


def daily_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    """Whole daily job: the sheets' daily category report, merged into the stored one and published
    with general, station and zone views. Returns the published rows."""
    rules = Rules.from_tables(spark, folder)
    run = new_run_dir(spark, "daily_bulletin")
    plan = ingested_plan(spark, folder, rules, ingest(spark, sheet_rows(spark, folder), rules, f"{run}/ingest"))
    plan.nom_daily.write.parquet(f"{run}/new")
    new = spark.read.schema(plan.nom_daily.schema).parquet(f"{run}/new")
    series = plan.clean.join(new.select("batch_id").distinct(), "batch_id", "left_semi").select(
        "station", "pollutant").distinct()
    bulletin = Bulletin(spark, f"{run}/bulletin", rules, zones(spark, folder))
    start_from_history(bulletin, report_history(spark, folder))
    bulletin.publish(new, series)
    return bulletin.rows()
