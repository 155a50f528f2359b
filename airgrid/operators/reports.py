"""The four reports: hourly and daily index (ICA), hourly and daily health category (NOM).

Each takes the windowed grid (`windows.with_windows`), so all four share one
shuffle by series. Daily groups add the calendar day to the series key; the
grid is already partitioned by series, so the daily aggregate needs no new
exchange either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.functions.bands import category_severity, ica_index, let, nom_category, rule_value
from airgrid.functions.numbers import round_half_even_exact, settled_mean
from airgrid.operators.feed import SERIES
from airgrid.rules import DAY_HOURS, Rules

ICA_HOURLY = ["batch_id", "ts", "station", "pollutant", "ica"]
NOM_HOURLY = ["batch_id", "ts", "station", "pollutant", "unit", "concentration", "category", "severity"]
ICA_DAILY = ["batch_id", "day", "station", "pollutant", "ica"]
NOM_DAILY = ["batch_id", "day", "station", "pollutant", "unit", "concentration", "category", "severity"]


def by_pollutant(rules: Rules, basis: dict[str, Column]) -> Column:
    """Pick a column per pollutant; pollutants without one give null."""
    out = None
    for r in rules.pollutants:
        if r.pollutant in basis:
            cond = F.col("pollutant") == r.pollutant
            out = F.when(cond, basis[r.pollutant]) if out is None else out.when(cond, basis[r.pollutant])
    return out if out is not None else F.lit(None).cast("double")


def rounded(rules: Rules, c: Column) -> Column:
    """Round to the pollutant's decimals as Python's round does (exact binary value,
    ties to even)."""
    def body(x):
        out = None
        for d in sorted({r.decimals for r in rules.pollutants}):
            cond = F.col("pollutant").isin([r.pollutant for r in rules.pollutants if r.decimals == d])
            out = (F.when(cond, round_half_even_exact(x, d)) if out is None
                   else out.when(cond, round_half_even_exact(x, d)))
        return out
    return let(c, body)


def regulatory_round(rules: Rules, c: Column) -> Column:
    """Rounded concentration; a result of 0 becomes null (suppressed)."""
    return F.nullif(rounded(rules, c), F.lit(0.0))


def with_category(rules: Rules, df: DataFrame, basis: Column) -> DataFrame:
    """Add unit, concentration (report units, rounded, zero suppressed), category and severity
    to every row; rows keep null concentrations."""
    out = df.select("*", rule_value(rules, F.col("pollutant"), "report_unit").alias("unit"),
                    (basis / rule_value(rules, F.col("pollutant"), "divisor")).alias("_c"))
    out = out.select(*[c for c in out.columns if c != "_c"],
                     regulatory_round(rules, F.col("_c")).alias("concentration"))
    cat = nom_category(rules, F.col("pollutant"), F.col("concentration"))
    return out.select("*", cat.alias("category")).select(
        "*", category_severity(rules, F.col("category")).alias("severity"))


def classified(rules: Rules, df: DataFrame, basis: Column, period: str) -> DataFrame:
    """Rows with a concentration, with its category and severity."""
    keep = df.select("batch_id", period, "station", "pollutant", basis.alias("_basis"))
    out = with_category(rules, keep, F.col("_basis")).where(F.col("concentration").isNotNull())
    return out.drop("_basis")


# ---- hourly ---------------------------------------------------------------

def ica_column(rules: Rules) -> Column:
    """Index of the trailing mean; the mean is converted to report units after averaging."""
    return ica_index(rules, F.col("pollutant"), F.col("ica_mean") / rule_value(rules, F.col("pollutant"), "divisor"))


def ica_hourly(rules: Rules, windowed: DataFrame) -> DataFrame:
    return (windowed.select("batch_id", "ts", "station", "pollutant", ica_column(rules).alias("ica"))
            .where(F.col("ica").isNotNull()))


def with_hourly_results(rules: Rules, windowed: DataFrame) -> DataFrame:
    """Every grid row with its (nullable) index and category-report values."""
    base = windowed.select("batch_id", "ts", "station", "pollutant", "k", ica_column(rules).alias("ica"),
                           nom_hourly_basis(rules).alias("_basis"))
    return with_category(rules, base, F.col("_basis")).drop("_basis")


def nom_hourly_basis(rules: Rules) -> Column:
    kinds = {"hour": F.col("nom_value"), "mean8": F.col("mean8")}
    basis = {}
    for r in rules.pollutants:
        kind = rules.hourly_basis.get(r.pollutant)
        if kind == "nowcast":
            basis[r.pollutant] = F.col("nowcast") * F.lit(r.nowcast_factor)
        elif kind in kinds:
            basis[r.pollutant] = kinds[kind]
    return by_pollutant(rules, basis)


def nom_hourly(rules: Rules, windowed: DataFrame) -> DataFrame:
    """Regulated hourly concentration and category: the hour's value for O3, NO2 and SO2,
    the 8-hour mean for CO, NowCast times its factor for particulates."""
    return classified(rules, windowed, nom_hourly_basis(rules), "ts").select(*NOM_HOURLY)


# ---- daily ----------------------------------------------------------------

def daily_stats(rules: Rules, windowed: DataFrame) -> DataFrame:
    """Per (batch, series, day): means under both masks (18 of 24 hours), the highest hour,
    the highest 8-hour mean ending in the day, and hour counts."""
    need = rules.min_count(DAY_HOURS)
    g = windowed.groupBy(*SERIES, F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("grid_hours"),
        F.count("ica_value").alias("index_hours"),
        F.count("nom_value").alias("category_hours"),
        F.sum("ica_value").alias("ica_sum"),
        F.sum("nom_value").alias("nom_sum"),
        F.max("nom_value").alias("max_value"),
        F.max("mean8").alias("max_mean"))
    return g.select(
        *SERIES, "day", "grid_hours", "index_hours", "category_hours",
        F.when(F.col("index_hours") >= need,
               settled_mean(F.col("ica_sum"), F.col("index_hours"))).alias("ica_mean"),
        F.when(F.col("category_hours") >= need,
               settled_mean(F.col("nom_sum"), F.col("category_hours"))).alias("nom_mean"),
        "max_value", "max_mean")


def nom_daily_basis(rules: Rules) -> Column:
    kinds = {"max": F.col("max_value"), "max8": F.col("max_mean"), "mean": F.col("nom_mean")}
    return by_pollutant(rules, {r.pollutant: kinds[rules.daily_basis[r.pollutant]]
                                for r in rules.pollutants if rules.daily_basis.get(r.pollutant) in kinds})


def nom_daily(rules: Rules, stats: DataFrame) -> DataFrame:
    """Daily regulated concentration and category: daily maximum for O3, NO2 and SO2, highest
    8-hour mean for CO, daily mean for particulates (no NowCast factor)."""
    return classified(rules, stats, nom_daily_basis(rules), "day").select(*NOM_DAILY)


def ica_daily_column(rules: Rules) -> Column:
    """Index of the daily mean (index mask); an index of 0 is dropped."""
    return F.nullif(ica_column(rules), F.lit(0))


def ica_daily(rules: Rules, stats: DataFrame) -> DataFrame:
    return (stats.select("batch_id", "day", "station", "pollutant", ica_daily_column(rules).alias("ica"))
            .where(F.col("ica").isNotNull()))


def with_daily_results(rules: Rules, stats: DataFrame) -> DataFrame:
    """Every day of each series with its (nullable) index and category-report values."""
    base = stats.select("batch_id", "day", "station", "pollutant", ica_daily_column(rules).alias("ica"),
                        nom_daily_basis(rules).alias("_basis"))
    return with_category(rules, base, F.col("_basis")).drop("_basis")
