"""Trailing windows over each series' hourly grid: rolling means and NowCast.

All window expressions share one specification (partition by series, order
by hour), so Spark evaluates them in a single Window operator after a single
sort. Frames count grid rows, which on a gap-free grid are hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.bands import let
from airgrid.functions.numbers import settled_mean
from airgrid.operators.feed import SERIES
from airgrid.rules import CATEGORY_MEAN_HOURS, NOWCAST_HOURS, Rules


def series_order():
    return Window.partitionBy(*SERIES).orderBy("k")


def trailing(hours: int):
    return series_order().rowsBetween(-(hours - 1), 0)


def nowcast_weight(cmax: Column, cmin: Column) -> Column:
    """W = 1 when the window's maximum is 0, else max(1 - spread / max, 0.5) to two decimals,
    half to even on the scaled value."""
    raw = F.greatest(F.lit(1.0) - (cmax - cmin) / cmax, F.lit(0.5))
    return F.when(cmax == 0, F.lit(1.0)).otherwise(F.rint(raw * 100.0) / 100.0)


def nowcast_mean(c: list[Column], w: Column) -> Column:
    """sum(c_j W^j) / sum(W^j) over the present c_j, in Horner form; a gap keeps the exponents."""
    num = F.coalesce(c[-1], F.lit(0.0))
    den = F.when(c[-1].isNotNull(), 1.0).otherwise(0.0)
    for cj in reversed(c[:-1]):
        num = F.coalesce(cj, F.lit(0.0)) + w * num
        den = F.when(cj.isNotNull(), 1.0).otherwise(0.0) + w * den
    return num / den


def with_windows(grid: DataFrame, rules: Rules) -> DataFrame:
    """Add per grid hour:
    ica_mean, ica_n   trailing mean of ica_value over the pollutant's index window (coverage rule)
    mean8             8-hour trailing mean of nom_value, needing 6 of 8
    nowcast_weight, nowcast   12-hour NowCast of nom_value (no factor).

    The window functions fill plain columns first; the NowCast formula is then
    evaluated over those columns in a second projection, so generated code stays small."""
    cols = []
    sizes = sorted({r.ica_window for r in rules.pollutants})
    for n in sizes:
        cols += [F.sum("ica_value").over(trailing(n)).alias(f"_ica_s{n}"),
                 F.count("ica_value").over(trailing(n)).alias(f"_ica_c{n}")]
    cols += [F.sum("nom_value").over(trailing(CATEGORY_MEAN_HOURS)).alias("_nom_s8"),
             F.count("nom_value").over(trailing(CATEGORY_MEAN_HOURS)).alias("_nom_c8")]
    cols += [F.lag("nom_value", j).over(series_order()).alias(f"_c{j}") for j in range(1, NOWCAST_HOURS)]
    cols += [F.max("nom_value").over(trailing(NOWCAST_HOURS)).alias("_cmax"),
             F.min("nom_value").over(trailing(NOWCAST_HOURS)).alias("_cmin")]
    w = grid.select("*", *cols)

    ica_mean, ica_n = None, None
    for n in sizes:
        s, cnt = F.col(f"_ica_s{n}"), F.col(f"_ica_c{n}")
        cond = F.col("pollutant").isin([r.pollutant for r in rules.pollutants if r.ica_window == n])
        m = F.when(cnt >= rules.min_count(n), settled_mean(s, cnt))
        ica_mean = F.when(cond, m) if ica_mean is None else ica_mean.when(cond, m)
        ica_n = F.when(cond, cnt) if ica_n is None else ica_n.when(cond, cnt)
    s8, c8 = F.col("_nom_s8"), F.col("_nom_c8")
    lags = [F.col("nom_value")] + [F.col(f"_c{j}") for j in range(1, NOWCAST_HOURS)]
    nowcast_series = F.col("pollutant").isin(
        [r.pollutant for r in rules.pollutants if rules.hourly_basis.get(r.pollutant) == "nowcast"])
    present = sum((F.when(cj.isNotNull(), 1).otherwise(0) for cj in lags[:3]), F.lit(0))
    ok = nowcast_series & (F.col("k") >= NOWCAST_HOURS - 1) & (present >= 2)
    w = w.select(*grid.columns, *[f"_c{j}" for j in range(1, NOWCAST_HOURS)],
                 ica_mean.alias("ica_mean"), ica_n.cast("int").alias("ica_n"),
                 F.when(c8 >= rules.min_count(CATEGORY_MEAN_HOURS),
                        settled_mean(s8, c8)).alias("mean8"),
                 F.when(ok, nowcast_weight(F.col("_cmax"), F.col("_cmin"))).alias("nowcast_weight"))
    nc = let(F.col("nowcast_weight"), lambda w: F.when(w.isNotNull(), nowcast_mean(lags, w)))
    return w.select(*grid.columns, "ica_mean", "ica_n", "mean8", "nowcast_weight", nc.alias("nowcast"))


def rolling_mean(windowed: DataFrame) -> DataFrame:
    return (windowed.where(F.col("ica_mean").isNotNull())
            .select(*SERIES, "ts", F.col("ica_mean").alias("mean"), F.col("ica_n").alias("n_values")))


def nowcast(windowed: DataFrame) -> DataFrame:
    return (windowed.where(F.col("nowcast").isNotNull())
            .select(*SERIES, "ts", F.col("nowcast_weight").alias("weight"), "nowcast"))
