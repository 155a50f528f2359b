"""Band lookups compiled from the rules into CASE expressions.

A band table has a few dozen rows, so a CASE chain per pollutant is cheaper
than any join: it runs inside whole-stage codegen and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid.rules import Rules


def _by_pollutant(pollutant: Column, branches: dict[str, Column]) -> Column:
    out = None
    for name, expr in branches.items():
        out = (F.when(pollutant == name, expr) if out is None else out.when(pollutant == name, expr))
    return out if out is not None else F.lit(None)


def _literal_rows(rows: list[dict]) -> Column:
    return F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in r.items()]) for r in rows])


def let(value: Column, body) -> Column:
    """Evaluate `body(x)` with `x` bound to `value`, which is computed once.

    Band lookups and exact rounding read their input many times; binding it
    keeps the expression tree (and the generated code) small even after the
    optimizer inlines upstream projections into a filter."""
    return F.get(F.transform(F.array(value), body), 0)


def ica_band_table(rules: Rules, pollutant: Column) -> Column:
    """The pollutant's index bands, in band order, as a literal array."""
    branches = {}
    for p in rules.names:
        rows = [{"c_lo": float(b.c_lo), "c_hi": float(b.c_hi), "i_lo": float(b.i_lo),
                 "k": float(b.i_hi - b.i_lo) / float(b.c_hi - b.c_lo)} for b in rules.bands_for(p)]
        if rows:
            branches[p] = _literal_rows(rows)
    return _by_pollutant(pollutant, branches)


def ica_index(rules: Rules, pollutant: Column, c: Column) -> Column:
    """Index of concentration `c` (report units): the first band with c_lo <= c <= c_hi,
    k * (c - c_lo) + i_lo with k = (i_hi - i_lo) / (c_hi - c_lo), half-even rounding;
    null in a gap or above the top band."""
    bands = ica_band_table(rules, pollutant)

    def lookup(x):
        hit = F.get(F.filter(bands, lambda b: (x >= b["c_lo"]) & (x <= b["c_hi"])), 0)
        return F.rint(hit["k"] * (x - hit["c_lo"]) + hit["i_lo"])
    return let(c, lookup).cast("int")


def nom_category(rules: Rules, pollutant: Column, c: Column) -> Column:
    """Category of concentration `c`: the band with lo < c <= hi, band 1 also holding 0;
    null for null, negative or above the top band."""
    branches = {}
    for p in rules.names:
        rows = [{"lo": float(b.lo), "hi": float(b.hi), "first": i == 0, "category": b.category}
                for i, b in enumerate(rules.nom_bands_for(p))]
        if rows:
            branches[p] = _literal_rows(rows)
    bands = _by_pollutant(pollutant, branches)

    def lookup(x):
        return F.get(F.filter(bands, lambda b: ((x > b["lo"]) & (x <= b["hi"])) | (b["first"] & (x == 0.0))),
                     0)["category"]
    return let(c, lookup)


def category_severity(rules: Rules, category: Column) -> Column:
    expr = None
    for c in rules.categories:
        expr = (F.when(category == c.category, F.lit(c.severity)) if expr is None
                else expr.when(category == c.category, F.lit(c.severity)))
    return expr.cast("int")


def severity_category(rules: Rules, severity: Column) -> Column:
    expr = None
    for c in rules.categories:
        expr = (F.when(severity == c.severity, F.lit(c.category)) if expr is None
                else expr.when(severity == c.severity, F.lit(c.category)))
    return expr


def category_fill(rules: Rules, category: Column) -> Column:
    expr = None
    for c in rules.categories:
        expr = (F.when(category == c.category, F.lit(c.fill)) if expr is None
                else expr.when(category == c.category, F.lit(c.fill)))
    return expr


def ica_fill(rules: Rules, ica: Column) -> Column:
    """Display colour of an index: the closed range lo <= ica <= hi that holds it."""
    if not rules.ica_colors:
        return F.lit(None).cast("string")
    table = _literal_rows([{"lo": c.lo, "hi": c.hi, "fill": c.fill} for c in rules.ica_colors])
    return let(ica, lambda x: F.get(F.filter(table, lambda r: (x >= r["lo"]) & (x <= r["hi"])), 0)["fill"])


def rule_value(rules: Rules, pollutant: Column, attr: str) -> Column:
    """Per-pollutant constant from the rules, e.g. divisor or decimals."""
    return _by_pollutant(pollutant, {r.pollutant: F.lit(getattr(r, attr)) for r in rules.pollutants})


def accepted_pair(rules: Rules, pollutant: Column, unit: Column) -> Column:
    """True when (pollutant, unit) is exactly one of the configured pairs."""
    pairs = [F.struct(F.lit(r.pollutant).alias("p"), F.lit(r.unit).alias("u")) for r in rules.pollutants]
    return F.struct(pollutant.alias("p"), unit.alias("u")).isin(*pairs)
