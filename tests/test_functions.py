"""Column helpers against Python's own semantics and the worked values of the standards."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airgrid.functions.bands import ica_index, nom_category
from airgrid.functions.numbers import coerce_number, round_half_even_exact
from airgrid.functions.text import utrim
from airgrid.functions.timeparse import parse_logger_time


def _one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round_matches_python_on_traps(spark):
    xs = [0.0585, 0.0355, 0.1605, 0.0005, 0.0004, 0.058, 2.5, 3.5, 0.125, 1.005, 2.675, 10.0]
    for d in (0, 2, 3):
        got = _one_col(spark, xs, "double", lambda c: round_half_even_exact(c, d))
        assert got == [round(x, d) for x in xs]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=5000, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([2, 3]))
def test_round_matches_python_property(spark, xs, d):
    got = _one_col(spark, xs, "double", lambda c: round_half_even_exact(c, d))
    assert got == [round(x, d) for x in xs]


def test_round_on_decimal_grid(spark):
    # Values one digit finer than the target, where ties and near-ties sit.
    xs = [k / 10000 for k in range(0, 20001, 7)]
    got = _one_col(spark, xs, "double", lambda c: round_half_even_exact(c, 3))
    assert got == [round(x, 3) for x in xs]


def test_coerce_number(spark):
    cells = ["12", " -0.4 ", "1.5e2", "-9999", "NoData", "", None, "41,3", "NaN", "inf", "1d", " 7 "]
    got = _one_col(spark, cells, "string", coerce_number)
    assert got == [12.0, -0.4, 150.0, -9999.0, None, None, None, None, None, None, None, 7.0]


def test_unicode_trim(spark):
    got = _one_col(spark, [" BINE\t", " ok ", "A B", None], "string", utrim)
    assert got == ["BINE", "ok", "A B", None]


def test_parse_logger_time(spark):
    import datetime as dt
    texts = ["31/12/2024 23:00", "1/2/2024 7:05", "05/03/2024", "2024-03-05 10:00:00", "31/02/2024 10:00",
             "01/01/2024 25:00", "Minimum", None]
    got = _one_col(spark, texts, "string", parse_logger_time)
    assert got == [dt.datetime(2024, 12, 31, 23), dt.datetime(2024, 2, 1, 7, 5), dt.datetime(2024, 3, 5),
                   dt.datetime(2024, 3, 5, 10), None, None, None, None]


def _lookup(spark, rules, fn, pairs):
    df = spark.createDataFrame(pairs, "p string, c double")
    return [r[0] for r in df.select(fn(rules, F.col("p"), F.col("c"))).collect()]


def test_ica_interpolation_worked_values(spark, rules):
    cases = [("O3", 0.035, 25), ("O3", 0.070, 50), ("O3", 0.0705, None), ("O3", 0.071, 51), ("O3", 0.080, 69),
             ("O3", 0.604, 500), ("O3", 0.605, None), ("NO2", 0.150, 72), ("SO2", 0.050, 65), ("CO", 5.55, None),
             ("CO", 8.0, 73), ("PM10", 0.2, 0), ("PM10", 2.0, 2), ("PM10", 6.0, 8), ("PM10", 40.5, None),
             ("PM10", 100.0, 110), ("PM2.5", 12.05, None), ("PM2.5", 30.0, 78)]
    got = _lookup(spark, rules, ica_index, [(p, c) for p, c, _ in cases])
    assert got == [e for _, _, e in cases]


def test_nom_classification_worked_values(spark, rules):
    cases = [("O3", 0.058, "Buena"), ("O3", 0.059, "Aceptable"), ("SO2", 0.035, "Buena"),
             ("NO2", 0.161, "Muy mala"), ("O3", 0.001, "Buena"), ("O3", 0.0, "Buena"), ("O3", 10.0, None),
             ("O3", -0.001, None), ("O3", None, None), ("PM10", 50.0, "Aceptable")]
    got = _lookup(spark, rules, nom_category, [(p, c) for p, c, _ in cases])
    assert got == [e for _, _, e in cases]


def test_coverage_counts(rules):
    assert [rules.min_count(n) for n in (1, 8, 24)] == [1, 6, 18]
    assert math.ceil(18 * 0.75) == 14
