"""The feed reports against their reference SQL, run by DuckDB over the same tables."""

import duckdb
import pandas as pd
import pytest

from airgrid.plans import feed, reference_sql, rollups, sheets
from airgrid.sources import sheets_reference_sql

TABLES = ["readings", "pollutant_rules", "ica_bands", "nom_bands", "categories"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _same(spark_df, con, sql, key):
    a = spark_df.toPandas()
    b = con.execute(sql).df()[list(a.columns)]
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    assert len(a) > 0 and len(a) == len(b)
    for c in a.columns:
        x, y = a[c], b[c]
        same = (x == y) | (pd.isna(x) & pd.isna(y))
        assert same.all(), (c, a[~same].head(), b[~same].head())


@pytest.mark.parametrize("name,job", [
    ("ICA_HOURLY", feed.ica_hourly), ("NOM_HOURLY", feed.nom_hourly), ("ICA_DAILY", feed.ica_daily),
    ("NOM_DAILY", feed.nom_daily), ("CLEAN_READINGS", feed.clean_readings),
    ("MASKED_READINGS", feed.masked_readings), ("HOURLY_GRID", feed.hourly_grid_query),
    ("ROLLING_MEAN", feed.rolling_mean), ("NOWCAST", feed.nowcast), ("DAILY_MEAN", feed.daily_mean),
    ("DAILY_MAX", feed.daily_max), ("DAILY_MAX_ROLLING", feed.daily_max_rolling),
    ("SERIES_COVERAGE_DAILY", feed.series_coverage_daily), ("NETWORK_WORST", rollups.network_worst)])
def test_report_matches_reference(spark, sf001, duck, name, job):
    df = job(spark, sf001)
    key = [c for c in ("batch_id", "station", "pollutant", "ts", "day") if c in df.columns]
    _same(df, duck, getattr(reference_sql, name), key)


@pytest.fixture(scope="module")
def duck_sheets(sf001):
    con = duckdb.connect()
    for t in ("sheet_rows", "pollutant_rules"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,job,key", [
    ("HEADER_LOCATE", sheets.header_locate_query, ["batch_id"]),
    ("SHEET_UNPIVOT", sheets.sheet_unpivot_query, ["batch_id", "row_no", "pos"]),
    ("NUMERIC_COERCE", sheets.numeric_coerce_query, ["batch_id", "row_no", "pos"]),
    ("MIDNIGHT_REPAIR", sheets.midnight_repair, ["batch_id", "row_no"]),
    ("REJECT_BAD_DATES", sheets.reject_bad_dates, ["batch_id", "row_no"]),
    ("SHEET_DEDUP_FIRST", sheets.sheet_dedup_first, ["batch_id", "row_no"]),
    ("SHEET_INGEST", sheets.sheet_readings, ["batch_id", "station", "pollutant", "ts"])])
def test_sheet_decoding_matches_reference(spark, sf001, duck_sheets, name, job, key):
    _same(job(spark, sf001), duck_sheets, getattr(sheets_reference_sql, name), key)


@pytest.fixture(scope="module")
def duck_all(sf001):
    con = duckdb.connect()
    for t in ("readings", "pollutant_rules", "ica_bands", "nom_bands", "categories", "ica_colors", "zones",
              "report_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _rows(df_pandas):
    import datetime as dt

    def one(v):
        if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and pd.isna(v)):
            return None
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
        if isinstance(v, dt.datetime):
            return v.isoformat()
        if isinstance(v, dt.date):
            return dt.datetime(v.year, v.month, v.day).isoformat()
        if hasattr(v, "tolist"):
            v = v.tolist()
        if isinstance(v, (list, tuple)):
            return tuple(v)
        if hasattr(v, "item"):
            v = v.item()
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return v
    return sorted((tuple(one(v) for v in r) for r in df_pandas.astype(object).itertuples(index=False)), key=repr)


def test_ingest_profile_matches_reference(spark, sf001, duck_sheets):
    a = sheets.ingest_profile(spark, sf001).toPandas()
    b = duck_sheets.execute(sheets_reference_sql.INGEST_PROFILE).df()[list(a.columns)]
    assert len(a) > 0 and _rows(a) == _rows(b)
