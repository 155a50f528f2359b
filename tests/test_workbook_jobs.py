"""Loading workbooks with typed cells, importing report archives, and refreshing from arriving files.

All stations and values are made up."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from airgrid.plans.sheets import ingest_workbooks
from airgrid.session import new_run_dir
from tests.workbook_files import workbook

HEAD = [["Fecha & Hora", "A", "Status"], [None, "O3", None], [None, "ppb", None]]
HISTORY = ("report string, period timestamp_ntz, station string, pollutant string, unit string, concentration double, "
           "ica int, category string, batch_id string, written_at timestamp_ntz")
DAY = 45413  # 2024-05-01


def hours(start, n, value):
    return [[(DAY + (start + h) / 24,), float(value), "Ok"] for h in range(n)]


def test_typed_cells_load_as_their_text(spark, rules, tmp_path):
    """A date cell before a 24:00 text gives that row its year."""
    typed = [*HEAD, [(DAY + 22 / 24,), 12.5, "Ok"], [(DAY + 23 / 24,), 1e-05, "Ok"], ["01/05/1999 24:00", 3.0, None],
             ["Minimum", 1.0, None]]
    text = [*HEAD, ["01/05/2024 22:00", "12,5", "Ok"], ["1/5/2024 23:00", "0.00001", "Ok"],
            ["01/05/1999 24:00", "3", None], ["Minimum", "1", None]]
    found = []
    for name, rows in (("typed", typed), ("text", text)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "w.xlsx").write_bytes(workbook(rows))
        paths = ingest_workbooks(spark, str(tmp_path / name), rules, new_run_dir(spark, "test_ingest"))
        found.append(sorted((r.ts, r.value, r.status) for r in spark.read.parquet(paths["readings"]).collect()))
        assert [r.time_text for r in spark.read.parquet(paths["quarantine"]).collect()] == ["Minimum"]
        assert spark.read.parquet(paths["profile"]).first().kept_rows == 3
    assert [r[0] for r in found[0]] == [dt.datetime(2024, 5, 1, 22), dt.datetime(2024, 5, 1, 23), dt.datetime(2024, 5, 2)]
    assert found[0][:2] == [(dt.datetime(2024, 5, 1, 22), 12.5, "Ok"), (dt.datetime(2024, 5, 1, 23), 1e-05, "Ok")]
    assert found[0][1:] == found[1][1:]  # text with a decimal comma is no number
