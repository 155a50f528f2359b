"""Shape of the physical plans: no Python in the report path, one exchange into the windows."""

from airgrid.plans.feed import FeedPlan


def _plan(df) -> str:
    df.count()  # run once so adaptive execution settles the final plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, tiny):
    p = FeedPlan(spark, tiny)
    for df in (p.ica_hourly, p.nom_hourly, p.nom_daily, p.ica_daily):
        text = _plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_windows_follow_a_single_exchange_by_series(spark, tiny):
    p = FeedPlan(spark, tiny)
    plan = p.windowed._jdf.queryExecution().executedPlan().toString()
    # The map-side-combined dedup and one exchange by series; the batch bounds are stored beforehand.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "BroadcastHashJoin" in plan
    assert plan.count("Window [") == 2


def test_readings_scan_prunes_columns(spark, tiny):
    p = FeedPlan(spark, tiny)
    plan = p.clean._jdf.queryExecution().executedPlan().toString()
    schemas = [seg.split("\n")[0] for seg in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("received_at" not in s for s in schemas)


def test_grid_without_broadcast_gives_the_same_rows(spark, tiny):
    """Above the broadcast limit the bounds join shuffles and the grid input is re-spread by
    series; the rows must not change."""
    from airgrid.operators.grid import hourly_grid

    p = FeedPlan(spark, tiny)
    spread = hourly_grid(p.clean, p.bounds, bounds_broadcast=False)
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(batch_id" in plan
    cols = ["batch_id", "station", "pollutant", "ts", "ica_value", "nom_value", "filled"]
    a = sorted(tuple(r) for r in spread.select(*cols).collect())
    b = sorted(tuple(r) for r in p.grid.select(*cols).collect())
    assert a == b


def test_sheet_report_is_computed_once_for_its_network_worst(spark, tiny, monkeypatch):
    from airgrid.operators import rollups
    from airgrid.plans import sheets

    given, worst = [], rollups.network_worst
    monkeypatch.setattr(rollups, "network_worst", lambda rules, report, period: given.append(report) or worst(rules, report, period))
    sheets.sheet_nom_hourly(spark, tiny)
    assert len(given) == 1 and "Window [" not in given[0]._jdf.queryExecution().executedPlan().toString()
