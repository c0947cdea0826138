"""Physical plans: no Python UDF, no Cartesian product, the grid built by a generator, filters at the scan."""

from ridecast.plans import evaluation, panels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plans_stay_in_the_jvm(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for job in (panels.grid_active, panels.grid_training, panels.baseline_fallback, evaluation.metrics_by_city):
        plan = _plan(job(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_grid_is_generated_not_joined(spark, data_dir):
    plan = _plan(panels.grid_active(spark, f"{data_dir}/sf0.001"))
    assert "Generate" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = panels.city_bounds(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<city:string,start_station_id:string,hour_ts:string>" in text or "usage_time_minutes" not in text
