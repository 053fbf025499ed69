import pytest

from lotflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.filtered_report, jobs.daily_report, jobs.dashboard, jobs.classify_gate_events, jobs.stay_invariant_check, jobs.vehicle_stay_summary],
)
def test_batch_plans_run_no_python(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_report_dates_reach_the_scan(spark, data_dir):
    df = jobs.daily_report(spark, f"{data_dir}/sf0.001", day="2025-01-15")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThanOrEqual(entrada,2025-01-15)" in text and "LessThan(entrada,2025-01-16)" in text


def test_report_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.dashboard(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<entrada:string,saida:string,valor_pago:double>" in text


def test_gate_outcomes_branch_on_one_stored_copy_of_the_feed(spark, data_dir):
    plan = _plan(jobs.classify_gate_events(spark, f"{data_dir}/sf0.001"))
    assert "resolved_events" in plan and "gate_events.parquet" not in plan
