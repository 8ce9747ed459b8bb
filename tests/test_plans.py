"""Physical plans: partitioned windows, pruned scans, Python only in the ledger."""

import os

import pytest

from pricepaths.plans import landing, risk, streaming


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    plan = _plan(landing.symbol_model_params(spark, tables))
    assert "corrupt_record" not in plan
    assert "ReadSchema: struct<source_path:string,line_no:int,trade_date:date,close:double,loaded_at:timestamp>" in plan


def test_history_dedupe_thins_repeated_loads_before_the_shuffle(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    df = landing.history(spark, tables)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_audits_sort_a_day_of_lines_once(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    assert _plan(landing.load_revisions(spark, tables)).count("Sort [") == 1
    assert "Expand" not in _plan(landing.history_quality(spark, tables))


def test_latest_closes_of_series_need_no_sort_of_their_own(spark, data_dir):
    plan = _plan(landing.symbol_last_close(spark, os.path.join(data_dir, "sf0.001")))
    assert "Sort [folder#" in plan
    assert "max_by(close#" in plan and "SortAggregate" not in plan


def test_past_losses_are_not_regrouped_by_date_or_window(spark, data_dir):
    plan = _plan(risk.history_loss_risk(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("ObjectHashAggregate", "SortAggregate", "Generate"):
        assert node not in plan, node


@pytest.mark.parametrize("job", [
    streaming.stream_price_history,
    risk.sector_performance,
    landing.history,
    landing.cross_folder_conflicts,
    streaming.compact_history_log,
    streaming.upsert_price_history,
])
def test_lines_are_dealt_out_before_they_are_sorted(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "REPARTITION_BY_NUM" in plan, "no task may sort a whole file split"
    assert "Sort [" not in plan.split("REPARTITION_BY_NUM", 1)[1]
