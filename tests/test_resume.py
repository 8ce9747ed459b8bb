"""Jobs that resume: the job stream runs each job once; batches skip finished jobs."""

import os

from pyspark.sql import functions as F

from pricepaths.plans import simulation
from pricepaths.sources.tables import read_table
from pricepaths.streaming import jobs as sj


def test_job_stream_emits_each_job_once_across_restarts(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    quote_lines = read_table(spark, tables, "quote_lines")
    jobs = read_table(spark, tables, "sim_jobs")
    ids = sorted(r["job_id"] for r in jobs.select("job_id").collect())
    landing, state = f"{scratch}/jobs", f"{scratch}/state"
    jobs.where(F.col("job_id") == ids[0]).write.parquet(f"{landing}/a")
    stream = lambda: spark.readStream.schema(jobs.schema).option("recursiveFileLookup", "true").parquet(landing)
    from pricepaths.operators import history as hist
    from pricepaths.operators import returns as ret

    model = ret.model_params(hist.load_price_history(quote_lines))

    def run(batch, fitted, run_dir):
        return simulation.run_jobs_on_model(simulation.plan_jobs_on_model(batch, fitted), run_dir)

    q = sj.start_job_stream(stream(), model, state, run)
    q.awaitTermination()
    first = {r["job_id"]: r["final_cash"] for r in sj.emitted_results(spark, state).collect()}
    # After a stop the rest lands, together with the first job submitted again.
    jobs.write.parquet(f"{landing}/b")
    q = sj.start_job_stream(stream(), model, state, run)
    q.awaitTermination()
    rows = sj.emitted_results(spark, state).collect()
    got = {r["job_id"]: r["final_cash"] for r in rows}
    assert len(rows) == len(got)
    for k, v in first.items():
        assert got[k] == v
    want = {r["job_id"]: r["final_cash"] for r in simulation.forecast_and_backtest(spark, tables).collect()}
    assert got == want


def test_batch_runs_resume_without_rerunning(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    state = f"{scratch}/batches"
    first = sorted(tuple(r) for r in simulation.batch_runs(spark, tables, state).collect())
    runs_before = sorted(os.listdir(f"{state}/runs"))
    second = sorted(tuple(r) for r in simulation.batch_runs(spark, tables, state).collect())
    assert first == second
    runs_after = sorted(os.listdir(f"{state}/runs"))
    new = set(runs_after) - set(runs_before)
    # The second call re-validates but writes no new ledger or P&L.
    assert all(not os.path.exists(f"{state}/runs/{r}/pnl") for r in new)
    statuses = {r[3] for r in first}
    assert statuses <= {"done", "failed", "not_run"}
