"""Incremental and streaming jobs converge to the batch results."""

import datetime
import os
import random
import re

from pyspark.sql import functions as F

from pricepaths.operators import history as hist
from pricepaths.operators import returns as ret
from pricepaths.plans import landing as L
from pricepaths.plans import streaming as ST
from pricepaths.streaming import history as sh
from pricepaths.streaming import maintain as sm


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _loads(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "quote_lines.parquet"))
    loads = [tuple(r) for r in lines.select("source_path", "loaded_at").distinct().collect()]
    return lines, loads


def _land(lines, loads, folder, seed):
    """Write the given loads as one Parquet file each, in a shuffled order."""
    order = list(loads)
    random.Random(seed).shuffle(order)
    for i, (path, at) in enumerate(order):
        one = lines.where((F.col("source_path") == path) & (F.col("loaded_at") == at)).coalesce(1)
        one.write.mode("overwrite").parquet(f"{folder}/part-{i:05d}")


def _stream(spark, folder, schema):
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 7)
        .parquet(folder)
    )


def test_out_of_order_stream_restart_and_repeats_match_batch_history(spark, data_dir, scratch):
    lines, loads = _loads(spark, data_dir)
    random.Random(1).shuffle(loads)
    subset = loads[:60]
    chosen = spark.createDataFrame(subset, lines.select("source_path", "loaded_at").schema)
    lines = lines.join(chosen, ["source_path", "loaded_at"], "left_semi").persist()
    landing = f"{scratch}/landing"
    state = f"{scratch}/state"
    first, second = subset[:35], subset[35:]
    _land(lines, first, f"{landing}/a", seed=2)
    q = sm.start_history_stream(_stream(spark, landing, lines.schema), state, compact_every=2)
    q.awaitTermination()
    # After a stop, more loads land (one of them a second time) and the
    # stream restarts from its checkpoint.
    _land(lines, second + first[:1], f"{landing}/b", seed=3)
    q = sm.start_history_stream(_stream(spark, landing, lines.schema), state)
    q.awaitTermination()

    want = hist.load_price_history(lines)
    got = sh.current_history(spark, state)
    assert _rows(got) == _rows(want)
    assert _rows(sm.latest_close_table(spark, state), ["symbol", "trade_date", "close", "folder"]) == _rows(
        hist.symbol_last_close(want)
    )
    params = ret.model_params(want)
    got_params = sm.model_params_table(spark, state).select(*params.columns)
    g, w = _rows(got_params), _rows(params)
    assert [r[:3] for r in g] == [r[:3] for r in w]
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            assert (x is None and y is None) or x == y or abs(x - y) <= 1e-12 * max(1, abs(y))


def test_upsert_resumes_and_reapplying_is_a_no_op(spark, data_dir, scratch):
    lines, loads = _loads(spark, data_dir)
    loads.sort(key=lambda x: x[1])
    early = spark.createDataFrame(loads[: len(loads) // 2], lines.select("source_path", "loaded_at").schema)
    state = f"{scratch}/upsert"
    sh.upsert_loads(spark, lines.join(early, ["source_path", "loaded_at"], "left_semi"), state, commits=2)
    # A later run sees every load, including the ones applied already.
    result = sh.upsert_loads(spark, lines, state, commits=3)
    assert _rows(result) == _rows(hist.load_price_history(lines))
    again = sh.upsert_loads(spark, lines, state, commits=3)
    assert _rows(again) == _rows(result)


def test_compaction_keeps_the_history(spark, data_dir, scratch):
    lines, loads = _loads(spark, data_dir)
    loads.sort(key=lambda x: x[1], reverse=True)
    schema = lines.select("source_path", "loaded_at").schema
    # Later loads of a file come first, and the last part brings some loads again.
    thirds = [loads[1::3], loads[2::3], loads[::3] + loads[1::3]]
    history = sh.history_table(scratch)
    for i, part in enumerate(thirds):
        chosen = spark.createDataFrame(part, schema)
        sh.apply_lines(lines.join(chosen, ["source_path", "loaded_at"], "left_semi"), scratch, i)
        if i == 1:
            assert history.compact(spark)
    assert _rows(sh.current_history(spark, scratch)) == _rows(hist.load_price_history(lines))
    assert history.compact(spark)
    assert not history.compact(spark)
    assert _rows(sh.current_history(spark, scratch)) == _rows(hist.load_price_history(lines))


def _day(close, loaded, symbol="QQX", line=1):
    """One made-up quote line."""
    path = f"file:/landing/a/daily_{symbol}.csv"
    return (path, line, datetime.date(2024, 1, line), 1.0, 1.0, 1.0, close, 10, None, datetime.datetime(2024, 2, loaded))


def test_close_revised_to_null_disappears(spark, data_dir, scratch):
    schema = spark.read.parquet(f"{data_dir}/sf0.001/quote_lines.parquet").select(
        "source_path", "line_no", "trade_date", "open", "high", "low", "close", "volume", "corrupt_record", "loaded_at"
    ).schema
    first, later = ([_day(5.0, 1), _day(7.0, 1, "QQY")], [_day(None, 2)])
    for order in ((first, later), (later, first)):
        state = f"{scratch}/{len(order[0])}"
        for batch, rows in enumerate(order):
            sm.apply_batch(spark.createDataFrame(rows, schema), batch, state, ("latest_close",))
        assert [r.symbol for r in sm.latest_close_table(spark, state).collect()] == ["QQY"]


def test_a_compaction_that_stopped_halfway_changes_nothing(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/quote_lines.parquet")
    sh.apply_lines(lines.where("line_no % 2 = 0"), scratch, 0)
    sh.apply_lines(lines.where("line_no % 2 = 1"), scratch, 1)
    whole = _rows(sh.current_history(spark, scratch))
    history = sh.history_table(scratch)
    # Some rows of the compacted buckets were written, but not where readers may start.
    history.add(history.current(spark).drop("bucket").limit(50), 1)
    assert _rows(sh.current_history(spark, scratch)) == whole
    assert history.compact(spark)
    assert _rows(sh.current_history(spark, scratch)) == whole


def test_one_load_reads_and_rewrites_only_its_bucket(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/quote_lines.parquet")
    sh.upsert_loads(spark, lines, scratch, commits=1)
    symbol = sh.current_history(spark, scratch).first().symbol
    one = spark.createDataFrame([(symbol,)], "symbol string")
    plan = sh.current_history(spark, scratch, one)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ (=|IN)", plan)
    sh.apply_lines(lines.where(F.col("source_path").contains(f"_{symbol}.")), scratch, 1)
    assert len(sh.history_table(scratch).compact(spark)) == 1


def test_compacted_history_is_the_history_in_whole_buckets(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "odd")
    got = ST.compact_history_log(spark, tables, scratch)
    want = L.load_price_history(spark, tables)
    assert got.drop("bucket").exceptAll(want).isEmpty() and want.exceptAll(got.drop("bucket")).isEmpty()
    assert got.select("folder", "symbol", "bucket").distinct().count() == want.select("folder", "symbol").distinct().count()
    assert ST.compact_history_log(spark, tables, scratch).exceptAll(got).isEmpty()


def test_stored_lines_keep_only_the_file_name_of_their_path(spark, data_dir, scratch):
    lines, _ = _loads(spark, data_dir)
    sh.apply_lines(lines, scratch, 0)
    names = sh.history_table(scratch).current(spark).select("source_path").distinct().collect()
    assert names and not any("/" in row.source_path for row in names)
