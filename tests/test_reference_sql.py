"""Queries over the sf0.01 tables against reference SQL run in DuckDB."""

import math
import os

import duckdb
import pytest

from candela import jobs
from candela.plans import quality

TABLES = ["minute_candles", "candle_messages", "history_responses", "emitted_keys", "markets"]


@pytest.fixture(scope="module")
def sf(data_dir):
    path = os.path.join(data_dir, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("sf0.01 tables not found")
    return path


def _duck(sf, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _compare(spark_rows, duck_rows, key, cols):
    s = {tuple(r[k] for k in key): r for r in spark_rows}
    d = {tuple(r[k] for k in key): r for r in duck_rows}
    assert s.keys() == d.keys()
    for k in s:
        for c in cols:
            assert _same(s[k][c], d[k][c]), (k, c, s[k][c], d[k][c])


def test_latest_per_key(spark, sf):
    got = [r.asDict() for r in jobs.latest_per_key_job(spark, sf).collect()]
    _compare(got, _duck(sf, quality.LATEST_PER_KEY_SQL), ["stock_symbol", "local_time"],
             ["open", "high", "low", "close", "volume", "seq"])


def test_sma(spark, sf):
    got = [r.asDict() for r in jobs.sma_job(spark, sf).collect()]
    _compare(got, _duck(sf, jobs.SMA_SQL), ["seq"], ["stock_symbol", "local_time", "close", "sma"])


def test_rsi(spark, sf):
    got = [r.asDict() for r in jobs.rsi_job(spark, sf).collect()]
    _compare(got, _duck(sf, jobs.RSI_SQL), ["seq"], ["avg_gain", "avg_loss", "rs", "rsi"])


def test_five_minute_candles(spark, sf):
    got = [r.asDict() for r in jobs.five_minute_candles(spark, sf).collect()]
    _compare(got, _duck(sf, jobs.FIVE_MINUTE_SQL), ["stock_symbol", "bucket"],
             ["open", "high", "low", "close", "volume", "n_minutes"])


def test_validate_candles_verdict(spark, sf):
    got = [r.asDict() for r in jobs.validate_candles_job(spark, sf).collect()]
    _compare(got, _duck(sf, quality.VALIDATE_CANDLES_SQL), ["seq"], ["stock_symbol", "local_time", "valid"])


def test_batch_signals_have_unique_keys_and_labels(spark, sf):
    rows = jobs.batch_signals(spark, sf).collect()
    keys = [(r.stock_symbol, r.local_time) for r in rows]
    assert len(keys) == len(set(keys))
    assert {r.signal for r in rows} <= {"BUY", "SELL", "HOLD"}
    for r in rows:
        if r.RSI_10 is not None:
            assert 0 <= r.RSI_10 <= 100
        if r.gain is not None:
            assert abs(r.gain - r.loss - r.delta) < 1e-9 * max(1.0, abs(r.delta))


def test_batch_signals(spark, sf):
    from candela.plans import batch
    got = [r.asDict() for r in jobs.batch_signals(spark, sf).collect()]
    cols = ["seq", "open", "high", "low", "close", "volume", "SMA_5", "EMA_10", "delta", "gain", "loss",
            "avg_gain_10", "avg_loss_10", "rs", "RSI_10", "signal"]
    _compare(got, _duck(sf, batch.BATCH_SIGNALS_SQL), ["stock_symbol", "local_time"], cols)


REPORTS = {
    "symbol_summary": (["stock_symbol", "day"], None),
    "hourly_symbol_summary": (["stock_symbol", "hour"], None),
    "rsi_extremes_by_day": (["stock_symbol", "day"], None),
    "signal_alerts": (["stock_symbol", "local_time"], None),
    "signal_change_alerts": (["stock_symbol", "local_time"], None),
    "signal_counts_by_day": (["day", "signal"], None),
    "signal_duration_runs": (["stock_symbol", "run_start"], None),
    "signal_forward_returns": (["stock_symbol", "local_time"], None),
    "market_breadth_by_minute": (["local_time"], None),
    "symbol_volume_share": (["day", "stock_symbol"], None),
    "latest_snapshot": (["stock_symbol"], None),
    "top_movers_by_day": (["day", "rank"], None),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_signal_reports(spark, sf, name):
    from candela.plans import batch, reports
    key, _ = REPORTS[name]
    got_df = getattr(jobs, name)(spark, sf)
    sql = reports.over_signals(batch.BATCH_SIGNALS_SQL, getattr(reports, name.upper() + "_SQL"))
    got = [r.asDict() for r in got_df.collect()]
    cols = [c for c in got_df.columns if c not in key]
    _compare(got, _duck(sf, sql), key, cols)


def test_parse_candles(spark, sf):
    from candela.sources.messages import PARSE_CANDLES_SQL
    got = [r.asDict() for r in jobs.parse_candles_job(spark, sf).collect()]
    _compare(got, _duck(sf, PARSE_CANDLES_SQL), ["topic", "partition", "seq"],
             ["stock_symbol", "local_time", "open", "high", "low", "close", "volume"])


QUALITY = {
    "revision_report": ("revision_report", ["stock_symbol", "local_time"]),
    "gap_report": ("gap_report", ["stock_symbol", "gap_start"]),
    "late_arrival_report": ("late_arrival_report", ["stock_symbol", "seq"]),
    "topic_name": ("topic_name_job", ["stock_symbol"]),
    "symbol_variant_report": ("symbol_variant_report", ["stock_symbol"]),
}


@pytest.mark.parametrize("name", sorted(QUALITY))
def test_message_reports(spark, sf, name):
    from candela.plans import quality
    from candela.sources.messages import PARSE_CANDLES_SQL
    fn, key = QUALITY[name]
    got_df = getattr(jobs, fn)(spark, sf)
    got = [r.asDict() for r in got_df.collect()]
    sql = quality.over_parsed(PARSE_CANDLES_SQL, getattr(quality, name.upper() + "_SQL"))
    _compare(got, _duck(sf, sql), key, [c for c in got_df.columns if c not in key])


INDICATOR_QUERIES = {
    "indicators_by_symbol": ("indicators_by_symbol_job", "INDICATORS_BY_SYMBOL_SQL", ["seq"]),
    "trade_signal": ("trade_signal_job", "TRADE_SIGNAL_SQL", ["seq"]),
    "ema": ("ema_job", "EMA_SQL", ["seq"]),
    "indicator_parameter_grid": ("indicator_parameter_grid", "INDICATOR_PARAMETER_GRID_SQL", ["seq", "n"]),
    "ema_bounded_lookback": ("ema_bounded_lookback", "EMA_BOUNDED_LOOKBACK_SQL", ["stock_symbol", "seq"]),
    "dedup_first_signals": ("dedup_first_signals", "batch.DEDUP_FIRST_SIGNALS_SQL", ["stock_symbol", "local_time"]),
    "archive_plus_live_signals": ("archive_plus_live_signals", "batch.ARCHIVE_PLUS_LIVE_SIGNALS_SQL",
                                  ["stock_symbol", "local_time"]),
    "incremental_signal_run": ("incremental_signal_run", "batch.INCREMENTAL_SIGNAL_RUN_SQL",
                               ["stock_symbol", "local_time"]),
}


@pytest.mark.parametrize("name", sorted(INDICATOR_QUERIES))
def test_indicator_queries(spark, sf, name):
    from candela.plans import batch
    fn, sql_name, key = INDICATOR_QUERIES[name]
    sql = getattr(batch, sql_name[6:]) if sql_name.startswith("batch.") else getattr(jobs, sql_name)
    got_df = getattr(jobs, fn)(spark, sf)
    got = [r.asDict() for r in got_df.collect()]
    _compare(got, _duck(sf, sql), key, [c for c in got_df.columns if c not in key])


@pytest.mark.parametrize("name", ["symbol_listing_coverage", "emitted_key_audit"])
def test_audits(spark, sf, name):
    from candela.plans import batch, reports
    got_df = getattr(jobs, name)(spark, sf)
    key = ["symbol"] if name == "symbol_listing_coverage" else ["stock_symbol", "local_time"]
    cols = [c for c in got_df.columns if c not in key and c not in ("listed_at", "first_sent_at")]
    sql = reports.over_signals(batch.BATCH_SIGNALS_SQL, getattr(reports, name.upper() + "_SQL"))
    _compare([r.asDict() for r in got_df.collect()], _duck(sf, sql), key, cols)


def test_wall_clock_collision_report(spark, sf):
    from candela.plans import quality
    from candela.sources.messages import PARSE_CANDLES_SQL
    got_df = jobs.wall_clock_collision_report(spark, sf)
    key = ["stock_symbol", "local_time"]
    sql = quality.over_parsed(PARSE_CANDLES_SQL, quality.WALL_CLOCK_COLLISION_REPORT_SQL)
    got = [r.asDict() for r in got_df.collect()]
    assert got
    _compare(got, _duck(sf, sql), key, [c for c in got_df.columns if c not in key])


OUTPUTS = {
    "validate_candles": ("validate_candles_job", ["seq"]),
    "message_quarantine": ("message_quarantine", ["topic", "partition", "offset"]),
    "signal_table_write": ("signal_table_write", ["stock_symbol", "local_time"]),
    "signals_for_day": ("signals_for_day", ["stock_symbol", "local_time"]),
    "signal_jdbc_export": ("signal_jdbc_export", ["stock_symbol", "local_time"]),
}


def test_signal_topic_export_round_trip(spark, sf):
    import json as js
    msgs = {(r.stock_symbol, r.local_time): r.value for r in jobs.signal_topic_export(spark, sf).collect()}
    rows = {(r.stock_symbol, r.local_time): r for r in jobs.batch_signals(spark, sf).collect()}
    assert msgs.keys() == rows.keys()
    fields = ["open", "high", "low", "close", "volume", "SMA_5", "EMA_10", "delta", "gain", "loss",
              "avg_gain_10", "avg_loss_10", "rs", "RSI_10"]
    for k, text in msgs.items():
        doc = js.loads(text)
        row = rows[k]
        assert set(doc) == {"stock_symbol", "local_time", "signal"} | set(fields)
        assert doc["stock_symbol"] == row.stock_symbol and doc["signal"] == row.signal
        assert doc["local_time"] == row.local_time.strftime("%Y-%m-%d %H:%M:%S")
        for f in fields:
            assert _same(doc[f], getattr(row, f)), (k, f)


def test_incremental_rerun_appends_nothing(spark, data_dir, scratch):
    from candela.sinks import table
    sf = os.path.join(data_dir, "sf0.001")
    keys_path, table_path = scratch + "/emitted", scratch + "/signals"
    jobs.read_table(spark, sf, "emitted_keys").write.parquet(keys_path)
    signals = jobs.batch_signals(spark, sf)
    first = jobs.run_incremental(spark, signals, keys_path, table_path).count()
    second = jobs.run_incremental(spark, signals, keys_path, table_path).count()
    assert first > 0 and second == 0
    stored = table.read_signal_table(spark, table_path)
    assert stored.count() == first == stored.select("stock_symbol", "local_time").distinct().count()


def test_day_read_prunes_partitions(spark, data_dir, scratch):
    from candela.sinks import table
    sf = os.path.join(data_dir, "sf0.001")
    path = scratch + "/signals"
    signals = jobs.batch_signals(spark, sf)
    table.write_signal_table(signals, path)
    table.write_signal_table(signals, path)
    stored = table.read_signal_table(spark, path)
    assert stored.count() == stored.select("stock_symbol", "local_time").distinct().count() == signals.count()
    day = stored.agg({"day": "min"}).first()[0]
    plan = table.read_signal_table(spark, path, day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan.split("PartitionFilters")[1][:200]


def test_full_history_rebuild(spark, sf):
    from candela.plans import batch
    got = jobs.full_history_rebuild(spark, sf)
    key = ["stock_symbol", "local_time"]
    _compare([r.asDict() for r in got.collect()], _duck(sf, batch.FULL_HISTORY_REBUILD_SQL), key,
             [c for c in got.columns if c not in key])


def test_send_delay_by_hour(spark, sf):
    from candela.plans import reports
    from candela.sources.messages import PARSE_CANDLES_SQL
    got = jobs.send_delay_by_hour(spark, sf)
    _compare([r.asDict() for r in got.collect()],
             _duck(sf, quality.over_parsed(PARSE_CANDLES_SQL, reports.SEND_DELAY_BY_HOUR_SQL)), ["hour"],
             ["n_keys", "n_unmatched", "p50_s", "p95_s", "max_s"])


def test_strategy_parameter_search(spark, sf):
    from candela.plans import batch
    rows = [r.asDict() for r in jobs.strategy_parameter_search(spark, sf).collect()]
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r["stock_symbol"], []).append(r)
    for own in by_symbol.values():
        assert len(own) == 27
        greatest = max(r["growth"] for r in own)
        assert all(r["best"] == math.isclose(r["growth"], greatest, rel_tol=1e-9) for r in own)
    for lengths in ((5, 10, 10), (20, 10, 14)):
        some = [r for r in rows if (r["s"], r["e"], r["r"]) == lengths]
        assert all(r["growth"] == 1 for r in some if not r["n_trades"])
        _compare([r for r in some if r["n_trades"]], _duck(sf, batch.strategy_growth_sql(*lengths)), ["stock_symbol"],
                 ["n_trades", "growth"])
