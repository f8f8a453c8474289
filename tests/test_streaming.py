import datetime as dt
import json
import math
import os
import random
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from bruteforce import close_enough, emitted
from pyspark.sql import functions as F
from candela.plans import reports
from candela.schemas import MESSAGE_SCHEMA
from candela.sinks import table
from candela.streaming import jobs as sj
from candela.streaming import state
from candela.streaming.state import SignalProcessor

BASE = dt.datetime(2024, 1, 1, 6, 0, tzinfo=dt.timezone.utc)

# Made-up arrivals for the test, per broker minute: (wall-clock minute, close).
# Batch 1 repeats 10:03 with a new close and brings 10:02 late; batch 2 revises 10:04.
ARRIVALS = [
    (0, [("10:00", 10.0), ("10:01", 11.0), ("10:01", 12.0), ("10:03", 14.0)]),
    (1, [("10:03", 15.0), ("10:02", 13.0), ("10:04", 16.0)]),
    (2, [("10:04", 17.0)]),
]


def _records(spark, arrivals, symbol="ABC"):
    rows, offset = [], 0
    for b, polls in arrivals:
        for minute, close in polls:
            payload = {"stock_symbol": symbol, "local_time": f"2024-01-01 {minute}:00", "open": close,
                       "high": close, "low": close, "close": close, "volume": 1.0}
            ts = BASE + dt.timedelta(minutes=b, seconds=10 + offset)
            rows.append((symbol.encode(), json.dumps(payload).encode(), symbol.lower() + "_topic", 0, offset, ts))
            offset += 1
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_single_pass_emission_matches_replaying_every_batch():
    # Made-up polls for the test: each broker minute revises the previous wall-clock
    # minute and opens the next; some polls arrive late or carry a NULL close.
    rnd = random.Random(5)
    rows, seq, price = [], 0, 100.0
    for b in range(120):
        for minute in (b - 1, b):
            if minute < 0:
                continue
            for _ in range(rnd.choice([1, 2, 3])):
                price = max(1.0, price + rnd.gauss(0, 1))
                close = None if rnd.random() < 0.04 else price
                t = (minute - (rnd.choice([2, 5, 9]) if rnd.random() < 0.05 else 0)) * 60_000_000
                rows.append((t, seq, close, b))
                seq += 1
    expected = emitted(rows)
    pdf = pd.DataFrame(rows, columns=["t", "seq", "close", "batch_id"])
    pdf = pdf.assign(stock_symbol="S", topic="s_topic", partition=0, open=pdf["close"], high=pdf["close"],
                     low=pdf["close"], volume=1.0, archive=False)
    got = pd.concat(list(_processor()[0].handleInputRows(("S",), iter([pdf]), None)), ignore_index=True)
    got = got[got["kind"] == "signal"]
    assert len(got) == len(expected)
    for r in got.itertuples():
        t = int(pd.Timestamp(r.local_time).value // 1000)
        b, order, sma, ema, rsi, sig = expected[t]
        assert (r.batch_id, r.seq) == (b, order)
        for a, e in ((r.EMA_10, ema), (r.RSI_10, rsi), (r.SMA_5, sma)):
            assert (np.isnan(a) and e is None) or abs(a - e) <= 1e-9 * max(1.0, abs(e)), (t, a, e)
        assert r.signal == sig


@pytest.mark.parametrize("bound, block, per_batch", [(5, 10, 1), (None, 10, 1), (None, 7, 13), (None, 100_000, 50), (20, 30, 9)])
def test_history_in_blocks_gives_the_same_rows(bound, block, per_batch):
    """Runs of NULL closes over many blocks and late candles: made-up rows, ``per_batch`` broker minutes in each call."""
    rnd = random.Random(8)
    rows = [(max(0, b - (rnd.choice([2, 5]) if b % 9 == 4 else 0)), 2 * b + i, None if 30 < b < 300 or b % 7 == 0 else 50 + rnd.random(), b)
            for b in range(360) for i in range(rnd.choice([1, 1, 2]))]
    if bound is None:  # and some from blocks long past
        rows += [(b - 300, 2000 + b, 70 + rnd.random(), b) for b in range(301, 360, 20)]
    _check_blocks(rows, bound, block, per_batch)


def test_blocks_that_no_candle_touches_stay_unread():
    rnd = random.Random(9)
    rows = [(b, b, 50 + rnd.random(), b) for b in range(400)] + [(b - 350, 5000 + b, 60.0, b) for b in (370, 390)]
    state = _check_blocks(rows, None, 50, 40)
    state["rows"].reads.clear()
    processor = _processor(None, 50, state)[0]
    list(processor.handleInputRows(("S",), iter([_candles([(401, 9001, 50.0, 401), (60, 9002, 55.0, 402)])]), None))
    assert state["rows"].reads == {(1,)}  # block 8 is new


def test_a_candle_that_comes_weeks_late_costs_little():
    """Made-up prices; the first minute comes again at the end, before all rows that were emitted without it."""
    rnd = random.Random(10)
    rows = [(b, b, 50 + rnd.random(), b) for b in range(40_000)]
    runs = []
    for late in ([], [(0, 50_000, 90.0, 39_999)]):
        processor = _processor(block=100_000)[0]
        started = time.perf_counter()
        runs.append(pd.concat(processor.handleInputRows(("S",), iter([_candles(rows + late)]), None)))
        assert time.perf_counter() - started < 15
    pd.testing.assert_frame_equal(*runs, rtol=1e-12)


def _candles(rows):
    pdf = pd.DataFrame(rows, columns=["t", "seq", "close", "batch_id"]).astype({"close": "float64"})
    return pdf.assign(t=pdf["t"] * 60_000_000, stock_symbol="S", topic="s_topic", partition=0, open=1.0, high=1.0, low=1.0, volume=1.0,
                      archive=False)


class _Map(dict):
    """Stands in for Spark's map and value state."""

    def __init__(self):
        self.reads = set()

    def getValue(self, key):
        self.reads.add(key)
        return self[key]

    def updateValue(self, key, value):
        self[key] = value

    def removeKey(self, key):
        del self[key]

    def exists(self):
        return "value" in self

    def get(self):
        return self["value"]

    def update(self, value):
        self["value"] = value


def _processor(bound=None, block=1440, states=None):
    states = {} if states is None else states

    class Handle:
        def getMapState(self, name, *schemas):
            return states.setdefault(name, _Map())

        getValueState = getMapState

    processor = SignalProcessor(bound, block)
    processor.init(Handle())
    return processor, states


def _check_blocks(rows, bound, block, per_batch):
    processor, states = _processor(bound, block)
    rows, got = sorted(rows, key=lambda r: r[3]), {}
    for start in range(0, rows[-1][3] + 1, per_batch):
        part = [r for r in rows if start <= r[3] < start + per_batch]
        for out in processor.handleInputRows(("S",), iter([_candles(part)]), None):
            for r in out.itertuples():
                assert r.kind == "signal"
                got[int(pd.Timestamp(r.local_time).value // 60_000_000_000)] = [
                    None if pd.isna(x) else x for x in (r.batch_id, r.seq, r.SMA_5, r.EMA_10, r.RSI_10)]
        if bound:
            assert len(states["rows"]) <= bound // block + 2 + per_batch // block
    expected = emitted(rows)
    assert got.keys() == expected.keys()
    for t, values in got.items():
        assert all(close_enough(a, b) for a, b in zip(values, expected[t][:5])), (t, values, expected[t])
    return states


def _assert_same_rows(got, expected, columns):
    got, expected = ({(r.stock_symbol, r.local_time): r for r in rows} for rows in (got, expected))
    assert got.keys() == expected.keys()
    for key, row in got.items():
        for c in columns:
            a, b = row[c], expected[key][c]
            assert a == b or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9), (key, c, a, b)


def test_hourly_summary_covers_every_emitted_row(spark, scratch):
    """Over several runs, with late rows, gaps and NULL closes: made-up polls from before and after the full hour."""
    rnd = random.Random(3)
    polls = [(b, [(f"{10 + m // 60}:{m % 60:02}", None if rnd.random() < 0.2 else 50 + rnd.random())
                  for m in {b, max(0, b - rnd.choice([0, 1, 70]))}]) for b in range(0, 150, 3)]
    messages = _records(spark, polls)
    first = int(BASE.timestamp() // 60)
    source, hours = scratch + "/source", scratch + "/hours"
    for lo, hi in ((0, 50), (50, 100), (100, 200)):
        sj.append_replay_slice(messages, source, first + lo, first + hi)
        sinks = sj.SignalSinks(table_path=scratch + "/signals", hourly_path=hours)
        sj.run_signal_stream(spark, sj.state_input(sj.read_message_stream(spark, source)), sinks, scratch + "/checkpoint")
    expected = reports.hourly_symbol_summary(sj.read_emitted(spark, scratch + "/signals"))
    got = sj.read_hours(spark, hours)
    assert got.columns == expected.columns and [t for _, t in got.dtypes] == [t for _, t in expected.dtypes]
    got, expected = ({r.hour: r for r in df.collect()} for df in (got, expected))
    assert got.keys() == expected.keys() and len(got) == 3
    for hour, row in expected.items():
        for a, b in zip(got[hour], row):
            assert a == b or math.isclose(a, b, rel_tol=1e-9), (got[hour], row)
    # A run wrote only the hours that it changed.
    assert spark.read.parquet(hours).count() < 3 * len(got)


def test_batches_of_one_call_are_handled_in_short_runs():
    rows = [(m, m, 50.0 + m % 7, m) for m in range(60)]
    processor = SignalProcessor(rows_at_once=10)
    processor.init(type("Handle", (), {"getMapState": lambda *_: _Map(), "getValueState": lambda *_: _Map()})())
    chunks = [_candles(rows[n:n + 7]) for n in range(0, 60, 7)]
    found = list(processor.handleInputRows(("S",), iter(chunks[::-1]), None))
    assert [len(out) for out in found] == [10] * 6
    signals = pd.concat(found)
    assert signals["seq"].tolist() == list(range(60))
    expected = emitted(rows)
    assert all(close_enough(r.EMA_10 if pd.notna(r.EMA_10) else None, expected[r.seq][3]) for r in signals.itertuples())


def test_packed_candles_come_back_by_symbol():
    rows = _candles([(m, m, None if m == 3 else 50.0 + m, m) for m in range(8)]).reindex(columns=state.INPUT_COLUMNS[1:])
    rows.insert(0, "stock_symbol", ["A", "B"] * 4)
    given = [pa.RecordBatch.from_pandas(rows[n:n + 3], preserve_index=False) for n in range(0, 8, 3)]
    packed = pa.Table.from_batches(state.pack(iter(given))).to_pandas()
    assert packed["stock_symbol"].tolist() == ["A", "B"]
    for n, symbol in enumerate("AB"):
        back = pd.concat(state.unpacked(iter([packed[n:n + 1]])))
        own = rows[rows["stock_symbol"] == symbol]
        assert back["seq"].tolist() == own["seq"].tolist()
        assert back["close"].fillna(-1).tolist() == own["close"].astype("float64").fillna(-1).tolist()


def test_packed_candles_are_unpacked_when_their_turn_comes(monkeypatch):
    """Parts that overlap by a batch and come in any order; made-up prices."""
    rows = _candles([(m // 2, m, 50.0 + m % 7, m // 2) for m in range(200)]).reindex(columns=state.INPUT_COLUMNS[1:])
    rows.insert(0, "stock_symbol", "A")
    packed = [pa.Table.from_batches(state.pack(iter([pa.RecordBatch.from_pandas(rows[n:n + 25], preserve_index=False)]))).to_pandas()
              for n in range(0, 200, 25)]
    unpacked, sizes = state.unpacked, []

    def noted(chunks):
        for chunk in unpacked(chunks):
            sizes.append(len(chunk))
            yield chunk

    monkeypatch.setattr(state, "unpacked", noted)
    ahead, seen = [], []
    for run in state.batch_runs(iter(packed[::-1]), 20):
        seen += run["seq"].tolist()
        ahead.append(sum(sizes) - len(seen))
        assert len(run) == 20
    assert seen == list(range(200)) and max(ahead) <= 50


def test_streamed_days_get_few_files(spark, scratch):
    """Also without adaptive execution, as in a micro-batch with state: made-up rows of 40 symbols and two days in 40 tasks."""
    rows = spark.range(4000, numPartitions=40).select(
        F.concat(F.lit("S"), F.col("id") % 40).alias("stock_symbol"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 2).cast("int")).alias("day"), "id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        table.write_days(rows, scratch + "/days")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    written = spark.read.parquet(scratch + "/days")
    assert written.count() == 4000 and len(written.inputFiles()) <= 2 * table.DAY_PARTS
