import random

import pytest
from pyspark.sql import functions as F

from candela.operators.indicators import add_indicators, indicators_by_symbol, plan_chunks
from candela.operators.series import CHUNK, HALO, POS, chunk, locate
from candela.plans.batch import with_signal

from bruteforce import close_enough, ema, rsi, sma

GOLDEN = [100, 102, 101, 103, 102, 104, 103, 105, 104, 106, 105, 101, 98, 96, 90, 84]
GOLDEN_EMA = {10: 103.333779, 11: 103.636728, 12: 103.157323, 13: 102.219628, 14: 101.088787,
              15: 99.072644, 16: 96.332163}
GOLDEN_SIGNAL = ["HOLD"] * 10 + ["BUY"] * 4 + ["HOLD"] * 2


def frame(spark, rows):
    return (spark.createDataFrame(rows, "stock_symbol string, t string, seq long, close double")
            .withColumn("local_time", F.col("t").cast("timestamp_ntz")).drop("t"))


def test_golden_series(spark):
    rows = [("A", f"2024-01-01 10:{i:02d}:00", i, float(c)) for i, c in enumerate(GOLDEN)]
    rows += [("B", f"2024-01-01 10:{i:02d}:00", 100 + i, 200.0 - c) for i, c in enumerate(GOLDEN)]
    out = with_signal(indicators_by_symbol(frame(spark, rows), "stock_symbol", "local_time", ["seq"]))
    got = {(r.stock_symbol, r.seq): r for r in out.collect()}
    for i in range(16):
        a = got[("A", i)]
        if i + 1 in GOLDEN_EMA:
            assert round(a.EMA_10, 6) == GOLDEN_EMA[i + 1]
        else:
            assert a.EMA_10 is None
        assert a.signal == GOLDEN_SIGNAL[i]
        b = got[("B", 100 + i)]
        if a.RSI_10 is not None:
            assert abs(b.RSI_10 - (100 - a.RSI_10)) < 1e-9
        assert b.signal == {"BUY": "SELL"}.get(GOLDEN_SIGNAL[i], "HOLD")
    assert got[("A", 4)].SMA_5 == 101.6
    assert got[("A", 10)].RSI_10 == 100 - 100 / 3


def test_rsi_edges(spark):
    cases = {
        "up": list(range(1, 12)),
        "down": list(range(11, 0, -1)),
        "flat": [5] * 11,
        "seventy": [100, 99, 98, 97, 98, 99, 100, 101, 102, 103, 104],
    }
    rows = [(k, f"2024-01-01 10:{i:02d}:00", i, float(c)) for k, cs in cases.items() for i, c in enumerate(cs)]
    out = with_signal(indicators_by_symbol(frame(spark, rows), "stock_symbol", "local_time", ["seq"]))
    last = {r.stock_symbol: r for r in out.filter("seq = 10").collect()}
    assert last["up"].RSI_10 is None and last["up"].signal == "HOLD"
    assert last["down"].RSI_10 == 0 and last["down"].signal == "HOLD"
    assert last["flat"].RSI_10 is None and abs(last["flat"].EMA_10 - 5) < 1e-12
    assert abs(last["seventy"].RSI_10 - 70) < 1e-9 and last["seventy"].signal == "HOLD"
    assert round(last["up"].EMA_10, 6) == 7.104938


def test_null_close_ema(spark):
    rows = [("A", "2024-01-01 10:00:00", 0, 10.0), ("A", "2024-01-01 10:01:00", 1, None),
            ("A", "2024-01-01 10:02:00", 2, 21.0)]
    out = indicators_by_symbol(frame(spark, rows), "stock_symbol", "local_time", ["seq"], ema_span=1)
    assert [r.EMA_10 for r in out.orderBy("seq").collect()] == [10.0, 10.0, 21.0]


@pytest.mark.parametrize("span, chunk_rows", [(10, 2048), (10, 250), (1, 250), (2, 2048), (5, 100), (100, 2048)])
def test_ema_across_long_runs_of_null_closes(spark, span, chunk_rows):
    # Made-up prices: 220 NULL closes across row 2,048, a run over several chunks, and a stretch with few closes.
    rnd = random.Random(4)
    xs = [100 + rnd.gauss(0, 5) for _ in range(5000)]
    xs[1900:2120] = [None] * 220
    xs[2500:3400] = [None] * 900
    xs[3600:4600] = [x if i % 60 == 0 else None for i, x in enumerate(xs[3600:4600])]
    rows = [("A", f"2024-01-0{1 + i // 1440} {i % 1440 // 60:02d}:{i % 60:02d}:00", i, x) for i, x in enumerate(xs)]
    out = indicators_by_symbol(frame(spark, rows), "stock_symbol", "local_time", ["seq"], ema_span=span,
                               chunk_rows=chunk_rows)
    got = [r.EMA_10 for r in out.orderBy("seq").select("EMA_10").collect()]
    wrong = [i for i, (a, b) in enumerate(zip(got, ema(xs, span), strict=True)) if not close_enough(a, b)]
    assert not wrong


def _random_series(seed, n, null_rate=0.03, dup_rate=0.2):
    # Made-up prices for the test: a random walk with repeated minutes and NULL closes.
    rnd = random.Random(seed)
    rows, minute, price, seq = [], 0, 100.0, 0
    for _ in range(n):
        if rnd.random() > dup_rate:
            minute += rnd.choice([1, 1, 1, 2, 5])
        price = max(1.0, price + rnd.gauss(0, 1))
        close = None if rnd.random() < null_rate else price
        seq += rnd.choice([1, 2])
        rows.append((minute, seq, close))
    return rows


def test_chunked_series_matches_row_by_row(spark):
    series = {"HOT": _random_series(1, 3000), "COLD": _random_series(2, 300), "TINY": _random_series(3, 7)}
    rows = []
    for sym, rs in series.items():
        for minute, seq, close in rs:
            rows.append((sym, f"2024-01-0{1 + minute // 1440} {minute % 1440 // 60:02d}:{minute % 60:02d}:00",
                         seq, close))
    rnd = random.Random(9)
    rnd.shuffle(rows)
    df = frame(spark, rows)
    # Small chunks force many chunks per symbol, so halos and carries are exercised.
    size, halo = plan_chunks([5], [10], [10], chunk_rows=250)
    assert size == 250 and halo == 196
    out = with_signal(indicators_by_symbol(df, "stock_symbol", "local_time", ["seq"], chunk_rows=250))
    got = {(r.stock_symbol, r.seq): r for r in out.collect()}
    assert len(got) == sum(len(v) for v in series.values())
    for sym, rs in series.items():
        ordered = sorted(rs, key=lambda r: (r[0], r[1]))
        xs = [r[2] for r in ordered]
        s5, e10 = sma(xs, 5), ema(xs, 10)
        delta, ag, al, rsv, r10 = rsi(xs, 10)
        for i, (_, seq, _) in enumerate(ordered):
            g = got[(sym, seq)]
            assert close_enough(g.SMA_5, s5[i]), (sym, i)
            assert close_enough(g.EMA_10, e10[i], 1e-9), (sym, i, g.EMA_10, e10[i])
            assert close_enough(g.delta, delta[i])
            assert close_enough(g.avg_gain_10, ag[i]) and close_enough(g.avg_loss_10, al[i])
            assert close_enough(g.RSI_10, r10[i], 1e-9)


def test_chunks_hold_halo_rows(spark):
    rows = [("A", f"2024-01-01 10:{i // 60:02d}:{0:02d}", i, float(i)) for i in range(50)]
    located = locate(frame(spark, rows), "stock_symbol", "local_time", ["seq"], value="close")
    chunked = chunk(located, 10, 3)
    counts = {r[CHUNK]: (r["n"], r["h"]) for r in chunked.groupBy(CHUNK).agg(
        F.count("*").alias("n"), F.sum(F.col(HALO).cast("int")).alias("h")).collect()}
    assert counts[0] == (10, 0) and all(counts[c] == (13, 3) for c in range(1, 5))
    assert sorted(r[POS] for r in located.collect()) == list(range(50))
