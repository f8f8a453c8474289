"""Portfolio values and day-by-day choices of indicator lengths against plain replays."""

import datetime as dt
import math
import random

import pytest

from candela.plans import reports

START = dt.datetime(2024, 1, 1)


def _replayed(rows, markets):
    """(quote asset, minute) -> traded and held value and the peak, symbol by symbol."""
    usable = sorted((t, s, close, signal) for s, t, close, signal in rows if close is not None and 0 < close < math.inf)
    out = {}
    for asset in {a for _, a in markets}:
        own = [r for r in usable if (r[1], asset) in markets]
        symbols = {r[1]: {"value": 1.0, "hold": 1.0, "first": None, "entry": None} for r in own}
        peak = -math.inf
        for t in sorted({r[0] for r in own}):
            for _, s, close, signal in (r for r in own if r[0] == t):
                one = symbols[s]
                one["first"] = one["first"] or close
                one["hold"] = close / one["first"]
                if one["entry"]:
                    one["value"] = one["entry"][0] * close / one["entry"][1]
                    if signal == "SELL":
                        one["entry"] = None
                elif signal == "BUY":
                    one["entry"] = one["value"], close
            traded, held = (sum(x[c] for x in symbols.values()) / len(symbols) for c in ("value", "hold"))
            peak = max(peak, traded)
            out[asset, START + dt.timedelta(minutes=t)] = traded, held, peak
    return out


@pytest.mark.parametrize("minutes", [0, 1, 60])
def test_portfolio_values_match_a_replay(spark, minutes):
    rng = random.Random(minutes)
    # Made-up signal rows with gaps and unusable closes; "X" is in no market, "D" never has a usable close.
    rows = [(s, t, rng.choice([None, 0.0, -1.0, math.inf, math.nan]) if s == "D" or rng.random() < 0.1 else rng.uniform(5, 15),
             rng.choice(["BUY", "SELL", "HOLD", "HOLD"])) for s in "ABCDX" for t in range(minutes) if rng.random() < 0.7]
    markets = {("A", "usd"), ("B", "usd"), ("C", "eur"), ("A", None), ("D", "eur"), ("E", "eur")}
    signals = spark.createDataFrame([(s, START + dt.timedelta(minutes=t), close, signal) for s, t, close, signal in rows],
                                    "stock_symbol string, local_time timestamp_ntz, close double, signal string")
    listed = spark.createDataFrame([*markets, ("A", "usd")], "symbol string, quote_asset string")
    found = reports.portfolio_values(signals, listed).collect()
    expected = _replayed([r for r in rows if r[2] is None or not math.isnan(r[2])], markets)
    assert {(r.quote_asset, r.local_time) for r in found} == expected.keys() and len(found) == len(expected)
    for r in found:
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(r[2:], expected[r.quote_asset, r.local_time])), r


def _trades(rows):
    """(entry day, exit day, gain) of the closed positions in (time, close, signal) rows."""
    entry, out = None, []
    for t, close, signal in sorted(rows):
        if entry is None and signal == "BUY":
            entry = t, close
        elif entry and signal == "SELL":
            out.append((entry[0].date(), t.date(), close / entry[1]))
            entry = None
    return out


def test_lengths_are_chosen_from_past_days_only(spark):
    rng, lengths = random.Random(4), [(5, 10, 10), (5, 20, 10), (10, 10, 14)]
    # Made-up signals of three combinations, every 5 hours over 12 days; the first two agree for "B".
    rows = []
    for symbol in "AB":
        for i in range(58):
            signals = [rng.choice(["BUY", "SELL", "HOLD"]) for _ in lengths]
            if symbol == "B":
                signals[1] = signals[0]
            rows.append((symbol, START + dt.timedelta(hours=5 * i), rng.uniform(5, 15), [(*n, x) for n, x in zip(lengths, signals)]))
    schema = ("stock_symbol string, local_time timestamp_ntz, close double, "
              "signals array<struct<s: int, e: int, r: int, signal: string>>")
    found = reports.walk_forward(spark.createDataFrame(rows, schema)).collect()
    expected = {}
    for symbol in "AB":
        trades = [_trades([(t, close, signals[i][3]) for s, t, close, signals in rows if s == symbol]) for i in range(3)]
        for day in {r[1].date() for r in rows}:
            past = [math.prod(g for _, left, g in own if left < day) for own in trades]
            today = [[g for entered, _, g in own if entered == day] for own in trades]
            best = next(i for i in range(3) if past[i] >= max(past) * (1 - 1e-9))
            expected[symbol, day] = (*lengths[best], past[best], len(today[best]), math.prod(today[best]), math.prod(today[0]))
    assert {(r.stock_symbol, r.day) for r in found} == expected.keys() and len(found) == len(expected)
    for r in found:
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(r[2:], expected[r.stock_symbol, r.day])), r
    assert reports.walk_forward(spark.createDataFrame([], schema)).count() == 0
