"""Plain-Python versions of the indicators, used as test oracles.

They walk one ordered series row by row, exactly as the definitions read.
"""

import math


def sma(xs, n):
    out = []
    for i in range(len(xs)):
        win = xs[max(0, i - n + 1): i + 1]
        out.append(sum(win) / n if len(win) == n and all(v is not None for v in win) else None)
    return out


def ema(xs, span):
    a = 2.0 / (span + 1)
    out, y, old_wt, seen = [], None, 1.0, 0
    for x in xs:
        if y is None:
            if x is not None:
                y, old_wt = x, 1.0
        else:
            old_wt *= (1 - a)
            if x is not None:
                y = (old_wt * y + a * x) / (old_wt + a)
                old_wt = 1.0
        if x is not None:
            seen += 1
        out.append(y if seen >= span else None)
    return out


def rsi(xs, n):
    delta = [None] + [(b - a) if (a is not None and b is not None) else None for a, b in zip(xs, xs[1:])]
    gain = [None if d is None else max(d, 0.0) for d in delta]
    loss = [None if d is None else max(-d, 0.0) for d in delta]
    ag, al = sma(gain, n), sma(loss, n)
    rs = [g / l if (g is not None and l is not None and l != 0) else None for g, l in zip(ag, al)]
    r = [100 - 100 / (1 + v) if v is not None else None for v in rs]
    return delta, ag, al, rs, r


def signal(sma_value, ema_value, rsi_value):
    if None in (sma_value, ema_value, rsi_value):
        return "HOLD"
    if sma_value > ema_value and rsi_value < 70:
        return "BUY"
    return "SELL" if sma_value < ema_value and rsi_value > 30 else "HOLD"


def emitted(rows):
    """What a stream emits for one symbol's ``(time, order, close, batch)`` rows: time -> (batch, order, SMA, EMA, RSI, signal).

    After each batch everything seen so far is computed anew, and each new time gets its last row.
    """
    out = {}
    for batch in sorted({r[3] for r in rows}):
        seen = sorted(r for r in rows if r[3] <= batch)
        closes = [r[2] for r in seen]
        columns = sma(closes, 5), ema(closes, 10), rsi(closes, 10)[4]
        last = {r[0]: i for i, r in enumerate(seen)}
        for t in {r[0] for r in rows if r[3] == batch} - out.keys():
            values = [c[last[t]] for c in columns]
            out[t] = (batch, seen[last[t]][1], *values, signal(*values))
    return out


def close_enough(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
