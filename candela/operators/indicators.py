"""Price indicators per symbol series: SMA, EMA, price delta, gain/loss, RSI.

All frames count rows, not minutes: missing minutes are not filled and
repeated rows of one minute each take a place. Every indicator is a window
function over the chunked series of :mod:`candela.operators.series`, so a
busy symbol is spread over many tasks.

EMA is the recursive ``y = (1 - a) * y_prev + a * x`` with ``a = 2 / (span + 1)``,
seeded with the series' first non-NULL close. A NULL close leaves ``y``
unchanged; after ``k`` consecutive NULL closes the next close gets weight
``a / ((1 - a) ** (k + 1) + a)``. It is NULL until ``span`` non-NULL closes
have been seen. The recursion is evaluated without Python as a running sum in
log space inside each chunk: with ``w_j`` the weight of row j and
``L_t = sum_{j<=t} log(1 - w_j)``::

    y_t = exp(L_t) * sum_{i<=t} w_i * x_i * exp(-L_i)

``L`` counts from the chunk's first own row, and the chunk size is capped, so
that ``exp(-L)`` stays far from overflow. A chunk other than the first is seeded
at the start of its halo, which holds enough non-NULL closes that the seed's
remaining weight is below ``1e-17``, however many NULL closes lie between. (Only
a run of that many NULL closes among the revisions of one minute can weaken this.)
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.series import (CHUNK, DEFAULT_CHUNK_ROWS, HALO, NN_BEFORE, POS, chunk,
                                      locate, series_window)

# exp() of the log-space running sum must stay well below the double range (about e^709).
_EXP_BUDGET = 600.0
EMA_SEED_TOLERANCE = 1e-17
# One step keeps at least e^-40 of the value before it, which no double can tell from nothing.
_LEAST_LOG_KEEP = -40.0


def ema_alpha(span: int) -> float:
    if span < 1:
        raise ValueError("EMA span must be at least 1")
    return 2.0 / (span + 1)


def ema_lookback(span: int, tolerance: float = EMA_SEED_TOLERANCE) -> int:
    """Rows after which a seed's weight falls below ``tolerance``."""
    a = ema_alpha(span)
    if a >= 1.0:
        return 1
    return int(math.ceil(math.log(tolerance) / math.log(1.0 - a)))


def _max_partition_rows(span: int) -> int:
    a = ema_alpha(span)
    if a >= 1.0:
        return 1 << 30
    return int(_EXP_BUDGET / abs(math.log(1.0 - a)))


@dataclass(frozen=True)
class IndicatorNames:
    sma: str = "SMA_5"
    ema: str = "EMA_10"
    delta: str = "delta"
    gain: str = "gain"
    loss: str = "loss"
    avg_gain: str = "avg_gain_10"
    avg_loss: str = "avg_loss_10"
    rs: str = "rs"
    rsi: str = "RSI_10"


def full_frame_mean(x: Column, n: int, w: Window) -> Column:
    """Mean of ``x`` over this and the ``n - 1`` previous rows; NULL unless all n are non-NULL."""
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))


def price_delta(x: Column, w: Window) -> Column:
    """Close minus the previous row's close (NULL on the first row or when either is NULL)."""
    return x - F.lag(x).over(w)


def gain_of(delta: Column) -> Column:
    """max(delta, 0) with zero as +0.0; NULL when delta is NULL."""
    return F.when(delta > 0, delta).when(delta.isNotNull(), F.lit(0.0))


def loss_of(delta: Column) -> Column:
    """max(-delta, 0) with zero as +0.0; NULL when delta is NULL."""
    return F.when(delta < 0, -delta).when(delta.isNotNull(), F.lit(0.0))


def relative_strength(avg_gain: Column, avg_loss: Column) -> Column:
    """avg_gain / avg_loss; NULL when avg_loss is 0 or either is NULL."""
    return F.when(avg_loss != 0, avg_gain / avg_loss)


def rsi_of(rs: Column) -> Column:
    """100 - 100 / (1 + rs)."""
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)


def add_ema(df: DataFrame, x: str, span: int, w: Window, out: str, seen: Column) -> DataFrame:
    """Add the EMA of ``x`` as column ``out`` over a chunked series.

    ``seen`` is the number of non-NULL ``x`` in the series up to and including
    the row; the EMA is shown once it reaches ``span``.
    """
    a = ema_alpha(span)
    tmp = f"_ema{span}_"
    xc = F.col(x)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_obs = F.last(F.when(xc.isNotNull(), F.col(POS)), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    if a >= 1.0:
        y = F.last(xc, ignorenulls=True).over(upto)
        return df.withColumn(out, F.when(seen >= span, y))
    r = 1.0 - a
    df = df.withColumn(tmp + "prev", prev_obs)
    prev = F.col(tmp + "prev")
    k = F.col(POS) - prev - 1
    first = xc.isNotNull() & prev.isNull()
    q = F.pow(F.lit(r), k + 1)
    weight = (F.when(xc.isNull(), F.lit(0.0)).when(first, F.lit(1.0))
              .when(k == 0, F.lit(a)).otherwise(F.lit(a) / (q + F.lit(a))))
    log_keep = (F.when(xc.isNull() | first, F.lit(0.0)).when(k == 0, F.lit(math.log(r)))
                .otherwise((k + 1) * F.lit(math.log(r)) - F.log(q + F.lit(a))))
    df = df.withColumns({tmp + "w": weight, tmp + "lk": F.greatest(log_keep, F.lit(_LEAST_LOG_KEEP))})
    df = df.withColumn(tmp + "L", F.sum(tmp + "lk").over(upto))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    at_start = F.coalesce(F.min(F.when(F.col(HALO), F.col(tmp + "L"))).over(whole), F.lit(0.0))
    df = df.withColumn(tmp + "L", F.col(tmp + "L") - at_start)
    lvl = F.col(tmp + "L")
    df = df.withColumn(tmp + "u", F.when(xc.isNotNull(), F.col(tmp + "w") * xc * F.exp(-lvl)))
    df = df.withColumn(tmp + "S", F.sum(tmp + "u").over(upto))
    has_obs = xc.isNotNull() | prev.isNotNull()
    y = F.when(has_obs, F.exp(lvl) * F.col(tmp + "S"))
    df = df.withColumn(out, F.when(seen >= span, y))
    return df.drop(*[tmp + s for s in ("prev", "w", "lk", "L", "u", "S")])


def plan_chunks(sma_ns: list[int], ema_spans: list[int], rsi_ns: list[int],
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> tuple[int, int]:
    """Chunk size and halo for a set of indicator parameters.

    The halo covers the longest frame and the EMA seed lookback; the chunk
    is capped so the EMA's log-space sums cannot overflow.
    """
    halo = max([n - 1 for n in sma_ns] + list(rsi_ns) + [ema_lookback(s) for s in ema_spans] + [0])
    return min([chunk_rows] + [_max_partition_rows(s) for s in ema_spans]), halo


def chunked_series(candles: DataFrame, key: str, time: str, within: list[str], value: str,
                   halo_rows: int, chunk_rows: int, copies_share: list[str] | None = None) -> DataFrame:
    """Locate and chunk a candle frame for the indicator windows."""
    located = locate(candles, key, time, within, value=value, copies_share=copies_share, lookback=halo_rows)
    return chunk(located, chunk_rows, halo_rows)


def add_indicators(series: DataFrame, key: str, x: str = "close", sma_n: int = 5,
                   ema_span: int = 10, rsi_n: int = 10,
                   names: IndicatorNames = IndicatorNames()) -> DataFrame:
    """Add the nine indicator columns to a chunked series (halo rows still present)."""
    w = series_window(key)
    xc = F.col(x)
    seen = F.col(NN_BEFORE) + F.when(xc.isNotNull(), 1).otherwise(0)
    series = series.withColumns({
        names.sma: full_frame_mean(xc, sma_n, w),
        names.delta: price_delta(xc, w),
    })
    delta = F.col(names.delta)
    series = series.withColumns({names.gain: gain_of(delta), names.loss: loss_of(delta)})
    series = series.withColumns({
        names.avg_gain: full_frame_mean(F.col(names.gain), rsi_n, w),
        names.avg_loss: full_frame_mean(F.col(names.loss), rsi_n, w),
    })
    series = series.withColumn(names.rs, relative_strength(F.col(names.avg_gain), F.col(names.avg_loss)))
    series = series.withColumn(names.rsi, rsi_of(F.col(names.rs)))
    return add_ema(series, x, ema_span, w, names.ema, seen)


def indicators_by_symbol(candles: DataFrame, key: str, time: str, within: list[str],
                         x: str = "close", sma_n: int = 5, ema_span: int = 10, rsi_n: int = 10,
                         copies_share: list[str] | None = None,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS,
                         names: IndicatorNames = IndicatorNames()) -> DataFrame:
    """Every candle row with SMA, EMA, delta, gain, loss, average gain/loss, RS and RSI.

    ``candles`` must have no NULL key or time. The result keeps the series
    bookkeeping columns (``_pos``, ``_rank_in_time``, ``_rows_in_time``) so
    callers can pick rows per time group without another shuffle.
    """
    size, halo = plan_chunks([sma_n], [ema_span], [rsi_n], chunk_rows)
    series = chunked_series(candles, key, time, within, x, halo, size, copies_share)
    out = add_indicators(series, key, x, sma_n, ema_span, rsi_n, names)
    return out.filter(~F.col(HALO)).drop(HALO, CHUNK, NN_BEFORE)
