"""Per-symbol signal state for the streaming job.

Each micro-batch may carry several logical batches: a logical batch is the set
of records whose broker timestamp lies in one UTC minute ``b``. After adding
batch ``b``'s candles to the symbol's history, every minute first seen in ``b``
is emitted once, as its last revision so far, with ``batch_id = b`` and the
indicators over that history. A minute is never emitted twice.

A symbol's candles of a micro-batch are handled in runs of whole logical batches, one after the other, as if
each had come in a micro-batch of its own. So the work on each candle, and the memory beside the candles
themselves, don't grow with the micro-batch.

The history is kept in blocks of wall-clock time (a day each), so a micro-batch
reads and writes only the blocks its candles fall into, however long the series.
What later blocks need of earlier ones is small: the last closes before them, for
the frames of SMA and RSI, and the EMA. A block's effect on an EMA that comes in
takes six numbers (:func:`ema_effect`), kept for all blocks together; running
through them gives the EMA at the start of any block, also after late candles
changed an earlier one.

With a lateness ``bound`` (minutes), a candle more than ``bound`` minutes
behind the symbol's newest minute from earlier batches is rejected and
reported, and blocks that lie wholly before the bound are folded into the EMA and the
closes at the cut, so indicators stay exact. Without a bound nothing is rejected or dropped.

Indicators here are the vectorised pandas forms of the batch definitions
(SMA, EMA with ``adjust=False`` and NULL closes carried, RSI with plain
means), applied to one symbol's rows inside a task.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

MINUTE_US = 60_000_000
BLOCK_MINUTES = 1440

#: The rows of a block, as an Arrow record batch.
ROWS = pa.schema([("t", pa.int64()), ("seq", pa.int64()), ("topic", pa.string()), ("partition", pa.float64()),
                  ("open", pa.float64()), ("high", pa.float64()), ("low", pa.float64()), ("close", pa.float64()),
                  ("volume", pa.float64()), ("archive", pa.bool_())])
ROW_FIELDS = ROWS.names

#: Small facts of a symbol: each block's effect on the EMA, the EMA and closes where history was cut, the newest minute.
SERIES_SCHEMA = ("block array<long>, head array<long>, first array<double>, weight array<double>, rest array<double>, "
                 "tail array<long>, prices array<long>, cut_ema double, cut_nulls long, cut_prices long, "
                 "cut_closes array<double>, max_t long, last_signal string")

OUTPUT_FIELDS = [
    ("kind", T.StringType()),
    ("stock_symbol", T.StringType()),
    ("local_time", T.TimestampNTZType()),
    ("seq", T.LongType()),
    ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("close", T.DoubleType()), ("volume", T.DoubleType()),
    ("SMA_5", T.DoubleType()), ("EMA_10", T.DoubleType()), ("delta", T.DoubleType()),
    ("gain", T.DoubleType()), ("loss", T.DoubleType()), ("avg_gain_10", T.DoubleType()),
    ("avg_loss_10", T.DoubleType()), ("rs", T.DoubleType()), ("RSI_10", T.DoubleType()),
    ("signal", T.StringType()), ("batch_id", T.LongType()), ("previous_signal", T.StringType()),
    ("record", T.StringType()),  # the topic of the row's record
]
OUTPUT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in OUTPUT_FIELDS])

#: Columns that only rows of kind ``hour`` fill (:class:`SummaryProcessor`).
HOUR_FIELDS = [("first_close", T.DoubleType()), ("n_candles", T.LongType()), ("n_buy", T.LongType()), ("n_sell", T.LongType()),
               ("n_hold", T.LongType())]
SUMMARY_OUTPUT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in OUTPUT_FIELDS + HOUR_FIELDS])

# Input rows the state function expects (one candle per record, with its logical batch).
INPUT_COLUMNS = ["stock_symbol", "t", "seq", "topic", "partition", "open", "high", "low", "close",
                 "volume", "archive", "batch_id"]

#: Candles packed for one symbol (:func:`pack`), compressed, with the first of their places in the order of :func:`batch_order`.
CANDLES = ROWS.append(pa.field("batch_id", pa.int64()))
PACKED_SCHEMA = "stock_symbol string, first long, candles binary"
#: How many input rows are packed together.
_PACKED_ROWS = 1 << 16


def batch_order(batch_id: np.ndarray, archive: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Logical batches in their order, after the archive rows in that of their time."""
    return np.where(archive.astype(bool), t - (1 << 62), batch_id)


def _compressed(candles: pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, CANDLES, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(candles)
    return out.getvalue().to_pybytes()


def _by_symbol(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    symbols = table["stock_symbol"].combine_chunks().dictionary_encode(null_encoding="encode")
    codes = symbols.indices.to_numpy()
    rows = table.select(CANDLES.names).cast(CANDLES).combine_chunks().take(pa.array(np.argsort(codes, kind="stable"))).combine_chunks()
    counts = np.bincount(codes, minlength=len(symbols.dictionary))
    ends = np.cumsum(counts)
    order = batch_order(*(rows[c].to_numpy() for c in ("batch_id", "archive", "t")))
    candles = [_compressed(rows.slice(end - n, n).to_batches()[0]) for end, n in zip(ends, counts)]
    return pa.record_batch({"stock_symbol": symbols.dictionary, "first": pa.array(np.minimum.reduceat(order, ends - counts)),
                            "candles": pa.array(candles, pa.binary())})


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The input rows with each symbol's candles in few rows: Spark hands rows to the state function one by one."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held, n = [*held, batch], n + batch.num_rows
        if n >= _PACKED_ROWS:
            yield _by_symbol(held)
            held, n = [], 0
    if held:
        yield _by_symbol(held)


def unpacked(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The candles of packed rows; other frames as they are."""
    for chunk in chunks:
        if "candles" not in chunk.columns:
            yield chunk
            continue
        for candles in chunk["candles"]:
            yield pa.ipc.open_stream(pa.py_buffer(bytes(candles))).read_pandas()


def window_indicators(x: pd.Series, sma_n: int = 5, rsi_n: int = 10) -> pd.DataFrame:
    """SMA, delta, gain, loss, average gain/loss, RS and RSI of an ordered close series."""
    out = pd.DataFrame(index=x.index)
    out["SMA_5"] = x.rolling(sma_n, min_periods=sma_n).mean()
    delta = x.diff()
    out["delta"] = delta
    out["gain"] = np.where(delta > 0, delta, 0.0)
    out["loss"] = np.where(delta < 0, -delta, 0.0)
    out.loc[delta.isna(), ["gain", "loss"]] = np.nan
    out["avg_gain_10"] = out["gain"].rolling(rsi_n, min_periods=rsi_n).mean()
    out["avg_loss_10"] = out["loss"].rolling(rsi_n, min_periods=rsi_n).mean()
    al = out["avg_loss_10"]
    out["rs"] = (out["avg_gain_10"] / al).where(al != 0)
    out["RSI_10"] = 100.0 - 100.0 / (1.0 + out["rs"])
    return out


#: After so many NULL closes, the weight of the EMA before them is zero in double precision (for spans up to 100).
_MOST_NULLS = 40_000


def seeded_ema(x: pd.Series, span: int, seed: float = np.nan, nulls: int = 0) -> np.ndarray:
    """The EMA of ``x`` that goes on from ``seed``, after which ``nulls`` NULL closes came; NaN: from the start."""
    if np.isnan(seed):
        return x.ewm(span=span, adjust=False, min_periods=0).mean().to_numpy()
    before = np.full(1 + min(int(nulls), _MOST_NULLS), np.nan)
    before[0] = seed
    return pd.Series(np.concatenate([before, x.to_numpy()])).ewm(span=span, adjust=False, min_periods=0).mean().to_numpy()[len(before):]


def pandas_indicators(close: pd.Series, nn_before: int, sma_n: int = 5, span: int = 10,
                      rsi_n: int = 10, seed: float = np.nan, nulls: int = 0, before: np.ndarray = ()) -> pd.DataFrame:
    """The nine indicator columns for one ordered series (NaN where undefined).

    ``seed`` and ``nulls`` continue an EMA (:func:`seeded_ema`); ``before`` has the closes that the
    first frames reach back to. Also returns ``_y``, the EMA before its warm-up mask, from which a later
    recomputation of the series tail continues.
    """
    x = close.astype("float64").reset_index(drop=True)
    out = window_indicators(pd.Series(np.concatenate([before, x])), sma_n, rsi_n).iloc[len(before):].reset_index(drop=True)
    y = pd.Series(seeded_ema(x, span, seed, nulls))
    seen = nn_before + x.notna().cumsum()
    out["EMA_10"] = y.where(seen >= span)
    out["_y"] = y
    return out[["SMA_5", "EMA_10", "delta", "gain", "loss", "avg_gain_10", "avg_loss_10", "rs", "RSI_10", "_y"]]


def ema_steps(y: np.ndarray, nulls: np.ndarray, closes: np.ndarray, taken: np.ndarray, span: int = 10) -> np.ndarray:
    """The EMA of many stretches at once, one for each row of ``closes``, going on from ``y`` (NaN: no value yet).

    The same recurrence as pandas' ``ewm(adjust=False)`` with NULLs carried:
    every row after the first observation decays the old weight, and an
    observation is mixed in with weight ``a``, after which the old weight
    resets to 1. ``nulls`` NULL closes followed the last observation before the stretch
    and have already decayed it. Places that aren't ``taken`` are no rows of the series.
    """
    a = 2.0 / (span + 1)
    keep = 1.0 - a
    old = np.where(np.isnan(y), 1.0, keep ** nulls)
    for x, row in zip(closes.T, taken.T):
        begun = ~np.isnan(y)
        old = np.where(row & begun, old * keep, old)
        price = row & ~np.isnan(x)
        y = np.where(price, np.where(begun & (y != x), (old * y + a * x) / (old + a), x), y)
        old = np.where(price, 1.0, old)
    return y


def _frame_means(frames: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(frames).mean(axis=1)


def last_values(x: np.ndarray, ema: np.ndarray, sma_n: int = 5, rsi_n: int = 10) -> np.ndarray:
    """The indicator values at the last close of each row of ``x``, which has the ``rsi_n`` closes before it too.

    ``x`` is NaN where a series has no such row; ``ema`` gives the EMA at the last one.
    """
    delta = np.diff(x, axis=1)
    gain = np.where(np.isnan(delta), np.nan, np.where(delta > 0, delta, 0.0))
    loss = np.where(np.isnan(delta), np.nan, np.where(delta < 0, -delta, 0.0))
    ag, al = _frame_means(gain[:, -rsi_n:]), _frame_means(loss[:, -rsi_n:])
    rs = np.divide(ag, al, out=np.full(len(x), np.nan), where=al != 0)
    return np.column_stack([_frame_means(x[:, -sma_n:]), ema, delta[:, -1], gain[:, -1], loss[:, -1], ag, al, rs,
                            100.0 - 100.0 / (1.0 + rs)])


def label(sma: pd.Series, ema: pd.Series, rsi: pd.Series) -> np.ndarray:
    missing = sma.isna() | ema.isna() | rsi.isna()
    buy = (sma > ema) & (rsi < 70.0)
    sell = (sma < ema) & (rsi > 30.0)
    return np.where(missing, "HOLD", np.where(buy, "BUY", np.where(sell, "SELL", "HOLD")))


def ema_effect(closes: np.ndarray, span: int = 10) -> tuple[int, float, float, float, int, int]:
    """What a stretch of closes does to an EMA that comes in.

    Gives the NULL closes before the first price, that price, ``weight`` and ``rest``, the NULL closes after the last price and
    the number of prices. If the EMA is y at the first price, it is ``weight * y + rest`` at the end.
    """
    at = np.flatnonzero(~np.isnan(closes))
    if not len(at):
        return len(closes), np.nan, 1.0, 0.0, 0, 0
    a = 2.0 / (span + 1)
    old = (1.0 - a) ** np.diff(at)
    from_zero = closes[at[0]:].copy()
    from_zero[0] = 0.0
    return (int(at[0]), float(closes[at[0]]), float(np.prod(old / (old + a))), float(seeded_ema(pd.Series(from_zero), span)[-1]),
            int(len(closes) - 1 - at[-1]), len(at))


def ema_after(before: tuple[float, int, int], effect: tuple, span: int = 10) -> tuple[float, int, int]:
    """The EMA (NaN: no price yet), the NULL closes since its last price and its prices, after a stretch of closes."""
    ema, nulls, seen = before
    head, first, weight, rest, tail, prices = effect
    if not prices:
        return ema, nulls + head, seen
    a = 2.0 / (span + 1)
    old = (1.0 - a) ** (nulls + head + 1)
    y = first if np.isnan(ema) else (old * ema + a * first) / (old + a)
    return weight * y + rest, tail, seen + prices


def _sorted(hist: pd.DataFrame) -> pd.DataFrame:
    """Series order: minute, archive rows first, then arrival."""
    order = hist.assign(_src=(~hist["archive"].astype(bool)).astype(int))
    order = order.sort_values(["t", "_src", "seq", "topic", "partition"], kind="stable", na_position="first")
    return order.drop(columns="_src").reset_index(drop=True)


#: Rows before a stretch of the series that SMA(5) and RSI(10) frames can reach.
_CONTEXT_ROWS = 10
#: The logical batch of rows that an earlier micro-batch brought.
_EARLIER = np.iinfo("int64").min
#: An EMA from before counts for nothing in double precision once its weight is below this.
_FORGOTTEN = 1e-18


#: How many candles of a symbol are handled at once, more where a logical batch has more.
ROWS_AT_ONCE = 100_000


def _columns(chunk: pd.DataFrame) -> dict[str, np.ndarray]:
    """The input columns of a chunk, but for the key."""
    return {c: chunk[c].to_numpy(dtype="int64" if c in ("t", "batch_id") else None) for c in INPUT_COLUMNS[1:]}


def _parts(chunks: Iterator[pd.DataFrame]) -> list[tuple[int, pd.DataFrame]]:
    """The chunks, packed ones row by row, each with its first place in the order of batches; the first part comes last."""
    parts = []
    for chunk in chunks:
        if "candles" in chunk.columns:
            parts += [(int(first), chunk[n:n + 1]) for n, first in enumerate(chunk["first"])]
        elif len(chunk):
            own = _columns(chunk)
            parts.append((int(batch_order(own["batch_id"], own["archive"], own["t"]).min()), chunk))
    return sorted(parts, key=lambda part: part[0], reverse=True)


def batch_runs(chunks: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """The rows in runs of whole logical batches, in their order, of about ``most`` rows each.

    Archive rows are only history, so theirs is cut between any two times. Packed candles are unpacked when their turn
    comes, so of a long backlog that came about in order only a small part is held unpacked.
    """
    parts, held, n, enough = _parts(chunks), [], 0, most
    while parts:
        for chunk in unpacked(iter([parts.pop()[1]])):
            held.append(_columns(chunk))
            n += len(chunk)
        if parts and n < enough:
            continue
        columns = {c: np.concatenate([own[c] for own in held]) for c in INPUT_COLUMNS[1:]}
        place = batch_order(columns["batch_id"], columns["archive"], columns["t"])
        order = np.lexsort((columns["t"], place))
        place = place[order]
        ends = np.flatnonzero(np.append(place[1:] != place[:-1], True)) + 1
        if parts:  # which can add to the batches from their first one on
            ends = ends[place[ends - 1] < parts[-1][0]]
        first = 0
        while first < n and (not parts or len(ends) and ends[-1] >= first + most):
            end = int(ends[min(np.searchsorted(ends, first + most), len(ends) - 1)])
            yield pd.DataFrame({c: values[order[first:end]] for c, values in columns.items()})
            first = end
        held, n = [{c: values[order[first:]] for c, values in columns.items()}], n - first
        enough = max(most, 2 * n)  # so that rows in no order aren't sorted again for each part


def _record_ids(rows: pd.DataFrame) -> pd.MultiIndex:
    return pd.MultiIndex.from_arrays([rows["topic"].fillna(""), rows["partition"].fillna(-1), rows["seq"],
                                      rows["archive"].astype(bool)])


class SignalProcessor(StatefulProcessor):
    """Emits signal rows and rejected late candles from a symbol's candles, for ``transformWithStateInPandas``.

    ``bound_minutes`` bounds lateness and state as described above. ``block_minutes`` can't change
    while a checkpoint is in use.
    """

    def __init__(self, bound_minutes: int | None = None, block_minutes: int = BLOCK_MINUTES, rows_at_once: int = ROWS_AT_ONCE):
        self._rows_at_once = rows_at_once
        self._bound = None if bound_minutes is None else bound_minutes * MINUTE_US
        self._length = block_minutes * MINUTE_US

    def init(self, handle) -> None:
        self._rows = handle.getMapState("rows", "block long", "rows binary")
        self._closes = handle.getMapState("last_closes", "block long", "closes array<double>")
        self._series = handle.getValueState("series", SERIES_SCHEMA)

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        self._open()
        for new in batch_runs(rows, self._rows_at_once):
            yield from self._handle(key[0], new)
        self._save()

    def _handle(self, symbol: str, new: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Add the candles of whole logical batches, later than those before; gives the rows to emit."""
        new = new.drop_duplicates(subset=["topic", "partition", "seq", "archive"])
        block = new["t"] // self._length
        stored = {b: self._read(b) for b in sorted(set(block)) if b in self._effects}
        if stored:
            new = new[~_record_ids(new).isin(_record_ids(pd.concat(stored.values())))]
        late = self._too_late(new)
        if late.any():
            yield _as_output(symbol, new[late], "too_late")
        new = new[~late]
        if not len(new):
            return
        live = new.loc[~new["archive"].astype(bool), "t"]
        if len(live):
            self._max_t = int(live.max()) if self._max_t is None else max(self._max_t, int(live.max()))
        found = [out for stretch in self._stretches(sorted(set(new["t"] // self._length)))
                 if (out := self._add(stretch, new, stored)) is not None]
        if found:
            out = pd.concat(found).sort_values(["batch_id", "t"], kind="stable").reset_index(drop=True)
            out["previous_signal"] = [self._last_signal, *out["signal"][:-1]]
            self._last_signal = out["signal"].iloc[-1]
            yield _as_output(symbol, out.assign(record=out["topic"]), "signal")
        self._cut_off()

    def _open(self) -> None:
        self._effects, self._cut, self._cut_closes, self._max_t, self._last_signal = {}, (np.nan, 0, 0), [], None, None
        if self._series.exists():
            *effects, ema, nulls, prices, closes, self._max_t, self._last_signal = self._series.get()
            self._effects = {b: tuple(effect) for b, *effect in zip(*effects)}
            self._cut, self._cut_closes = (ema, nulls, prices), list(closes)

    def _save(self) -> None:
        columns = list(zip(*((b, *self._effects[b]) for b in sorted(self._effects)))) or [()] * 7
        self._series.update((*(list(c) for c in columns), *self._cut, self._cut_closes, self._max_t, self._last_signal))

    def _read(self, block: int) -> pd.DataFrame:
        buffer = pa.py_buffer(bytes(self._rows.getValue((int(block),))[0]))
        return pa.ipc.read_record_batch(buffer, ROWS).to_pandas().assign(batch_id=_EARLIER)

    def _too_late(self, new: pd.DataFrame) -> pd.Series:
        if self._bound is None:
            return pd.Series(False, new.index)
        # Greatest minute of earlier batches, for every batch of this micro-batch.
        before = new.groupby("batch_id")["t"].max().sort_index().cummax().shift(1)
        if self._max_t is not None:
            before = before.fillna(self._max_t).clip(lower=self._max_t)
        limit = new["batch_id"].map(before)
        return limit.notna() & (new["t"] < limit - self._bound)

    def _stretches(self, changed: list[int]) -> list[list[int]]:
        """The changed blocks in runs to handle together.

        Blocks between two changed ones stay unread if an EMA that goes through them is forgotten, for then the later
        one doesn't depend on which candles of the earlier one had come by a logical batch.
        """
        known, runs = sorted(self._effects), [[changed[0]]]
        for b in changed[1:]:
            between = known[bisect_left(known, runs[-1][-1] + 1):bisect_left(known, b)]
            if np.prod([self._effects[x][2] for x in between]) < _FORGOTTEN:
                runs.append([b])
            else:
                runs[-1] += [*between, b]
        return runs

    def _before(self, block: int) -> tuple[np.ndarray, tuple[float, int, int]]:
        """The last closes before a block, and the EMA there."""
        earlier = [b for b in sorted(self._effects) if b < block]
        ema = self._cut
        for b in earlier:
            ema = ema_after(ema, self._effects[b])
        closes: list[float] = []
        while earlier and len(closes) < _CONTEXT_ROWS:
            closes = [*self._closes.getValue((earlier.pop(),))[0], *closes]
        if len(closes) < _CONTEXT_ROWS:
            closes = [*self._cut_closes, *closes]
        return np.array(closes[-_CONTEXT_ROWS:], dtype="float64"), ema

    def _add(self, blocks: list[int], new: pd.DataFrame, stored: dict[int, pd.DataFrame]) -> pd.DataFrame | None:
        """Add the new rows of a run of blocks to the state; gives the rows to emit."""
        own = new[(new["t"] // self._length).isin(blocks)]
        old = [stored[b] if b in stored else self._read(b) for b in blocks if b in self._effects]
        full = _sorted(pd.concat([*old, own[ROW_FIELDS + ["batch_id"]]], ignore_index=True))
        out = _emit(full, *self._before(blocks[0]))
        changed = set(own["t"] // self._length)
        for b, rows in full.groupby(full["t"] // self._length):
            if b in changed:
                batch = pa.RecordBatch.from_pandas(rows[ROW_FIELDS], ROWS, preserve_index=False, nthreads=1)
                closes = rows["close"].to_numpy(dtype="float64")
                self._rows.updateValue((int(b),), (batch.serialize().to_pybytes(),))
                self._closes.updateValue((int(b),), (closes[-_CONTEXT_ROWS:].tolist(),))
                self._effects[int(b)] = ema_effect(closes)
        return out

    def _cut_off(self) -> None:
        """Drop the blocks that no candle may reach any more."""
        if self._bound is None or self._max_t is None:
            return
        for b in [b for b in sorted(self._effects) if b < (self._max_t - self._bound) // self._length]:
            self._cut = ema_after(self._cut, self._effects.pop(b))
            self._cut_closes = [*self._cut_closes, *self._closes.getValue((b,))[0]][-_CONTEXT_ROWS:]
            self._rows.removeKey((b,))
            self._closes.removeKey((b,))


_HOUR_US = 60 * MINUTE_US
#: What is kept of an hour: its prices with their times, its totals, and how many rows had each signal.
_HOUR_PARTS = ["open", "open_t", "high", "low", "close", "close_t", "volume", "first_close", "first_close_t", "n_candles", "n_buy",
               "n_sell", "n_hold"]


class SummaryProcessor(SignalProcessor):
    """Also keeps a summary of each hour's emitted rows, and gives the hours that changed as rows of kind ``hour``.

    An hour can change however late a row is; with a bound, it keeps its summary after its candles are dropped.
    """

    def init(self, handle) -> None:
        super().init(handle)
        self._hours = handle.getMapState("hours", "hour long", "parts array<double>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        columns, changed = SUMMARY_OUTPUT_SCHEMA.names, []
        for out in super().handleInputRows(key, rows, timerValues):
            yield out.reindex(columns=columns)
            if out["kind"].iloc[0] == "signal":
                changed.append(self._updated(out))
        if changed:
            hours = pd.concat(changed)
            hours = hours[~hours.index.duplicated(keep="last")]
            found = _as_output(key[0], hours.assign(t=hours.index * _HOUR_US, seq=0), "hour")
            yield found.assign(**{c: hours[c].to_numpy() for c, _ in HOUR_FIELDS}).reindex(columns=columns)

    def _updated(self, out: pd.DataFrame) -> pd.DataFrame:
        t = out["local_time"].astype("datetime64[us]").astype("int64")
        price_t = t.where(out["close"].notna())
        counts = {f"n_{s.lower()}": (out["signal"] == s).astype("float64") for s in ("BUY", "SELL", "HOLD")}
        parts = out[["open", "high", "low", "close", "volume"]].assign(
            hour=t // _HOUR_US, open_t=t.where(out["open"].notna()), close_t=price_t, first_close=out["close"], first_close_t=price_t,
            n_candles=1.0, **counts)
        before = [(hour, *self._hours.getValue((int(hour),))[0]) for hour in parts["hour"].unique()
                  if self._hours.containsKey((int(hour),))]
        if before:
            parts = pd.concat([pd.DataFrame(before, columns=["hour", *_HOUR_PARTS], dtype="float64").astype({"hour": "int64"}), parts])
        groups = parts.groupby("hour")
        # The first and last values that aren't missing.
        found = groups[["open_t", "low", "first_close_t"]].min().join(groups[["high", "close_t"]].max()).join(
            groups[["n_candles", *counts]].sum()).assign(
            volume=groups["volume"].sum(min_count=1), open=parts.sort_values("open_t").groupby("hour")["open"].first(),
            first_close=parts.sort_values("first_close_t").groupby("hour")["first_close"].first(),
            close=parts.sort_values("close_t").groupby("hour")["close"].last())
        for hour, values in zip(found.index, found[_HOUR_PARTS].to_numpy(dtype="float64").tolist()):
            self._hours.updateValue((int(hour),), (values,))
        return found


#: How many places of the series are looked at together where values are computed again.
_PLACES_AT_ONCE = 1 << 20


def _values_as_of(close: np.ndarray, batch: np.ndarray, newest: np.ndarray, pos: np.ndarray, first: np.ndarray, y: np.ndarray,
                  before: np.ndarray, ema_before: tuple[float, int, int], span: int) -> np.ndarray:
    """The indicator values at the rows ``pos`` over the rows that had come by the logical batches ``first``.

    ``y`` is the EMA over all rows. It holds up to the first row of a later batch, so it is continued from there,
    but from no further back than it takes to forget an earlier value: a candle can come days late.
    """
    seed, seed_nulls, seen_before = ema_before
    lead, enough = len(before), int(np.ceil(np.log(_FORGOTTEN) / np.log(1 - 2 / (span + 1))))
    x, own = np.concatenate([before, close]), np.concatenate([np.full(lead, _EARLIER), batch])
    priced = np.concatenate([[0], np.cumsum(~np.isnan(close))])
    last_price = np.concatenate([[-1], np.maximum.accumulate(np.where(np.isnan(close), -1, np.arange(len(close))))])
    end = pos + lead + 1
    start = np.maximum(0, np.searchsorted(newest, first, side="right") + lead - _CONTEXT_ROWS)
    out = np.empty((len(pos), 9))
    left, reach = np.arange(len(pos)), 32
    while len(left):
        whole = end[left] - start[left] <= reach
        # Longer stretches are tried from where enough prices can be, and again from further back if they aren't visible.
        now = left if reach > enough else left[whole]
        done = np.zeros(len(left), bool)
        for n in range(0, len(now), max(1, _PLACES_AT_ONCE // reach)):
            ks = now[n:n + max(1, _PLACES_AT_ONCE // reach)]
            places = end[ks, None] - reach + np.arange(reach)
            seen = places >= start[ks, None]
            places = np.maximum(places, 0)
            seen &= own[places] <= first[ks, None]
            row, place = np.nonzero(seen)
            # The visible rows moved together, the last one to the end.
            count = seen.sum(axis=1)
            to = reach - count[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
            closes, taken = np.full((len(ks), max(reach, _CONTEXT_ROWS + 1)), np.nan), np.zeros((len(ks), reach), bool)
            closes[row, to - reach] = x[places[row, place]]
            taken[row, to] = places[row, place] >= lead
            prices = (taken & ~np.isnan(closes[:, -reach:])).sum(axis=1)
            begin = np.maximum(np.maximum(start[ks], end[ks] - reach) - lead, 0)
            known = last_price[begin] >= 0
            ema = ema_steps(np.where(known, y[begin - 1], seed), np.where(known, begin - 1 - last_price[begin], seed_nulls + begin),
                            closes[:, -reach:], taken, span)
            ema[seen_before + priced[begin] + prices < span] = np.nan
            fine = (end[ks] - start[ks] <= reach) | (prices >= enough)
            out[ks[fine]] = last_values(closes, ema)[fine]
            done[np.searchsorted(left, ks[fine])] = True
        left, reach = left[~done], 2 * reach
    return out


def _emit(full: pd.DataFrame, before: np.ndarray, ema_before: tuple[float, int, int], span: int = 10) -> pd.DataFrame | None:
    """Rows to emit for minutes first seen in this micro-batch, with their indicators.

    ``full`` is an ordered stretch of the series; ``before`` and ``ema_before`` are the closes and the EMA ahead of it.

    All logical batches are handled with one sort and one indicator pass: indicators look only
    backwards, so the value at an emitted row equals its value as of its own
    batch whenever no row of a later batch sorts before it. The running
    maximum of batch ids along the series detects the other rows (late
    candles, out-of-order revisions); only their batches are recomputed on
    the rows visible at that batch.
    """
    seed, seed_nulls, seen_before = ema_before
    streamed, earlier = ~full["archive"].astype(bool), full["batch_id"] == _EARLIER
    live = full[streamed & ~earlier]
    live = live[~live["t"].isin(full.loc[streamed & earlier, "t"])]
    if not len(live):
        return None
    first_batch = live.groupby("t")["batch_id"].min()
    live = live.assign(_first=live["t"].map(first_batch))
    visible = live[live["batch_id"] <= live["_first"]]
    picks = visible.groupby("t").tail(1)
    pos = picks.index.to_numpy()
    first = picks["_first"].to_numpy()
    batch = full["batch_id"].to_numpy()
    newest = np.maximum.accumulate(batch)  # up to each row, the newest logical batch
    exact = newest[pos] <= first

    ind = pandas_indicators(full["close"], seen_before, span=span, seed=seed, nulls=seed_nulls, before=before)
    cols = [c for c in ind.columns if c != "_y"]
    vals = ind[cols].to_numpy()[pos].copy()
    if not exact.all():
        again = np.flatnonzero(~exact)
        vals[again] = _values_as_of(full["close"].to_numpy(dtype="float64"), batch, newest, pos[again], first[again],
                                    ind["_y"].to_numpy(), before, ema_before, span)
    out = picks.reset_index(drop=True)
    out[cols] = vals
    out["signal"] = label(out["SMA_5"], out["EMA_10"], out["RSI_10"])
    out["batch_id"] = out["_first"].astype("int64")
    return out


def _as_output(symbol: str, df: pd.DataFrame, kind: str) -> pd.DataFrame:
    out = pd.DataFrame({"kind": kind, "stock_symbol": symbol,
                        "local_time": pd.to_datetime(df["t"].astype("int64"), unit="us"),
                        "seq": df["seq"].astype("int64")})
    for name, kind_of in OUTPUT_FIELDS[4:]:
        if name in df.columns and name not in out.columns:
            out[name] = df[name].to_numpy()
        elif name not in out.columns:
            out[name] = pd.Series(np.nan if isinstance(kind_of, T.DoubleType) else None, index=out.index,
                                  dtype="float64" if isinstance(kind_of, T.DoubleType) else "object")
    return out[[n for n, _ in OUTPUT_FIELDS]]
