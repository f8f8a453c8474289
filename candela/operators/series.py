"""Ordered per-key series, cut into fixed-size chunks that run in parallel.

Indicators are functions of a symbol's rows in (time, arrival) order. A plain
``Window.partitionBy(symbol)`` puts each symbol in one task, so one busy
symbol (which may hold a large share of all rows) would bound the whole job.
Instead:

1. :func:`locate` gives every row its exact 0-based position in its series.
   Rows are ranked within their (key, time) group, and each group's start is
   the running total of group sizes before it. The running total is a window
   over one row per (key, time): its size is bounded by the number of
   distinct minutes of a symbol, not by the number of rows.
2. :func:`chunk` cuts each series into chunks of ``chunk_rows`` positions and
   copies the last ``halo_rows`` rows of each chunk into the next one as a
   read-only halo. Window functions then partition by (key, chunk): every
   chunk is an independent task, and each output row still sees the
   ``halo_rows`` rows before it. With a ``lookback`` it also sees that many
   non-NULL values before it, however many NULLs lie between.

Both steps are plain DataFrame operations: one shuffle on (key, time), a
small join with the per-minute offsets, and one shuffle on (key, chunk).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
RANK_IN_TIME = "_rank_in_time"
ROWS_IN_TIME = "_rows_in_time"
NN_BEFORE = "_nn_before"
CHUNK = "_chunk"
HALO = "_halo"
REACH = "_reach"

_START = "_start"
_NN_START = "_nn_start"
_NN_IN_TIME = "_nn_in_time"
_NN_IN_TIME_BEFORE = "_nn_in_time_before"
_UNTIL = "_until"

DEFAULT_CHUNK_ROWS = 2048


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def locate(df: DataFrame, key: str, time: str, within: list[str], value: str | None = None,
           copies_share: list[str] | None = None, lookback: int = 0) -> DataFrame:
    """Add the row's exact position in its series.

    The series of a ``key`` is ordered by ``time``, then by the ``within``
    columns. Adds ``_pos`` (0-based position), ``_rank_in_time`` (position
    within its time group) and ``_rows_in_time`` (size of that group). With
    ``value``, also ``_nn_before``: the number of non-NULL ``value`` rows
    before this row in the series.

    With ``lookback`` as well, ``_reach`` is a position up to which the row's
    value is one of the last ``lookback`` non-NULL ones. It may lie further on,
    but no position has more than about twice as many values reaching it. Of
    more than ``lookback`` values in one time group, only the last ones reach
    beyond their own position.

    ``copies_share`` names columns that identify a physical record; rows equal
    on them are copies of one record and only one is kept. They must be among
    the ``within`` columns, so copies are neighbours in the ordering.
    """
    w = Window.partitionBy(key, time).orderBy(*within)
    if copies_share:
        has_prev = F.lag(F.lit(1)).over(w).isNotNull()
        same = _all([F.lag(c).over(w).eqNullSafe(F.col(c)) for c in copies_share])
        df = df.withColumn("_copy", has_prev & same).filter(~F.col("_copy")).drop("_copy")
    whole = Window.partitionBy(key, time)
    cols = {RANK_IN_TIME: F.row_number().over(w) - 1,
            ROWS_IN_TIME: F.count(F.lit(1)).over(whole)}
    if value:
        cols[_NN_IN_TIME_BEFORE] = F.count(value).over(w.rowsBetween(Window.unboundedPreceding, -1))
        cols[_NN_IN_TIME] = F.count(value).over(whole)
    ranked = df.withColumns(cols)

    # One row per (key, time); the running totals give each group's start.
    group_cols = [key, time, ROWS_IN_TIME] + ([_NN_IN_TIME] if value else [])
    groups = ranked.filter(F.col(RANK_IN_TIME) == 0).select(*group_cols)
    before = Window.partitionBy(key).orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    starts = {_START: F.coalesce(F.sum(ROWS_IN_TIME).over(before), F.lit(0)).cast("long")}
    if value:
        starts[_NN_START] = F.coalesce(F.sum(_NN_IN_TIME).over(before), F.lit(0)).cast("long")
    offsets = groups.select(*group_cols, *[c.alias(n) for n, c in starts.items()])
    if lookback:
        offsets = _with_end_of_use(offsets, key, time, lookback)
    offsets = offsets.drop(ROWS_IN_TIME, _NN_IN_TIME)

    out = ranked.join(offsets, [key, time])
    out = out.withColumn(POS, F.col(_START) + F.col(RANK_IN_TIME))
    drop = [_START]
    if value:
        out = out.withColumn(NN_BEFORE, F.col(_NN_START) + F.col(_NN_IN_TIME_BEFORE))
        drop += [_NN_START, _NN_IN_TIME, _NN_IN_TIME_BEFORE]
    if lookback:
        among_last = F.col(value).isNotNull() & (F.col(_NN_IN_TIME) - F.col(_NN_IN_TIME_BEFORE) <= lookback)
        out = out.withColumn(REACH, F.when(among_last, F.col(_UNTIL) - 1).otherwise(F.col(POS)))
        drop.append(_UNTIL)
    return out.drop(*drop)


def _with_end_of_use(groups: DataFrame, key: str, time: str, lookback: int) -> DataFrame:
    """Add the end of a time group by which at least ``lookback`` non-NULL values have followed this one.

    Groups are put into buckets by the number of values up to their end. A bucket is
    twice ``lookback`` wide, and of two overlapping ones the row takes that whose end
    is far enough away, so each needs one maximum and no sliding frame.
    """
    after = F.col(_NN_START) + F.col(_NN_IN_TIME)
    end = F.col(_START) + F.col(ROWS_IN_TIME)
    next_end = F.coalesce(F.lead(end).over(Window.partitionBy(key).orderBy(time)), end)
    ends = [F.max(_UNTIL).over(Window.partitionBy(key, F.floor((after + shift) / (2 * lookback))))
            for shift in (0, lookback)]
    far_enough = F.when(after % (2 * lookback) < lookback, ends[0]).otherwise(ends[1])
    return groups.withColumn(_UNTIL, next_end).withColumn(_UNTIL, far_enough)


def chunk(df: DataFrame, chunk_rows: int, halo_rows: int) -> DataFrame:
    """Assign chunks and add halo copies (``_chunk``, ``_halo``).

    Row at position p belongs to chunk ``p // chunk_rows``. It is also copied,
    with ``_halo`` true, into each later chunk that starts at most
    ``halo_rows`` positions after it or, if it has ``_reach``, up to there.
    """
    own = F.floor(F.col(POS) / chunk_rows)
    last = F.floor((F.col(POS) + halo_rows) / chunk_rows)
    if REACH in df.columns:
        last = F.greatest(last, F.floor(F.col(REACH) / chunk_rows))
    out = df.withColumn(CHUNK, F.explode(F.sequence(own, last))).drop(REACH)
    return out.withColumn(HALO, F.col(CHUNK) != own)


def series_window(key: str) -> Window:
    """Window over a chunk (with its halo), in series order."""
    return Window.partitionBy(key, CHUNK).orderBy(POS)
