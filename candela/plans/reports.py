"""Reports over signal rows (one row per symbol and minute).

Per-symbol orderings here (previous signal, runs, forward prices) run over
signal rows, which hold one row per symbol and minute. Their size per symbol
is bounded by the number of minutes in the span, not by the message volume,
however many revisions a busy symbol receives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.signals import BUY, HOLD, SELL
from candela.schemas import SIGNAL_COLUMNS, SYMBOL, TIME


def _first_non_null(value: str) -> Column:
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(TIME)))


def _last_non_null(value: str) -> Column:
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(TIME)))


def _signal_counts() -> list[Column]:
    return [F.count_if(F.col("signal") == s).alias(f"n_{s.lower()}") for s in (BUY, SELL, HOLD)]


def period_summary(signals: DataFrame, period: Column, period_name: str) -> DataFrame:
    """OHLC, volume, return, candle count and signal counts per symbol and period.

    open / close come from the earliest / latest row with a non-NULL value;
    return is close over the earliest non-NULL close, minus one (NULL when
    that first close is 0 or missing). Values are used as given.
    """
    grouped = signals.withColumn(period_name, period).groupBy(SYMBOL, period_name)
    agg = grouped.agg(
        _first_non_null("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        _last_non_null("close").alias("close"),
        F.sum("volume").alias("volume"),
        _first_non_null("close").alias("_first_close"),
        F.count(F.lit(1)).alias("n_candles"),
        *_signal_counts(),
    )
    ret = F.when(F.col("_first_close") != 0, F.col("close") / F.col("_first_close") - 1)
    return agg.select(SYMBOL, period_name, "open", "high", "low", "close", "volume",
                      ret.alias("return"), "n_candles", "n_buy", "n_sell", "n_hold")


def wall_clock_day(t: Column) -> Column:
    return F.to_date(t)


def wall_clock_hour(t: Column) -> Column:
    """Truncate a wall-clock time to its hour, staying zone-less."""
    return F.timestamp_add("SECOND", -(F.minute(t) * 60 + F.floor(F.second(t))).cast("int"),
                           t)


def symbol_summary(signals: DataFrame) -> DataFrame:
    return period_summary(signals, wall_clock_day(F.col(TIME)), "day")


def hourly_symbol_summary(signals: DataFrame) -> DataFrame:
    return period_summary(signals, wall_clock_hour(F.col(TIME)), "hour")


def rsi_extremes_by_day(signals: DataFrame, overbought: float = 70.0, oversold: float = 30.0) -> DataFrame:
    rsi = F.col("RSI_10")
    return (signals.withColumn("day", wall_clock_day(F.col(TIME))).groupBy(SYMBOL, "day")
            .agg(F.count(rsi).alias("n_rsi"),
                 F.count_if(rsi > overbought).alias("n_overbought"),
                 F.count_if(rsi < oversold).alias("n_oversold"),
                 F.max(rsi).alias("max_rsi"), F.min(rsi).alias("min_rsi")))


def signal_alerts(signals: DataFrame) -> DataFrame:
    """Every symbol-minute whose signal is BUY or SELL."""
    return (signals.filter(F.col("signal").isin(BUY, SELL))
            .select(SYMBOL, TIME, "signal", "close", "RSI_10"))


def _by_symbol_in_time(also: tuple[str, ...] = ()) -> Window:
    return Window.partitionBy(SYMBOL, *also).orderBy(TIME)


def signal_change_alerts(signals: DataFrame) -> DataFrame:
    """Rows whose signal is BUY or SELL and differs from the symbol's previous row."""
    prev = F.lag("signal").over(_by_symbol_in_time())
    out = signals.withColumn("previous_signal", prev)
    cond = F.col("signal").isin(BUY, SELL) & ~F.col("signal").eqNullSafe(F.col("previous_signal"))
    return out.filter(cond).select(SYMBOL, TIME, "signal", "previous_signal", "close")


def signal_counts_by_day(signals: DataFrame) -> DataFrame:
    return (signals.withColumn("day", wall_clock_day(F.col(TIME))).groupBy("day", "signal")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(SYMBOL).alias("n_symbols")))


def signal_duration_runs(signals: DataFrame) -> DataFrame:
    """Maximal runs of consecutive equal signals per symbol (gaps-and-islands)."""
    w = _by_symbol_in_time()
    changed = (~F.col("signal").eqNullSafe(F.lag("signal").over(w))).cast("int")
    runs = signals.withColumn("_run", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy(SYMBOL, "_run")
            .agg(F.min(TIME).alias("run_start"), F.max(TIME).alias("run_end"),
                 F.first("signal").alias("signal"), F.count(F.lit(1)).alias("n_rows"))
            .select(SYMBOL, "run_start", "run_end", "signal", "n_rows"))


def signal_forward_returns(signals: DataFrame, h: int = 5) -> DataFrame:
    """BUY/SELL rows with the close h rows later and the return to it."""
    w = _by_symbol_in_time()
    out = signals.withColumn("fwd_close", F.lead("close", h).over(w))
    ret = F.when((F.col("close") != 0) & F.col("close").isNotNull() & F.col("fwd_close").isNotNull(),
                 F.col("fwd_close") / F.col("close") - 1)
    return (out.filter(F.col("signal").isin(BUY, SELL))
            .select(SYMBOL, TIME, "signal", "close", "fwd_close", ret.alias("fwd_return")))


def strategy_backtest(signals: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The positions from buying at a symbol's first BUY and selling at the next SELL, with their returns.

    Only rows with a finite close above 0 can trade. Further BUY rows don't add to a
    position; one that is still open has no exit and no return. No fees, no short positions.
    ``also`` names columns that tell apart several strategies for a symbol.
    """
    w = _by_symbol_in_time(also)
    tradable = (F.col("close") > 0) & (F.col("close") < float("inf")) & F.col("signal").isin(BUY, SELL)
    turns = (signals.filter(tradable).withColumn("_before", F.lag("signal").over(w))
             .filter(~F.col("signal").eqNullSafe(F.col("_before"))))
    out = turns.withColumns({"exit_time": F.lead(TIME).over(w), "exit_price": F.lead("close").over(w)})
    return out.filter(F.col("signal") == BUY).select(
        SYMBOL, *also, F.col(TIME).alias("entry_time"), F.col("close").alias("entry_price"), "exit_time", "exit_price",
        (F.col("exit_price") / F.col("close") - 1).alias("trade_return"))


def portfolio_values(signals: DataFrame, markets: DataFrame) -> DataFrame:
    """What equal stakes in all symbols of a quote asset are worth at each minute, traded by the signals and just held.

    Every symbol of ``markets`` with a usable close (finite, above 0) starts at 1, moves at its own rows only, and no stakes move
    between symbols. Positions are those of :func:`strategy_backtest`. ``peak_value`` is the greatest ``strategy_value`` so far.

    The means are running totals of the symbols' changes, so symbols and minutes are never paired.
    """
    w = _by_symbol_in_time()
    upto, before = (w.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    listed = markets.select(F.col("symbol").alias(SYMBOL), "quote_asset").distinct()
    rows = signals.filter((F.col("close") > 0) & (F.col("close") < float("inf"))).select(SYMBOL, TIME, "close", "signal")
    bought = F.last(F.when(F.col("signal").isin(BUY, SELL), F.col("signal")), ignorenulls=True).over(before) == BUY
    values = (rows.withColumn("step", F.when(bought, F.col("close") / F.lag("close").over(w)).otherwise(1.0))
              .withColumns({"traded": F.product("step").over(upto), "held": F.col("close") / F.first("close").over(upto)}))
    changes = [(F.col(c) - F.coalesce(F.lag(c).over(w), F.lit(1.0))).alias(c) for c in ("traded", "held")]
    moves = values.select(SYMBOL, TIME, *changes, F.lag(TIME).over(w).isNull().alias("starts"))
    by_minute = (moves.join(listed, SYMBOL).groupBy("quote_asset", TIME)
                 .agg(F.sum("traded").alias("traded"), F.sum("held").alias("held"), F.count_if("starts").alias("starts")))
    asset = Window.partitionBy("quote_asset")
    so_far = asset.orderBy(TIME).rowsBetween(Window.unboundedPreceding, 0)
    symbols = F.sum("starts").over(asset)
    return by_minute.select("quote_asset", TIME, (1 + F.sum("traded").over(so_far) / symbols).alias("strategy_value"),
                            (1 + F.sum("held").over(so_far) / symbols).alias("hold_value")
                            ).withColumn("peak_value", F.max("strategy_value").over(so_far))


def strategy_growth(rows: DataFrame) -> DataFrame:
    """What each combination of indicator lengths would have earned for each symbol, and which is best.

    ``rows`` has the ``signals`` of all combinations for each symbol and minute. Growth is the
    product of exit by entry price over the closed positions, 1 without any.
    """
    lengths = ("s", "e", "r")
    each = rows.select(SYMBOL, TIME, "close", F.inline("signals"))
    closed = (strategy_backtest(each, lengths).filter("exit_price is not null").groupBy(SYMBOL, *lengths)
              .agg(F.count("*").alias("n_trades"), F.product(F.col("exit_price") / F.col("entry_price")).alias("growth")))
    all_of_them = (rows.groupBy(SYMBOL).agg(F.first("signals").alias("signals"))
                   .select(SYMBOL, F.inline("signals")).drop("signal"))
    out = all_of_them.join(closed, [SYMBOL, *lengths], "left").na.fill({"n_trades": 0, "growth": 1.0})
    greatest = F.max("growth").over(Window.partitionBy(SYMBOL))
    return out.withColumn("best", F.col("growth") >= greatest * (1 - 1e-9))


def walk_forward(rows: DataFrame, usual: tuple[int, int, int] = (5, 10, 10)) -> DataFrame:
    """How each symbol would have done each day with the indicator lengths that had earned most before that day.

    ``rows`` is as for :func:`strategy_growth`. Only positions closed before a day count for its choice; of
    equally good lengths (within 1e-9) the smallest are taken. A position counts for the day of its entry, whenever it
    closes. ``default_growth`` is that of the ``usual`` lengths, NULL if they aren't among those tried.
    """
    lengths = ["s", "e", "r"]
    each = rows.select(SYMBOL, TIME, "close", F.inline("signals"))
    closed = (strategy_backtest(each, tuple(lengths)).filter("exit_price is not null")
              .withColumn("gain", F.col("exit_price") / F.col("entry_price")))
    left, entered = (closed.groupBy(SYMBOL, *lengths, F.to_date(c).alias("day")) for c in ("exit_time", "entry_time"))
    days = (rows.groupBy(SYMBOL, F.to_date(TIME).alias("day")).agg(F.first("signals").alias("signals"))
            .select(SYMBOL, "day", F.inline("signals")).drop("signal"))
    key = [SYMBOL, "day", *lengths]
    earlier = Window.partitionBy(SYMBOL, *lengths).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    tried = (days.join(left.agg(F.product("gain").alias("gained")), key, "left")
             .join(entered.agg(F.count("*").alias("n_trades"), F.product("gain").alias("growth")), key, "left")
             .na.fill({"gained": 1.0, "n_trades": 0, "growth": 1.0})
             .withColumn("past_growth", F.coalesce(F.product("gained").over(earlier), F.lit(1.0))))
    greatest = F.max("past_growth").over(Window.partitionBy(SYMBOL, "day"))
    as_good = F.col("past_growth") >= F.col("greatest") * (1 - 1e-9)
    is_usual = (F.col("s") == usual[0]) & (F.col("e") == usual[1]) & (F.col("r") == usual[2])
    return (tried.withColumn("greatest", greatest).groupBy(SYMBOL, "day")
            .agg(F.min(F.when(as_good, F.struct(*lengths, "past_growth", "n_trades", "growth"))).alias("chosen"),
                 F.max(F.when(is_usual, F.col("growth"))).alias("default_growth"))
            .select(SYMBOL, "day", "chosen.*", "default_growth"))


def send_delay_by_hour(emitted_keys: DataFrame, candles: DataFrame) -> DataFrame:
    """Symbol-minutes first sent in each UTC hour, and how long they took from the broker.

    ``candles`` are parsed messages with their broker ``timestamp``; the first one of a
    symbol-minute counts. A quantile is the least delay that at least that share of the
    hour's delays doesn't exceed, found from counts of equal delays.
    """
    sent = emitted_keys.groupBy(SYMBOL, TIME).agg(F.min("sent_at").alias("sent")).filter("sent is not null")
    received = candles.groupBy(SYMBOL, TIME).agg(F.min("timestamp").alias("received"))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("sent") / 3_600_000_000) * 3600)
    delays = (sent.join(received, [SYMBOL, TIME], "left")
              .select(hour.alias("hour"), (F.unix_micros("sent") - F.unix_micros("received")).alias("delay"))
              .groupBy("hour", "delay").agg(F.count("*").alias("n")))
    by_hour = Window.partitionBy("hour")
    known = F.when(F.col("delay").isNotNull(), F.col("n"))
    upto = F.sum(known).over(by_hour.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    ranked = delays.withColumns({"upto": upto, "all": F.sum(known).over(by_hour)})

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("delay"))) / 1e6

    return ranked.groupBy("hour").agg(
        F.sum("n").alias("n_keys"), F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("n"))), F.lit(0)).alias("n_unmatched"),
        quantile(50).alias("p50_s"), quantile(95).alias("p95_s"), (F.max("delay") / 1e6).alias("max_s"))


def market_breadth_by_minute(signals: DataFrame) -> DataFrame:
    return (signals.groupBy(TIME)
            .agg(F.count(F.lit(1)).alias("n_symbols"), *_signal_counts()))


def top_movers_by_day(summary: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k symbols with the highest return (ties by symbol)."""
    w = Window.partitionBy("day").orderBy(F.col("return").desc(), F.col(SYMBOL).asc())
    ranked = summary.filter(F.col("return").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("day", "rank", SYMBOL, "return")


def symbol_volume_share(signals: DataFrame) -> DataFrame:
    per = (signals.withColumn("day", wall_clock_day(F.col(TIME))).groupBy("day", SYMBOL)
           .agg(F.sum("volume").alias("volume")))
    total = F.sum("volume").over(Window.partitionBy("day"))
    share = F.when(total != 0, F.col("volume") / total)
    return per.select("day", SYMBOL, "volume", share.alias("share"))


def latest_snapshot(signals: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Newest row per symbol by wall-clock time; merged map-side before the shuffle."""
    cols = SIGNAL_COLUMNS + (extra or [])
    rest = [c for c in cols if c != SYMBOL]
    return (signals.groupBy(SYMBOL).agg(F.max_by(F.struct(*rest), F.col(TIME)).alias("r"))
            .select(SYMBOL, *[F.col("r." + c).alias(c) for c in rest]))


def symbol_listing_coverage(markets: DataFrame, signals: DataFrame) -> DataFrame:
    per = (signals.groupBy(SYMBOL).agg(F.count(F.lit(1)).alias("n_minutes"),
                                       F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time")))
    joined = markets.join(per, markets["symbol"] == per[SYMBOL], "left")
    return joined.select(markets["symbol"], "active", "listed_at",
                         F.coalesce(F.col("n_minutes"), F.lit(0)).cast("long").alias("n_minutes"),
                         "first_time", "last_time")


def emitted_key_audit(emitted_keys: DataFrame, signals: DataFrame) -> DataFrame:
    """Keys sent by an earlier run: how often, first send, and whether messages back them."""
    per = (emitted_keys.groupBy(SYMBOL, TIME)
           .agg(F.countDistinct("batch_id").alias("n_sends"), F.min("batch_id").alias("first_batch_id"),
                F.min("sent_at").alias("first_sent_at")))
    keys = signals.select(SYMBOL, TIME).withColumn("_hit", F.lit(True))
    out = per.join(keys, [SYMBOL, TIME], "left")
    return out.select(SYMBOL, TIME, "n_sends", "first_batch_id", "first_sent_at",
                      F.coalesce(F.col("_hit"), F.lit(False)).alias("in_messages"))


# Reference SQL (DuckDB dialect) for the reports above. Each reads the signal rows
# as a view named ``signals`` (see :func:`over_signals`).
SEND_DELAY_BY_HOUR_SQL = """
WITH sent AS (SELECT stock_symbol, local_time, min(sent_at) AS sent FROM emitted_keys GROUP BY ALL),
received AS (SELECT stock_symbol, local_time, min("timestamp") AS received
             FROM parsed JOIN candle_messages m USING (topic, "partition") WHERE m."offset" = seq GROUP BY ALL),
delays AS (SELECT epoch_us(sent) // 3600000000 AS h, (epoch_us(sent) - epoch_us(received)) / 1e6 AS delay
           FROM sent LEFT JOIN received USING (stock_symbol, local_time))
SELECT make_timestamp(h * 3600000000) AS hour, count(*) AS n_keys, count(*) FILTER (WHERE delay IS NULL) AS n_unmatched,
       quantile_disc(delay, 0.5) AS p50_s, quantile_disc(delay, 0.95) AS p95_s, max(delay) AS max_s
FROM delays GROUP BY h
"""
_SUMMARY_BODY = """
SELECT stock_symbol, {period} AS {name},
       arg_min(open, local_time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, local_time) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume,
       CASE WHEN arg_min(close, local_time) FILTER (WHERE close IS NOT NULL) <> 0
            THEN arg_max(close, local_time) FILTER (WHERE close IS NOT NULL)
                 / arg_min(close, local_time) FILTER (WHERE close IS NOT NULL) - 1 END AS return,
       count(*) AS n_candles, count(*) FILTER (WHERE signal = 'BUY') AS n_buy,
       count(*) FILTER (WHERE signal = 'SELL') AS n_sell, count(*) FILTER (WHERE signal = 'HOLD') AS n_hold
FROM signals GROUP BY ALL
"""
SYMBOL_SUMMARY_SQL = _SUMMARY_BODY.format(period="CAST(local_time AS DATE)", name="day")
HOURLY_SYMBOL_SUMMARY_SQL = _SUMMARY_BODY.format(period="date_trunc('hour', local_time)", name="hour")
RSI_EXTREMES_BY_DAY_SQL = """
SELECT stock_symbol, CAST(local_time AS DATE) AS day, count(RSI_10) AS n_rsi,
       count(*) FILTER (WHERE RSI_10 > 70) AS n_overbought, count(*) FILTER (WHERE RSI_10 < 30) AS n_oversold,
       max(RSI_10) AS max_rsi, min(RSI_10) AS min_rsi
FROM signals GROUP BY ALL
"""
SIGNAL_ALERTS_SQL = """
SELECT stock_symbol, local_time, signal, close, RSI_10 FROM signals WHERE signal IN ('BUY', 'SELL')
"""
SIGNAL_CHANGE_ALERTS_SQL = """
SELECT stock_symbol, local_time, signal, previous_signal, close FROM (
  SELECT *, lag(signal) OVER (PARTITION BY stock_symbol ORDER BY local_time) AS previous_signal FROM signals)
WHERE signal IN ('BUY', 'SELL') AND previous_signal IS DISTINCT FROM signal
"""
SIGNAL_COUNTS_BY_DAY_SQL = """
SELECT CAST(local_time AS DATE) AS day, signal, count(*) AS n_rows, count(DISTINCT stock_symbol) AS n_symbols
FROM signals GROUP BY ALL
"""
SIGNAL_DURATION_RUNS_SQL = """
WITH c AS (SELECT *, CASE WHEN lag(signal) OVER w IS DISTINCT FROM signal THEN 1 ELSE 0 END AS chg
           FROM signals WINDOW w AS (PARTITION BY stock_symbol ORDER BY local_time)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY stock_symbol ORDER BY local_time) AS run FROM c)
SELECT stock_symbol, min(local_time) AS run_start, max(local_time) AS run_end, any_value(signal) AS signal,
       count(*) AS n_rows
FROM r GROUP BY stock_symbol, run
"""
SIGNAL_FORWARD_RETURNS_SQL = """
SELECT stock_symbol, local_time, signal, close, fwd_close,
       CASE WHEN close <> 0 THEN fwd_close / close - 1 END AS fwd_return
FROM (SELECT *, lead(close, 5) OVER (PARTITION BY stock_symbol ORDER BY local_time) AS fwd_close FROM signals)
WHERE signal IN ('BUY', 'SELL')
"""
MARKET_BREADTH_BY_MINUTE_SQL = """
SELECT local_time, count(*) AS n_symbols, count(*) FILTER (WHERE signal = 'BUY') AS n_buy,
       count(*) FILTER (WHERE signal = 'SELL') AS n_sell, count(*) FILTER (WHERE signal = 'HOLD') AS n_hold
FROM signals GROUP BY local_time
"""
SYMBOL_VOLUME_SHARE_SQL = """
SELECT day, stock_symbol, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY day) <> 0 THEN volume / sum(volume) OVER (PARTITION BY day) END AS share
FROM (SELECT CAST(local_time AS DATE) AS day, stock_symbol, sum(volume) AS volume FROM signals GROUP BY ALL)
"""
LATEST_SNAPSHOT_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY local_time DESC) AS rk FROM signals)
WHERE rk = 1
"""
TOP_MOVERS_BY_DAY_SQL = """
SELECT day, rank, stock_symbol, return FROM (
  SELECT day, stock_symbol, return,
         row_number() OVER (PARTITION BY day ORDER BY return DESC, stock_symbol ASC) AS rank
  FROM (""" + SYMBOL_SUMMARY_SQL + """) WHERE return IS NOT NULL)
WHERE rank <= 10
"""


SYMBOL_LISTING_COVERAGE_SQL = """
SELECT m.symbol, m.active, m.listed_at, count(s.stock_symbol) AS n_minutes,
       min(s.local_time) AS first_time, max(s.local_time) AS last_time
FROM markets m LEFT JOIN signals s ON s.stock_symbol = m.symbol
GROUP BY m.symbol, m.active, m.listed_at
"""
EMITTED_KEY_AUDIT_SQL = """
SELECT k.stock_symbol, k.local_time, count(DISTINCT k.batch_id) AS n_sends, min(k.batch_id) AS first_batch_id,
       min(k.sent_at) AS first_sent_at,
       EXISTS (SELECT 1 FROM signals s WHERE s.stock_symbol = k.stock_symbol AND s.local_time = k.local_time)
         AS in_messages
FROM emitted_keys k GROUP BY k.stock_symbol, k.local_time
"""


def over_signals(signals_sql: str, report_sql: str) -> str:
    """A report's SQL with the signal rows given by ``signals_sql`` as ``signals``."""
    body = report_sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH signals AS ({signals_sql}), {body[5:]}"
    return f"WITH signals AS ({signals_sql}) {body}"
