import datetime as dt

from pyspark.sql import functions as F

from candela.functions.routing import topic_name
from candela.functions.timefmt import epoch_to_local_text, is_repeated_wall_clock, parse_wall_clock
from candela.plans import reports, quality
from candela.schemas import MESSAGE_SCHEMA
from candela.sources.messages import parse_candles


def test_epoch_to_local_ignores_session_zone(spark):
    df = spark.createDataFrame([(1735689600,), (1735763400,), (1632249000,), (1632252600,)], "e long")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(epoch_to_local_text(F.col("e"))).collect()]
        assert got == ["2025-01-01 03:30:00", "2025-01-02 00:00:00", "2021-09-21 23:00:00", "2021-09-21 23:00:00"]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_repeated_hour(spark):
    times = ["2022-09-21 22:59:00", "2022-09-21 23:00:00", "2022-09-21 23:59:00", "2022-09-22 00:00:00",
             "2022-03-22 00:30:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    assert [r[0] for r in df.select(is_repeated_wall_clock(F.col("t"))).collect()] == [False, True, True, False,
                                                                                        False]


def test_topic_name(spark):
    df = spark.createDataFrame([("BTCIRT",), ("",), (None,), ("AB ",)], "s string")
    assert [r[0] for r in df.select(topic_name(F.col("s"))).collect()] == [
        "btcirt_topic", "default_topic", "default_topic", "ab _topic"]


def test_parse_wall_clock(spark):
    texts = ["2022-09-21 10:00:00", "2022-02-30 10:00:00", "2022-09-21 10:00", "2022-09-21 10:00:60", "bad", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_wall_clock(F.col("t"))).collect()]
    assert got == [dt.datetime(2022, 9, 21, 10, 0), None, None, None, None, None]


def _messages(spark, values):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(b"K", None if v is None else v.encode(), "k_topic", 0, i, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_parse_and_quarantine(spark):
    good = '{"stock_symbol": "A", "local_time": "2024-01-01 10:00:00", "open": 2, "high": 3, "low": 1, ' \
           '"close": 2.5, "volume": 4, "topic": "a_topic"}'
    values = [good,
              good.replace('"close": 2.5', '"close": "5.5"'),
              good.replace('"close": 2.5', '"close": NaN'),
              good.replace('"local_time": "2024-01-01 10:00:00"', '"local_time": "bad"'),
              "not json", "null", None, good[:40],
              good.replace('"low": 1', '"low": 2.75'),
              good.replace('"volume": 4', '"volume": -1')]
    msgs = _messages(spark, values)
    rows = {r.seq: r for r in parse_candles(msgs.unionByName(msgs)).collect()}
    assert len(rows) == len(values)
    assert rows[0].close == 2.5 and rows[0].volume == 4.0 and rows[0].stock_symbol == "A"
    assert rows[1].close is None and rows[1].open == 2.0
    assert rows[2].close is None
    assert rows[3].local_time is None and rows[3].stock_symbol == "A"
    for i in (4, 5, 6, 7):
        assert rows[i].stock_symbol is None and rows[i].close is None
    q = {r.offset: r.reasons for r in quality.message_quarantine(quality.classify_messages(msgs)).collect()}
    assert q[0] == [] and q[1] == ["bad_price"] and q[2] == ["bad_price"]
    assert q[3] == ["missing_key"]
    assert q[4] == q[5] == q[6] == q[7] == ["unparseable"]
    assert q[8] == ["bad_range"] and q[9] == ["bad_volume"]


def test_strategy_backtest_trades_each_turn_once(spark):
    # Made-up signals; rows without a usable close can't trade.
    series = [("SELL", 9.0), ("BUY", None), ("BUY", 10.0), ("HOLD", 3.0), ("BUY", 11.0), ("SELL", 0.0), ("SELL", float("nan")),
              ("SELL", 12.0), ("SELL", 5.0), ("BUY", float("inf")), ("BUY", 4.0)]
    rows = [("A", i, *x) for i, x in enumerate(series)] + [("B", 0, "SELL", 1.0)]
    signals = spark.createDataFrame(rows, "stock_symbol string, m int, signal string, close double").withColumn(
        "local_time", F.expr("timestamp_ntz'2022-09-01 10:00:00' + make_interval(0, 0, 0, 0, 0, m)"))
    got = [(r.stock_symbol, r.entry_time.minute, r.entry_price, r.exit_time and r.exit_time.minute, r.exit_price)
           for r in reports.strategy_backtest(signals).orderBy("entry_time").collect()]
    assert got == [("A", 2, 10.0, 7, 12.0), ("A", 10, 4.0, None, None)]
