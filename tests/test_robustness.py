"""Odd input: empty tables, invalid JSON, and records that come late or again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela import jobs
from candela.plans import batch
from candela.schemas import ARCHIVE_SCHEMA, MESSAGE_SCHEMA, RESPONSE_SCHEMA
from candela.sinks import table
from candela.sources.messages import parse_candles
from candela.streaming import jobs as sj

# Made-up messages for the tests below.
GOOD = '{"stock_symbol": "AB", "local_time": "2022-09-01 10:%02d:00", "open": 1, "high": 2, "low": 1, "close": 1.5, "volume": 3}'


def record(value, offset, minute, partition=0):
    when = dt.datetime(2022, 9, 1, 6) + dt.timedelta(minutes=minute)
    return bytearray(b"AB"), None if value is None else bytearray(value.encode()), "ab_topic", partition, offset, when


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name, schema in (("candle_messages", MESSAGE_SCHEMA), ("minute_candles", ARCHIVE_SCHEMA),
                         ("history_responses", RESPONSE_SCHEMA),
                         ("emitted_keys", "stock_symbol string, local_time timestamp_ntz, batch_id long, sent_at timestamp")):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("value", [
    GOOD % 1 + " trailing", GOOD % 1 + GOOD % 2, GOOD % 1 + ", " + GOOD % 2, (GOOD % 1).replace('"', "'"), (GOOD % 1)[:-9],
    "[" + GOOD % 1 + "]", "null", "5", "", None])
def test_invalid_payloads_have_no_fields(spark, value):
    row = parse_candles(spark.createDataFrame([record(value, 1, 1)], MESSAGE_SCHEMA)).first()
    assert all(row[c] is None for c in ("stock_symbol", "local_time", "open", "high", "low", "close", "volume"))


def test_valid_payload_and_strict_times(spark):
    rows = [record("  " + GOOD % 1 + "\n", 1, 1), record((GOOD % 2).replace(":00\"", ":00\\n\""), 2, 1)]
    first, second = parse_candles(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("seq").collect()
    assert (first.stock_symbol, first.local_time, first.close) == ("AB", dt.datetime(2022, 9, 1, 10, 1), 1.5)
    assert second.stock_symbol == "AB" and second.local_time is None


def test_incremental_run_after_a_stop_between_its_appends(spark, scratch):
    signals = batch.batch_signals(spark.createDataFrame([record(GOOD % i, i, i) for i in range(6)], MESSAGE_SCHEMA))
    keys_path, table_path = scratch + "/keys", scratch + "/signals"
    spark.createDataFrame([], "stock_symbol string, local_time timestamp_ntz, batch_id long, sent_at timestamp").write.parquet(keys_path)
    # The stopped run got as far as the table, with four of the rows.
    table.append_rows(table.table_rows(signals.filter(F.minute("local_time") < 4)), table_path)
    assert jobs.run_incremental(spark, signals, keys_path, table_path).count() == 2
    assert jobs.run_incremental(spark, signals, keys_path, table_path).count() == 0
    assert table.read_signal_table(spark, table_path).count() == spark.read.parquet(keys_path).count() == 6


def test_continuous_stream_in_small_batches(spark, scratch):
    for i in range(3):
        spark.createDataFrame([record(GOOD % i, i, i)], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/live")
    inputs = sj.state_input(sj.read_message_stream(spark, scratch + "/live", most_per_batch=1))
    query = sj.start_signal_stream(inputs, sj.SignalSinks(scratch + "/live_signals"), scratch + "/live_state", every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    emitted = sj.read_emitted(spark, scratch + "/live_signals").collect()
    assert len(emitted) == 3 and len({r.batch_id for r in emitted}) == 3
