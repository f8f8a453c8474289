import random

from candela.streaming import offsets

SCHEMA = "topic string, partition int, offset long"


def test_batches_get_only_new_records(spark, scratch):
    rng = random.Random(8)
    seen = set()
    for epoch in range(4):
        # Made-up batches: runs with holes, across the stretches' borders, with copies within and between batches.
        start = offsets.STRETCH - 40 + 15 * epoch
        batch = [(t, p, start + rng.randrange(40)) for t in ("a_topic", "b_topic") for p in (0, 1) for _ in range(30)]
        frame = spark.createDataFrame(batch, SCHEMA)
        expected = sorted(r for r in batch if r not in seen)
        for _ in range(2 if epoch == 2 else 1):  # a batch that runs again finds the same
            assert sorted(tuple(r) for r in offsets.unseen(frame, scratch + "/seen", epoch).collect()) == expected
        seen |= set(batch)
        ranges = spark.read.parquet(f"{scratch}/seen/version={epoch}").collect()
        covered = [(r.topic, r.partition, o) for r in ranges for o in range(r.first, r["last"] + 1)]
        assert sorted(covered) == sorted(seen)
        assert not any((r.topic, r.partition, r["last"] + 1) in seen for r in ranges), "touching ranges are one"
    assert offsets.unseen(frame.limit(0), scratch + "/seen", 4).count() == 0


def test_a_partition_with_many_ranges_is_spread_over_tasks(spark, scratch):
    """Made-up offsets with a hole after each, all of one topic partition."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        records = spark.range(0, 40 * offsets.STRETCH, 2).selectExpr("'a_topic' topic", "0 partition", "id offset")
        offsets.unseen(records, scratch + "/spread", 0)
        assert offsets.unseen(records, scratch + "/spread", 1).count() == 0
        assert offsets.unseen(records.selectExpr("topic", "partition", "offset + 1 offset"), scratch + "/spread", 1).count() == records.count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    ranges = spark.read.parquet(scratch + "/spread/version=0")
    assert ranges.count() == records.count() and len(ranges.inputFiles()) > 1
    whole = spark.read.parquet(scratch + "/spread/version=1").collect()
    assert [(r.first, r["last"]) for r in whole] == [(0, 40 * offsets.STRETCH - 1)]
