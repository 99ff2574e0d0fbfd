"""Windowed series: edge expectations and pane aggregation against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from satstream import operators as ops
from satstream.functions import duration_micros

from .records import EDGE_MESSAGES, records


def _tx(spark):
    return ops.normalize_transactions(ops.filter_unconfirmed(ops.decode_records(records(spark, EDGE_MESSAGES))))


def _t(h, m=0, day=1):
    return dt.datetime(2021, 1, day, h, m)


def test_hourly_activity(spark):
    got = [tuple(r) for r in ops.activity(_tx(spark), "1 hour").collect()]
    assert got == [
        (_t(0), _t(1), 700, 3),
        (_t(1), _t(2), 300, 1),
        (_t(0, day=2), _t(1, day=2), 100, 1),
    ]


def test_sliding_activity(spark):
    got = [(r.window_start, r.total, r["count"]) for r in ops.activity(_tx(spark), "1 hour", "30 minutes").collect()]
    assert got == [
        (dt.datetime(2020, 12, 31, 23, 30), 300, 1),
        (_t(0), 700, 3),
        (_t(0, 30), 700, 3),
        (_t(1), 300, 1),
        (_t(23, 30), 100, 1),
        (_t(0, day=2), 100, 1),
    ]


def test_hourly_volume(spark):
    tx = _tx(spark)
    ins = [(r.window_start, r.total) for r in ops.volume(ops.legs(tx, "inputs"), "1 hour").collect()]
    outs = [(r.window_start, r.total) for r in ops.volume(ops.legs(tx, "outputs"), "1 hour").collect()]
    assert ins == [(_t(0), 4.0), (_t(1), 25.0)]
    assert outs == [(_t(0), 3.9997), (_t(1), 24.9999), (_t(0, day=2), 6.25)]


def test_sliding_volume(spark):
    got = [
        (r.window_start, r.total)
        for r in ops.volume(ops.legs(_tx(spark), "inputs"), "1 hour", "30 minutes").collect()
    ]
    assert got == [(dt.datetime(2020, 12, 31, 23, 30), 2.0), (_t(0), 4.0), (_t(0, 30), 27.0), (_t(1), 25.0)]


def _random_legs(spark, seed, n=400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        ts = None if rng.random() < 0.05 else dt.datetime(2021, 1, 1) + dt.timedelta(seconds=rng.randrange(-3 * 86400, 3 * 86400))
        value = None if rng.random() < 0.05 else rng.randrange(0, 5 * 10**10)
        rows.append((ts, f"h{rng.randrange(50)}", f"a{rng.randrange(30)}", value))
    return spark.createDataFrame(rows, "timestamp timestamp, hash string, address string, value_sat bigint")


@pytest.mark.parametrize(
    "duration,slide",
    [("1 hour", "30 minutes"), ("1 hour", "40 minutes"), ("1 day", "6 hours"), ("2 hours", "2 hours"), ("90 minutes", "1 hour")],
)
def test_panes_equal_sliding_windows(spark, duration, slide):
    legs = _random_legs(spark, hash((duration, slide)) % 1000)
    got = ops.volume(legs, duration, slide, sort=False)
    brute = (
        legs.where("timestamp IS NOT NULL")
        .groupBy(F.window("timestamp", duration, slide).alias("w"))
        .agg(F.sum("value_sat").alias("sat"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), (F.col("sat") / 1e8).alias("total"))
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))


def test_tumbling_totals_add_up(spark):
    legs = _random_legs(spark, 7)
    hourly = ops.volume(legs, "1 hour", sort=False).agg(F.sum("total")).first()[0]
    timed = legs.where("timestamp IS NOT NULL").agg(F.sum("value_sat")).first()[0]
    assert hourly == pytest.approx(timed / 1e8)


def test_slide_equal_to_duration_is_tumbling(spark):
    legs = _random_legs(spark, 11)
    a = ops.volume(legs, "1 hour", "1 hour").collect()
    b = ops.volume(legs, "1 hour").collect()
    assert a == b


def test_repartitioning_changes_nothing(spark):
    legs = _random_legs(spark, 13)
    a = ops.volume(legs, "1 hour", "30 minutes").collect()
    b = ops.volume(legs.repartition(7), "1 hour", "30 minutes").collect()
    assert a == b


def test_slide_longer_than_window_is_rejected(spark):
    with pytest.raises(ValueError):
        ops.volume(_random_legs(spark, 1, n=5), "30 minutes", "1 hour")


def test_huge_amounts_never_overflow(spark):
    # Made-up amounts near the 64-bit limit; their sum does not fit 64 bits.
    big = 9_000_000_000_000_000_000
    rows = [(dt.datetime(2021, 1, 1, 0, 5), "h", "a", big), (dt.datetime(2021, 1, 1, 0, 6), "h", "a", big)]
    legs = spark.createDataFrame(rows, "timestamp timestamp, hash string, address string, value_sat bigint")
    assert ops.volume(legs, "1 hour").first().total == 2 * big / 1e8
    assert ops.volume(legs, "1 hour", "30 minutes").first().total == 2 * big / 1e8
    assert ops.top_per_window(legs, "1 day").first().total == 2 * big / 1e8


@pytest.mark.parametrize("duration, slide", [("1 day", None), ("1 hour", "30 minutes"), ("90 minutes", "1 hour"), ("1 day", "7 minutes")])
def test_every_window_that_fits_a_timestamp_counts(spark, duration, slide):
    least, most = -(2**63), 2**63 - 1
    width = duration_micros(duration)
    step = duration_micros(slide) if slide else width
    times = [end + sign * away for end, sign in ((least, 1), (most, -1)) for away in (0, 1, step - 1, step, width // 2, width - 1, width, width + 1, 2 * width, 3 * width)]
    rows = spark.createDataFrame([(t,) for t in times], "t long").selectExpr("timestamp_micros(t) AS timestamp", "'h' AS hash", "1 AS size")
    expected = {}
    for t in times:
        start = t // step * step
        while start > t - width:
            if least <= start and start + width <= most:
                expected[start] = expected.get(start, 0) + 1
            start -= step
    got = ops.activity(rows, duration, slide, sort=False).select(F.unix_micros("window_start"), F.unix_micros("window_end"), "count").collect()
    assert {(a, b): n for a, b, n in got} == {(start, start + width): n for start, n in expected.items()}
