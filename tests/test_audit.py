"""The topic audit on records whose offsets span several runs."""

import datetime as dt

from satstream.operators import topic_audit
from satstream.operators.audit import OFFSETS

HOUR = dt.datetime(2025, 6, 1, 10)


def test_gaps_and_repeats_across_runs_of_offsets(spark):
    # Made-up records: (partition, offset, minutes after ten, value).
    made = [
        (0, 5, 0, b'{"op":"utx","x":{"time":1}}'),  # late by decades
        (0, 6, 1, b'{"op":"pong"}'),
        (0, 9, 2, b'{"op":"pong"}'),  # two lost, a repeat
        (0, OFFSETS + 3, 61, None),  # the first record of another run
        (1, 3 * OFFSETS, 62, b'{"op":"pong"}'),  # repeats a value of another partition and hour
        (1, 3 * OFFSETS + 1, 63, b"{"),
    ]
    rows = [(p, o, HOUR + dt.timedelta(minutes=m), v and bytearray(v)) for p, o, m, v in made]
    records = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    assert [tuple(r) for r in topic_audit(records).collect()] == [
        (HOUR.date(), 10, 3, 0, 0, 2, 1, 1, 1, 2),
        (HOUR.date(), 11, 3, 1, 1, 1, 0, 1, 0, OFFSETS + 3 - 9 - 1),
    ]
    assert topic_audit(records.limit(0)).count() == 0
