"""Random messages: Spark's decode and the DuckDB reference agree on validity and values.

Every message here is generated at random for the test, with wrong kinds at
every level and texts that look like objects or lists.
"""

import json
import random

import duckdb
import pyarrow as pa
import pytest

from satstream import operators as ops
from satstream.plans.reference_sql import DECODED_MESSAGES_SQL, INPUT_LEGS_SQL

from .arrowcmp import assert_same_rows
from .records import records

INT32 = ("lock_time", "ver", "size", "vin_sz", "vout_sz")
INT64 = ("time", "tx_index")
TEXT = ("hash", "relayed_by")


def _integer(rng, bits):
    limit = 2 ** (bits - 1)
    roll = rng.random()
    if roll < 0.015:
        return rng.choice([limit, -limit - 1, 2**64])
    return rng.choice([0, 7, -3, limit - 1, -limit, 2**31 - 1 if bits == 64 else 250, 1748981422000 if bits == 64 else 1])


def _wrong(rng):
    return rng.choice([1.5, "12", "soon", True, {}, [], {"a": 1}, [1, 2]])


def _value(rng, kind):
    roll = rng.random()
    if roll < 0.05:
        return None
    if roll < 0.06:
        return _wrong(rng) if kind != "text" else rng.choice([1.5, 12, True, False, {"a": 1}, [], ["b"], {}])
    if kind == "text":
        return rng.choice(["A", "bc1qxyz", "", "Ünï", "t1", '{"a":1}', "[", "[]"])
    return _integer(rng, 32 if kind == "int32" else 64)


def _fields(rng, spec):
    out = {}
    for name, kind in spec:
        if rng.random() < 0.85:
            out[name] = _value(rng, kind)
    return out


LEG = [
    ("spent", "text"), ("tx_index", "int64"), ("type", "int32"), ("addr", "text"),
    ("value", "int64"), ("n", "int32"), ("script", "text"),
]


def _leg(rng):
    roll = rng.random()
    if roll < 0.04:
        return None
    if roll < 0.05:
        return rng.choice([5, "leg", [1]])
    return _fields(rng, LEG)


def _input(rng):
    roll = rng.random()
    if roll < 0.04:
        return None
    if roll < 0.05:
        return rng.choice([5, "input"])
    out = _fields(rng, [("sequence", "int64"), ("script", "text")])
    roll = rng.random()
    if roll < 0.9:
        out["prev_out"] = _leg(rng)
    elif roll < 0.91:
        out["prev_out"] = rng.choice([3, "x", [1]])
    return out


def _list(rng, element):
    roll = rng.random()
    if roll < 0.06:
        return None
    if roll < 0.07:
        return rng.choice([{"a": 1}, "list", 4])
    return [element(rng) for _ in range(rng.randrange(0, 4))]


def _message(rng):
    x = _fields(rng, [(n, "int32") for n in INT32] + [(n, "int64") for n in INT64] + [(n, "text") for n in TEXT])
    if rng.random() < 0.9:
        x["inputs"] = _list(rng, _input)
    if rng.random() < 0.9:
        x["out"] = _list(rng, _leg)
    if rng.random() < 0.3:
        x["fee"] = rng.choice([1, "f", [1, {}]])
    envelope = {"op": rng.choice(["utx"] * 8 + ["block", "UTX", None, 5])}
    roll = rng.random()
    envelope["x"] = x if roll < 0.96 else rng.choice([None, "x", [x], 7])
    text = json.dumps(envelope, indent=rng.choice([None, None, 2]))
    roll = rng.random()
    if roll < 0.03:
        return text[: len(text) // 2]
    if roll < 0.05:
        return json.dumps([envelope])
    if roll < 0.06:
        return rng.choice(['""', "null", "[]", "text", ""])
    return text


@pytest.fixture(scope="module")
def random_feed(spark):
    rng = random.Random(20250605)
    messages = [_message(rng) for _ in range(600)]
    frame = records(spark, messages)
    con = duckdb.connect()
    table = pa.table({"value": pa.array([m.encode() for m in messages], pa.binary())})
    con.register("feed_records", table)
    return frame, con


def test_random_messages_decode_like_the_reference(random_feed):
    frame, con = random_feed
    actual = ops.message_view(ops.decode_records(frame))
    expected = con.sql(DECODED_MESSAGES_SQL).to_arrow_table()
    assert 300 < expected.num_rows < 550
    assert_same_rows(actual.toArrow(), expected)


def test_random_messages_give_the_same_legs(random_feed):
    frame, con = random_feed
    tx = ops.normalize_transactions(ops.filter_unconfirmed(ops.decode_records(frame)))
    expected = con.sql(INPUT_LEGS_SQL).to_arrow_table()
    assert expected.num_rows > 200
    assert_same_rows(ops.legs_in(tx).toArrow(), expected)
