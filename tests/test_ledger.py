"""The ledger against plain Python, over messages made up for the test."""

import datetime as dt
import json
import random

from satstream.plans.ledger import INVALID, LEDGER, WITHOUT_HASH, build_ledger
from satstream.schema import RECORD_SCHEMA
from satstream.workspace import fresh_folder

START = dt.datetime(2021, 1, 1)


def random_message(chance):
    if chance.random() < 0.1:
        return chance.choice(['{"op":"utx","x":{"hash":', "[]", '{"op":"block","x":{"hash":"t1"}}', '{"op":"utx","x":{"hash":"t1","size":"1"}}', '{"op":"UTX","x":{}}'])
    x = {"size": chance.randint(1, 3)}
    if chance.random() < 0.9:
        x["hash"] = chance.choice(("t", "T")) + str(chance.randint(0, 15))
    if chance.random() < 0.8:
        x["time"] = 1609459200 + chance.randint(0, 9)
    if chance.random() < 0.8:
        x["out"] = [{"addr": chance.choice("ab"), "value": chance.randint(0, 9)}]
    return json.dumps({"op": "utx", "x": x})


def plain_ledger(messages):
    """``hash: (time, size, outputs, copies)`` from (place, text) pairs, and the counts of what is set aside."""
    ledger, without, invalid = {}, 0, 0
    for _, text in sorted(messages):
        try:
            message = json.loads(text)
            x = message["x"]
        except (ValueError, TypeError, KeyError):
            invalid += 1
            continue
        if isinstance(x.get("size"), str):
            invalid += 1
        elif message["op"] == "utx":
            if "hash" not in x:
                without += 1
            elif x["hash"] in ledger:
                ledger[x["hash"]][-1] += 1
            else:
                ledger[x["hash"]] = [x.get("time"), x["size"], [(o["addr"], o["value"]) for o in x["out"]] if "out" in x else None, 1]
    return ledger, without, invalid


def test_ledger_equals_plain_python(spark):
    chance = random.Random(4)
    lines = [(f"topics/t/date=2021-01-0{chance.randint(1, 3)}/hour=00/t+{chance.randint(0, 12)}.json", i, random_message(chance)) for i in range(200)]
    topics = [[(None, None if i == 7 else random_message(chance).encode(), "t", chance.randint(0, 2), i, START + dt.timedelta(seconds=chance.randint(0, 5)), 0) for i in range(60)] for _ in range(2)]
    table = fresh_folder(spark, "ledger-test")
    build_ledger(spark, spark.createDataFrame(lines, "object_key string, line_no int, line string"), [spark.createDataFrame(t, RECORD_SCHEMA) for t in topics], table)

    places = [((0, key, n), text) for key, n, text in lines]
    places += [((number, r[5], r[3], r[4]), r[1].decode()) for number, topic in enumerate(topics, 1) for r in topic if r[1] is not None]
    ledger, without, invalid = plain_ledger(places)
    found = spark.read.parquet(f"{table}/{LEDGER}")
    assert found.columns == ["hash", "timestamp", "size", "inputs", "outputs", "copies"]
    seconds = lambda t: t and int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    assert {r.hash: [seconds(r.timestamp), r["size"], r.outputs and [tuple(o) for o in r.outputs], r.copies] for r in found.collect()} == ledger
    assert all(r.inputs is None for r in found.collect())
    assert spark.read.parquet(f"{table}/{WITHOUT_HASH}").count() == without > 0
    assert spark.read.parquet(f"{table}/{INVALID}").count() == invalid > 0


def test_copies_add_up_to_all_messages(spark, sf_small):
    from satstream.plans import datasets

    table = fresh_folder(spark, "ledger-test")
    tables = [datasets.table(spark, sf_small, name) for name in ("archive_lines", "feed_records", "feed_backlog")]
    build_ledger(spark, tables[0], tables[1:], table)
    copies = spark.read.parquet(f"{table}/{LEDGER}").selectExpr("sum(copies)").first()[0]
    messages = datasets.archived_transactions(spark, sf_small).count() + sum(
        datasets.ops.filter_unconfirmed(datasets.ops.decode_records(t)).count() for t in tables[1:]
    )
    assert copies + spark.read.parquet(f"{table}/{WITHOUT_HASH}").count() == messages
