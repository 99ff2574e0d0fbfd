"""The updated report against the report over the whole archive, whose messages are made up for the test."""

import datetime as dt
import json
import random

from satstream.plans import REPORT_TOPICS, run_report, update_report
from satstream.plans.incremental import counted_folders
from satstream.sources import FolderTopics, published
from satstream.workspace import fresh_folder

ALL_TIME = {"topAddresOutAll", "topAddresInAll", "topTxValueAll"}
START = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def random_lines(seed, count=300, days=6):
    """(date, hour, line) rows; some messages arrive hours or days after their event time."""
    chance, rows = random.Random(seed), []
    for i in range(count):
        arrived = START + dt.timedelta(hours=chance.randint(0, 24 * days - 1))
        time = arrived - dt.timedelta(hours=chance.choice((0, 0, 0, 1, 30)))
        legs = [{"addr": chance.choice(("a", "b", "c", "d")) + str(chance.randint(0, 9)), "value": chance.choice((None, 10**8, 3 * 10**8))} for _ in range(chance.randint(0, 3))]
        x = {"hash": f"t{chance.randint(0, count)}", "size": 100, "time": int(time.timestamp()), "out": legs[:2], "inputs": [{"prev_out": leg} for leg in legs[2:]]}
        if chance.random() < 0.1:
            del x[chance.choice(("hash", "time", "out"))]
        line = json.dumps({"op": "utx" if chance.random() < 0.95 else "block", "x": x})
        rows.append((arrived.date(), arrived.hour, line if chance.random() < 0.95 else line[:40]))
    return rows


def content(spark, folder):
    """The messages of each topic without their run time, and the start of their window."""
    found = {topic: [] for topic in REPORT_TOPICS}
    for row in published(spark, FolderTopics(folder), REPORT_TOPICS).collect():
        value = json.loads(row.value)
        value.pop("processed_at", None)
        found[row.topic].append((value.get("window", {}).get("start"), json.dumps(value, sort_keys=True)))
    return {topic: sorted(values, key=str) for topic, values in found.items()}


def touched(rows):
    """(topic, window start) of every window in which a message of ``rows`` has a share."""
    found = set()
    for _, _, line in rows:
        try:
            message = json.loads(line)
        except ValueError:
            continue
        x = message["x"]
        if message["op"] != "utx" or "time" not in x:
            continue
        time = dt.datetime.fromtimestamp(x["time"], dt.timezone.utc)
        hour, day = (f"{time:{form}}.000Z" for form in ("%Y-%m-%dT%H:00:00", "%Y-%m-%dT00:00:00"))
        found.add(("groupTxByHour", hour))
        if x.get("inputs"):
            found |= {("groupByHourInputs", hour), ("topAddressInputsDay", day)}
        if x.get("out"):
            found |= {("groupByHourOutputs", hour), ("topAddressOutputsDay", day)}
    return found


def test_an_update_publishes_changed_windows_whole(spark):
    work, rows = fresh_folder(spark, "incremental-test"), random_lines(8)
    lines = lambda some: spark.createDataFrame(some, "date date, hour int, line string")
    split = (START + dt.timedelta(days=4)).date()
    old, new = [r for r in rows if r[0] < split], [r for r in rows if r[0] >= split]
    run_report(spark, lines(rows), FolderTopics(f"{work}/whole"))
    whole = content(spark, f"{work}/whole")

    update_report(spark, lines(old), f"{work}/store", FolderTopics(f"{work}/first"))
    run_report(spark, lines(old), FolderTopics(f"{work}/old"))
    assert content(spark, f"{work}/first") == content(spark, f"{work}/old")

    # A run that stopped before it was recorded leaves totals behind, which don't count.
    spark.read.parquet(f"{work}/store/hourly").drop("run").write.parquet(f"{work}/store/hourly/run=stopped")
    # Folders counted before are left out, even if their lines are given again.
    update_report(spark, lines(rows), f"{work}/store", FolderTopics(f"{work}/second"))
    changed = touched(new)
    second = content(spark, f"{work}/second")
    assert second == {topic: [v for v in values if topic in ALL_TIME or (topic, v[0]) in changed] for topic, values in whole.items()}
    assert 0 < len(second["topAddressOutputsDay"]) < len(whole["topAddressOutputsDay"])

    update_report(spark, lines(new), f"{work}/store", FolderTopics(f"{work}/third"))
    assert content(spark, f"{work}/third") == {topic: values if topic in ALL_TIME else [] for topic, values in whole.items()}
    folders = counted_folders(spark, f"{work}/store")
    assert folders.count() == folders.select("date", "hour").distinct().count() > 0
