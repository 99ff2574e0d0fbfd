"""Repair of conversations against an exhaustive search. All turns here are made up for the test."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from satstream.llm import turns

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def search(rows):
    """(cost, audit, repaired turns) by trying every edit, the cheapest and then the first in ASCII order first."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit, out
        role = AFTER[last]
        heapq.heappush(heap, (cost + 5, audit + "I", at, role, (*out, (NAMES[role], ""))))
        if at < len(rows):
            own, text, fault = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, out))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                if own[:1] == role or own[:1] == "s" and not last:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, own[:1], (*out, (own, text))))
                heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, role, (*out, (NAMES[role], text))))


def plain_repair(rows):
    """The row that `repair` gives for (turn, role, text) rows, without the id."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, judged = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        judged.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = [r[0] for r in rows if r[0] is not None]
    faults = [j[2] for j in judged]
    cost, audit, out = search(judged)
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])),
        cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    )


def test_edits_equal_an_exhaustive_search():
    chance = random.Random(5)
    meaning = {s: (("system", "user", "assistant", "tool")[i % 4], "x", (None, "truncated", "blank")[i // 4]) for i, s in enumerate(turns.SYMBOLS)}
    for _ in range(2000):
        symbols = "".join(chance.choice(turns.SYMBOLS) * chance.choice((1, 1, 2, 6)) for _ in range(chance.randint(0, 8)))
        assert turns.cheapest_edits(symbols) == search([meaning[s] for s in symbols])[:2], symbols


def test_long_runs(monkeypatch):
    symbols = "s" + "u" * 300 + "ua" * 50 + "A" * 90
    whole = turns._cheapest(symbols)
    monkeypatch.setattr(turns, "STRETCH", 7)
    assert turns._cheapest(symbols) == whole == search([({"s": "system", "u": "user", "a": "assistant"}[s.lower()], "x", "truncated" if s.isupper() else None) for s in symbols])[:2]


def test_conversations_equal_a_plain_version(spark):
    chance = random.Random(6)
    texts = ["Yes.", "No!", "Why?", "Because", "", " \n", None, "x" * 20000 + ".", "é…", "Yes. \t"]
    rows = [(chance.choice((1, 2, 3, 4, 5, None)), chance.choice((None, 0, 1, 2, 3, 9)), chance.choice(("user", "assistant", "system", "tool", "", None, "user")), chance.choice(texts)) for _ in range(120)]
    rows += [(7, i, "user", "Again.") for i in range(400)]
    by_id = {}
    for conv_id, *turn in rows:
        by_id.setdefault(conv_id, []).append(turn)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("clash"))
    ids = spark.createDataFrame([(1,), (8,), (8,), (None,)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in turns.repair(table, ids).collect()}
    assert found == {**{i: plain_repair(t) for i, t in by_id.items()}, 8: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turns.repair(empty, empty).count() == 0


@pytest.mark.parametrize("symbols, expected", [("ua", (0, "KK")), ("u", (2, "D")), ("sua", (0, "KKK")), ("uu", (1, "KR")), ("uxa", (2, "KDK"))])
def test_examples(symbols, expected):
    assert turns.cheapest_edits(symbols) == expected
