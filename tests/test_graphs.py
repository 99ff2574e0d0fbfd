"""Wallets, traced money, activity and balances of addresses against plain Python, on small random archives made up for the test."""

import datetime as dt
import random

import pytest

from satstream import operators as ops

START = dt.datetime(2021, 1, 1)
SCHEMA = "timestamp timestamp, hash string, size int, inputs array<struct<address:string,value_sat:bigint>>, outputs array<struct<address:string,value_sat:bigint>>"


def random_transactions(seed, count=150, addresses=60):
    chance = random.Random(seed)
    address = lambda: None if chance.random() < 0.05 else chance.choice("aAbB") + str(int(chance.random() ** 2 * addresses))
    legs = lambda most: None if chance.random() < 0.05 else [(address(), chance.choice([None, 0, 5, 10**8, 2**62])) for _ in range(chance.randint(0, most))]
    rows = []
    for i in range(count):
        time = None if chance.random() < 0.05 else START + dt.timedelta(hours=chance.randint(0, 40))
        rows.append((time, f"t{i}", 1, legs(3), legs(2)))
    return rows + chance.sample(rows, 10)


def plain_wallets(rows):
    above = {}

    def root(a):
        while above.setdefault(a, a) != a:
            a = above[a]
        return a

    totals = {}
    for _, _, _, inputs, outputs in rows:
        named = [a for a, _ in inputs or [] if a is not None]
        for a in named:
            first, other = sorted((root(named[0]), root(a)))
            above[other] = first
        for side, legs in enumerate((outputs, inputs)):
            for a, value in legs or []:
                if a is not None:
                    totals.setdefault(a, [0, 0])[side] += value or 0
    flows = {}
    for a, (received, spent) in totals.items():
        flow = flows.setdefault(root(a), [0, 0, 0])
        flow[0], flow[1], flow[2] = flow[0] + 1, flow[1] + received, flow[2] + spent
    return sorted((w, n, r / 1e8, s / 1e8, (r - s) / 1e8) for w, (n, r, s) in flows.items())


def plain_trace(rows, source):
    reached = {source: dt.datetime.min}
    while True:
        before = dict(reached)
        for time, _, _, inputs, outputs in rows:
            if time and any(a in reached and reached[a] <= time for a, _ in inputs or []):
                for a, _ in outputs or []:
                    if a is not None and time < reached.get(a, dt.datetime.max):
                        reached[a] = time
        if reached == before:
            return sorted((a, t) for a, t in reached.items() if a != source)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_wallets(spark, seed):
    rows = random_transactions(seed, addresses=(60, 300, 20)[seed - 1])
    table = ops.address_wallets(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, ops.wallet_flows(table).collect())) == plain_wallets(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_traced_money(spark, seed):
    rows = random_transactions(seed, addresses=(60, 400)[seed - 1])
    transactions = spark.createDataFrame(rows, SCHEMA)
    source = ops.largest_spender(transactions)
    spent = {}
    for _, _, _, inputs, _ in rows:
        for a, value in inputs or []:
            if a is not None:
                spent.setdefault(a, []).extend([value] * (value is not None))
    assert source == min(spent, key=lambda a: (not spent[a], -sum(spent[a]) / 1e8, a))
    assert sorted(map(tuple, ops.trace_funds(transactions, source).collect())) == plain_trace(rows, source)


def test_money_goes_on_at_the_same_time_but_never_back(spark):
    leg = lambda a: [(a, 1)]
    at = lambda hour: START + dt.timedelta(hours=hour)
    rows = [(at(5), "1", 1, leg("b"), leg("c")), (at(5), "2", 1, leg("a"), leg("b")), (at(4), "3", 1, leg("c"), leg("d")), (at(9), "4", 1, leg("c"), leg("a"))]
    assert sorted(map(tuple, ops.trace_funds(spark.createDataFrame(rows, SCHEMA), "a").collect())) == [("b", at(5)), ("c", at(5))]


def test_without_transactions(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ops.wallet_flows(ops.address_wallets(empty)).count() == 0
    assert ops.largest_spender(empty) is None
    assert ops.trace_funds(empty, "a").count() == 0


def test_active_addresses(spark):
    rows = [(time and START + 24 * (time - START), *rest) for time, *rest in random_transactions(6, count=120, addresses=30)]  # hours become days
    seen = {(time.date(), a) for time, _, _, *sides in rows if time for legs in sides for a, _ in legs or [] if a is not None}
    expected = []
    for day in sorted({d for d, _ in seen}):
        within = lambda n: len({a for d, a in seen if 0 <= (day - d).days < n})
        new = len({a for d, a in seen if d == day} - {a for d, a in seen if d < day})
        expected.append((dt.datetime.combine(day, dt.time()), within(1), within(7), within(28), new))
    found = ops.active_addresses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.window_start, *r[2:]) for r in found] == expected
    assert all(r.window_end - r.window_start == dt.timedelta(days=1) for r in found)


def test_address_statements(spark):
    rows = random_transactions(7)[:150]
    expected, balances = [], {}
    for time, name, _, inputs, outputs in sorted((r for r in rows if r[0]), key=lambda r: r[:2]):
        sums = {}
        for side, legs in enumerate((outputs, inputs)):
            for a, value in legs or []:
                if a is not None:
                    sums.setdefault(a, [0, 0])[side] += value or 0
        for a, (received, spent) in sums.items():
            balances[a] = balances.get(a, 0) + received - spent
            expected.append((a, time, name, received / 1e8, spent / 1e8, balances[a] / 1e8))
    assert sorted(map(tuple, ops.address_statements(spark.createDataFrame(rows, SCHEMA)).collect())) == sorted(expected)
