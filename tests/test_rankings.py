"""Leaderboards: dense ranks per day, all-time top-k and their plans."""

import datetime as dt

from satstream import operators as ops

from .records import EDGE_MESSAGES, records

AS_OF = dt.datetime(2024, 1, 1)


def _tx(spark):
    return ops.normalize_transactions(ops.filter_unconfirmed(ops.decode_records(records(spark, EDGE_MESSAGES))))


def test_daily_top_inputs(spark):
    got = [(r.address, r.total, r.rank) for r in ops.top_per_window(ops.legs(_tx(spark), "inputs"), "1 day").collect()]
    assert got == [("C", 25.0, 1), ("A", 3.5, 2), ("B", 0.5, 3), (None, None, 4)]


def test_daily_top_outputs_newest_day_first(spark):
    rows = ops.top_per_window(ops.legs(_tx(spark), "outputs"), "1 day").collect()
    got = [(r.window_start.day, r.address, r.total, r.rank) for r in rows]
    assert got == [
        (2, "F", 6.25, 1),
        (1, "E", 24.9999, 1),
        (1, "D", 1.9998, 2),
        (1, "C", 1.2, 3),
        (1, "A", 0.7999, 4),
        (1, None, 0.0, 5),
    ]


def test_all_time_top_addresses(spark):
    tx = _tx(spark)
    ins = [(r.address, r.total) for r in ops.top_addresses(ops.legs(tx, "inputs"), as_of=AS_OF).collect()]
    outs = [(r.address, r.total) for r in ops.top_addresses(ops.legs(tx, "outputs"), as_of=AS_OF).collect()]
    assert ins == [("C", 25.0), ("A", 3.5), ("B", 2.5), (None, None)]
    assert outs == [("E", 24.9999), ("F", 6.25), ("D", 3.9997), ("C", 1.2), ("A", 0.7999), (None, 0.0)]


def test_all_time_top_transactions_break_ties_by_hash(spark):
    rows = ops.top_transactions(ops.legs(_tx(spark), "outputs"), as_of=AS_OF).collect()
    assert [(r.hash, r.total) for r in rows] == [
        ("t3", 24.9999),
        ("t4", 6.25),
        ("t1", 1.9999),
        ("t5", 1.9999),
        ("t2", 1.9998),
    ]
    assert {r.processed_at for r in rows} == {AS_OF}


def _ties(spark):
    totals = [12, 12, 11, 10, 9, 8, 7, 6, 5, 4, 4, 3, 2]
    rows = [(dt.datetime(2021, 3, 1, 12), f"h{i}", f"a{i + 1:02d}", t * 100_000_000) for i, t in enumerate(totals)]
    return spark.createDataFrame(rows, "timestamp timestamp, hash string, address string, value_sat bigint")


def test_ties_keep_every_dense_rank(spark):
    rows = ops.top_per_window(_ties(spark), "1 day").collect()
    assert [r.address for r in rows] == [f"a{i:02d}" for i in range(1, 13)]
    assert rows[-1].rank == 10


def test_top_k_cuts_between_ties_by_address(spark):
    rows = ops.top_addresses(_ties(spark), as_of=AS_OF).collect()
    assert [r.address for r in rows] == [f"a{i:02d}" for i in range(1, 11)]


def test_grouped_top_k_per_group(spark):
    ties = _ties(spark)
    both = ties.selectExpr("'x' AS side", "*").unionByName(ties.selectExpr("'y' AS side", "*"))
    rows = ops.top_overall(both, "address", 3, AS_OF, by=["side"]).collect()
    assert sorted((r.side, r.address) for r in rows) == [
        ("x", "a01"), ("x", "a02"), ("x", "a03"), ("y", "a01"), ("y", "a02"), ("y", "a03")
    ]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_top_limits_before_the_shuffle(spark):
    plan = _plan(ops.top_per_window(ops.legs(_tx(spark), "outputs"), "1 day"))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_all_time_top_is_a_bounded_sort(spark):
    plan = _plan(ops.top_addresses(ops.legs(_tx(spark), "inputs")))
    assert "TakeOrderedAndProject" in plan


def test_no_python_evaluation(spark):
    tx = _tx(spark)
    for df in (
        ops.top_per_window(ops.legs(tx, "inputs")),
        ops.volume(ops.legs(tx, "outputs"), "1 hour", "30 minutes"),
        ops.activity(tx),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fixed_stamp_is_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = ops.top_addresses(_ties(spark), n=1, as_of=AS_OF).selectExpr("unix_seconds(processed_at) AS s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].s == int(AS_OF.replace(tzinfo=dt.timezone.utc).timestamp())


def test_windows_are_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = ops.top_per_window(_ties(spark), "1 day").selectExpr("unix_seconds(window_start) AS s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.s % 86400 for r in rows} == {0}


def test_hot_address_with_a_third_of_all_legs_matches_brute_force(spark):
    import random
    from collections import defaultdict

    # Made-up legs: one exchange address takes a third of them.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        address = "hot" if i % 3 == 0 else f"a{rng.randrange(200)}"
        ts = dt.datetime(2021, 1, 1) + dt.timedelta(seconds=rng.randrange(0, 5 * 86400))
        rows.append((ts, f"h{i}", address, rng.choice([10**8, 5 * 10**7, 3 * 10**9])))
    legs = spark.createDataFrame(rows, "timestamp timestamp, hash string, address string, value_sat bigint").repartition(8)

    per_day = defaultdict(lambda: defaultdict(int))
    overall = defaultdict(int)
    for ts, _, address, value in rows:
        per_day[ts.date()][address] += value
        overall[address] += value
    want_all = sorted(overall.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got_all = [(r.address, r.total) for r in ops.top_addresses(legs, as_of=AS_OF).collect()]
    assert got_all == [(a, v / 1e8) for a, v in want_all]

    want_daily = set()
    for day, totals in per_day.items():
        ranks = {v: i + 1 for i, v in enumerate(sorted(set(totals.values()), reverse=True))}
        want_daily |= {(day, a, v / 1e8, ranks[v]) for a, v in totals.items() if ranks[v] <= 10}
    got_daily = {
        (r.window_start.date(), r.address, r.total, r.rank) for r in ops.top_per_window(legs, "1 day").collect()
    }
    assert got_daily == want_daily
    assert all(r.address == "hot" for r in ops.top_per_window(legs, "1 day").where("rank = 1").collect())
