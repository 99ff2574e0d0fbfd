"""Decoding, the utx filter, normalisation and legs."""

import datetime as dt

from satstream import operators as ops

from .records import EDGE_MESSAGES, records


def _tx(spark, messages):
    return ops.normalize_transactions(ops.filter_unconfirmed(ops.decode_records(records(spark, messages))))


def test_edge_row_counts(spark):
    tx = _tx(spark, EDGE_MESSAGES)
    assert ops.tx_headers(tx).count() == 7
    assert ops.legs_in(tx).count() == 7
    assert ops.legs_out(tx).count() == 9


def test_edge_header_values(spark):
    rows = ops.tx_headers(_tx(spark, EDGE_MESSAGES)).collect()
    by_hash = {}
    for row in rows:
        by_hash.setdefault(row.hash, []).append(row)
    assert by_hash["t1"][0].timestamp == dt.datetime(2021, 1, 1, 0, 0, 0)
    assert by_hash["t1"][0].size == 250
    assert len(by_hash["t2"]) == 2
    assert by_hash["t5"][0].timestamp is None
    assert by_hash[None][0].size == 50


def test_large_amounts_are_exact(spark):
    legs = ops.legs(_tx(spark, EDGE_MESSAGES), "inputs").where("hash = 't3'").collect()
    assert [(r.address, r.value_sat) for r in legs] == [("C", 2_500_000_000)]
    btc = ops.legs_in(_tx(spark, EDGE_MESSAGES)).where("hash = 't3'").first()
    assert btc.value == 25.0


def test_input_without_prev_out_is_a_null_leg(spark):
    legs = ops.legs_in(_tx(spark, EDGE_MESSAGES)).where("hash IS NULL").collect()
    assert [(r.address, r.value) for r in legs] == [(None, None)]


def test_boolean_read_as_text(spark):
    env = ops.decode_records(records(spark, EDGE_MESSAGES[:1]))
    row = ops.message_view(env).first()
    assert row.inputs[0].prev_spent == "true"
    assert row.out[0].spent == "false"
    assert row.inputs[0].prev_addr == "A"


def test_invalid_messages_are_dropped(spark):
    # Each of these is made up to break one rule of the envelope.
    bad = [
        '{"op":"utx","x":{"time":"soon","hash":"a"}}',
        '{"op":"utx","x":{"time":"1609459200","hash":"a"}}',
        '{"op":"utx","x":{"time":1,"out":[{"value":1.5}]}}',
        '{"op":"utx","x":{"time":1,"out":[{"value":10000000000000000000}]}}',
        '{"op":"utx","x":{"size":3000000000}}',
        '{"op":"utx","x":"text"}',
        '{"op":"utx","x":{"inputs":{"prev_out":{}}}}',
        '{"op":"utx","x":{"time":1,"hash":"cut',
        "{'op':'utx','x':{'time':1}}",
        '""',
        "null",
        "[]",
        "plain text",
        "",
        None,
    ]
    assert ops.decode_records(records(spark, bad)).count() == 0


def test_valid_variants_are_kept(spark):
    good = [
        '{\n  "op": "utx",\n  "x": {"time": 5, "hash": "p"}\n}',
        '{"op":"utx","x":{"time":5,"weight":[1,2],"fee":3}}',
        '{"op":"utx","x":null}',
        "{}",
        '{"op":"utx","x":{"time":1748981422000}}',
    ]
    env = ops.decode_records(records(spark, good))
    assert env.count() == 5
    tx = ops.normalize_transactions(ops.filter_unconfirmed(env))
    assert tx.count() == 4
    far = tx.selectExpr("max(year(timestamp)) AS y").first()
    assert far.y > 50000


def test_op_is_matched_exactly(spark):
    # Made-up messages of other kinds.
    msgs = [
        '{"op":"utx","x":{"hash":"keep"}}',
        '{"op":"UTX","x":{"hash":"upper"}}',
        '{"op":"utx_v2","x":{"hash":"v2"}}',
        '{"op":" utx","x":{"hash":"space"}}',
        '{"x":{"hash":"no op"}}',
        '{"op":"pong"}',
    ]
    kept = ops.filter_unconfirmed(ops.decode_records(records(spark, msgs)))
    assert [r.x.hash for r in kept.collect()] == ["keep"]


def test_list_shapes(spark):
    msgs = [
        '{"op":"utx","x":{"hash":"missing"}}',
        '{"op":"utx","x":{"hash":"null","inputs":null,"out":null}}',
        '{"op":"utx","x":{"hash":"empty","inputs":[],"out":[]}}',
    ]
    tx = {r.hash: r for r in _tx(spark, msgs).collect()}
    assert tx["missing"].inputs is None and tx["null"].outputs is None
    assert tx["empty"].inputs == [] and tx["empty"].outputs == []
    assert ops.legs_in(_tx(spark, msgs)).count() == 0


def test_empty_input_keeps_schema(spark):
    tx = _tx(spark, [])
    assert tx.count() == 0
    assert ops.legs_out(tx).columns == ["timestamp", "hash", "address", "value", "processed_at"]


def test_json_is_parsed_once(spark):
    plan = ops.legs_in(_tx(spark, EDGE_MESSAGES))._jdf.queryExecution().executedPlan().toString()
    # Once for all rows, and again for those with a text that looks like an object or list.
    assert plan.count("from_json") == 2


def test_message_view_layout(spark):
    from satstream.schema import FLAT_INPUT_TYPE, LEG_TYPE, MESSAGE_COLUMNS

    view = ops.message_view(ops.decode_records(records(spark, EDGE_MESSAGES)))
    assert tuple(view.columns) == MESSAGE_COLUMNS
    assert view.schema["inputs"].dataType == FLAT_INPUT_TYPE
    assert view.schema["out"].dataType.elementType == LEG_TYPE


def test_only_one_whole_object_is_a_message(spark):
    """Made-up damage: text after the object, joined messages, extra brackets, NaN."""
    good = '{"op":"utx","x":{"hash":"a"}}'
    damaged = [good + " garbage", good + good, good + "," + good, good + "}", '{"op":"utx","x":{"size":NaN}}', "", " ", "null", "[]", f"[{good}]", None]
    lines = spark.createDataFrame([(t,) for t in [good, f"\n {good} ", *damaged]], "line string")
    assert [r.op for r in ops.decode_text(lines, "line").collect()] == ["utx", "utx"]


def test_times_up_to_the_end_of_the_range(spark):
    last = (2**63 - 1) // 10**6
    lines = spark.createDataFrame([('{"op":"utx","x":{"hash":"a","size":1,"time":%d}}' % t,) for t in (last, -last, last + 1)], "line string")
    tx = ops.normalize_transactions(ops.decode_text(lines, "line"))
    assert tx.where("timestamp IS NOT NULL").count() == 2
    assert ops.activity(tx, "1 hour", "30 minutes").count() == 0


def test_an_object_or_list_in_a_text_field_is_invalid(spark):
    # Made-up messages; the ones whose text only looks like JSON are valid.
    valid = ['{"op":"utx","x":{"hash":"{\\"a\\":1}","relayed_by":true}}', '{"op":"utx","x":{"out":[null,{"addr":"[1]"}],"inputs":[{"script":"{}","prev_out":null}]}}']
    fields = ['"hash":{"a":1}', '"relayed_by":[]', '"out":[{"addr":"a"},{"addr":[1]}]', '"out":[{"spent":{}}]', '"inputs":[{"script":[2]}]', '"inputs":[{"prev_out":{"script":{}}}]']
    invalid = ['{"op":["utx"],"x":{}}', '{"op" : \\n {"a":1}}', '{"\\u006fp":[1],"x":{}}', '{"op":{},"x":{"hash":"t"}}', *['{"op":"utx","x":{' + f + "}}" for f in fields]]
    assert ops.decode_records(records(spark, invalid)).count() == 0
    assert ops.decode_records(records(spark, [*valid, *invalid])).count() == len(valid)
