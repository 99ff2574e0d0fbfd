"""Small hand-made topic records for operator tests.

All messages here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from satstream.schema import RAW_TOPIC, RECORD_SCHEMA

UTC = dt.timezone.utc

# The nine messages of the edge fixture: every field, hour and day
# boundaries, a non-utx message, a missing time, a repeated message, a
# truncated message and a message without hash or outputs.
EDGE_MESSAGES = [
    '{"op":"utx","x":{"lock_time":0,"ver":1,"size":250,"inputs":[{"sequence":4294967295,"prev_out":{"spent":true,"tx_index":0,"type":0,"addr":"A","value":150000000,"n":0,"script":"aa"},"script":"bb"},{"prev_out":{"addr":"B","value":50000000}}],"time":1609459200,"tx_index":0,"vin_sz":2,"hash":"t1","vout_sz":2,"relayed_by":"0.0.0.0","out":[{"spent":false,"tx_index":0,"type":0,"addr":"C","value":120000000,"n":0,"script":"cc"},{"addr":"A","value":79990000}]}}',
    '{"op":"utx","x":{"hash":"t2","time":1609462799,"size":200,"inputs":[{"prev_out":{"addr":"A","value":100000000}}],"out":[{"addr":"D","value":99990000},{"addr":null,"value":0}]}}',
    '{"op":"utx","x":{"hash":"t3","time":1609462800,"size":300,"inputs":[{"prev_out":{"addr":"C","value":2500000000}}],"out":[{"addr":"E","value":2499990000}]}}',
    '{"op":"utx","x":{"hash":"t4","time":1609545600,"size":100,"inputs":[],"out":[{"addr":"F","value":625000000}]}}',
    '{"op":"block","x":{"hash":"b1","time":1609459300,"size":999999}}',
    '{"op":"utx","x":{"hash":"t5","size":150,"inputs":[{"prev_out":{"addr":"B","value":200000000}}],"out":[{"addr":"D","value":199990000}]}}',
    '{"op":"utx","x":{"hash":"t2","time":1609462799,"size":200,"inputs":[{"prev_out":{"addr":"A","value":100000000}}],"out":[{"addr":"D","value":99990000},{"addr":null,"value":0}]}}',
    '{"op":"utx","x":{"hash":"t6","time":',
    '{"op":"utx","x":{"time":1609459260,"size":50,"inputs":[{"sequence":1}]}}',
]


def utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


def record_rows(messages, start=utc(2021, 1, 1), partition=0, first_offset=0, step=dt.timedelta(seconds=1)):
    """Kafka-shaped rows, one per message, with increasing record times."""
    rows = []
    for i, message in enumerate(messages):
        value = None if message is None else message.encode("utf-8")
        rows.append((None, value, RAW_TOPIC, partition, first_offset + i, start + i * step, 0))
    return rows


def records(spark, messages, **kwargs):
    return spark.createDataFrame(record_rows(messages, **kwargs), RECORD_SCHEMA)
