"""Fixed schemas of the transaction feed and of the datasets built from it.

Every message on the raw topic is an envelope ``{"op": ..., "x": {...}}``.
Only ``op = 'utx'`` (an unconfirmed transaction) carries the payload laid
out below.  The schema is declared once and used by every reader, batch or
stream, so a message is judged valid by the same rule everywhere.

Amounts are integer satoshis and are read as BIGINT: payments above
2^31-1 satoshis (about 21.47 BTC) are common and must parse exactly.
``tx_index`` is BIGINT as well, so an unused but large field cannot make a
message invalid.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Name of the topic the feed arrives on, and of the topics the jobs publish.
RAW_TOPIC = "transactions-raw"
HEADERS_TOPIC = "Txs"
INPUTS_TOPIC = "TxsInputs"
OUTPUTS_TOPIC = "TxsOutputs"

SATS_PER_BTC = 100_000_000

# The op value of an unconfirmed-transaction message (compared exactly).
UNCONFIRMED_OP = "utx"

# Field that from_json fills with the raw text when a message does not fit
# the schema; a message is valid only when it stays null.
CORRUPT_FIELD = "_corrupt_record"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_STR, _INT, _LONG = T.StringType(), T.IntegerType(), T.LongType()

# One leg: an output, or the previous output an input spends.
LEG_TYPE = _struct(
    ("spent", _STR), ("tx_index", _LONG), ("type", _INT), ("addr", _STR),
    ("value", _LONG), ("n", _INT), ("script", _STR),
)

INPUT_TYPE = _struct(("sequence", _LONG), ("prev_out", LEG_TYPE), ("script", _STR))

PAYLOAD_TYPE = _struct(
    ("lock_time", _INT), ("ver", _INT), ("size", _INT),
    ("inputs", T.ArrayType(INPUT_TYPE)),
    ("time", _LONG), ("tx_index", _LONG), ("vin_sz", _INT), ("hash", _STR),
    ("vout_sz", _INT), ("relayed_by", _STR),
    ("out", T.ArrayType(LEG_TYPE)),
)

ENVELOPE_SCHEMA = _struct(("op", _STR), ("x", PAYLOAD_TYPE))

# What decoding reads: a list of envelopes, and the corrupt-record field.
DECODE_SCHEMA = _struct(("messages", T.ArrayType(ENVELOPE_SCHEMA)), (CORRUPT_FIELD, _STR))

# Row layout of a topic record, as Spark's Kafka source returns it.  The
# folder transport stores topics as Parquet files of exactly these rows.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Flat view of a decoded message: the envelope's op plus every field of x,
# with each input's prev_out fields lifted next to sequence and script.
MESSAGE_COLUMNS = (
    "op", "lock_time", "ver", "size", "inputs", "time", "tx_index",
    "vin_sz", "hash", "vout_sz", "relayed_by", "out",
)

FLAT_INPUT_TYPE = T.ArrayType(
    _struct(
        ("sequence", _LONG), ("prev_spent", _STR), ("prev_tx_index", _LONG), ("prev_type", _INT),
        ("prev_addr", _STR), ("prev_value", _LONG), ("prev_n", _INT), ("prev_script", _STR),
        ("script", _STR),
    )
)
