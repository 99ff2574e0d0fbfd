"""Decoding topic records and archive lines into transaction envelopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import is_valid_envelope, parse_envelope
from ..schema import UNCONFIRMED_OP

_PARSED = "_envelope"


def _parsed(df: DataFrame, text: Column | str, keep: Sequence[str]) -> DataFrame:
    """The parse of each text beside the columns in ``keep``.

    It runs inside a generator, so the validity test and the projections
    above it read one materialised struct instead of having the optimizer
    copy the JSON parse into each of them.
    """
    text_col = F.col(text) if isinstance(text, str) else text
    return df.select(*keep, F.inline(F.array(F.struct(parse_envelope(text_col).alias(_PARSED)))))


def judge_text(df: DataFrame, text: Column | str, keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., valid, op, x`` for every row of ``df``; an invalid text has no ``op`` and ``x``."""
    parsed = _parsed(df, text, keep)
    valid = F.coalesce(is_valid_envelope(F.col(_PARSED)), F.lit(False))
    message = F.col(_PARSED)["messages"][0]
    return parsed.select(*keep, valid.alias("valid"), *[F.when(valid, message[c]).alias(c) for c in ("op", "x")])


def decode_text(df: DataFrame, text: Column | str, keep: Sequence[str] = ()) -> DataFrame:
    """Valid envelopes ``(keep..., op, x)`` parsed from a text column.

    Invalid text gives no row; repeated text gives repeated rows.
    """
    return _parsed(df, text, keep).where(is_valid_envelope(F.col(_PARSED))).select(
        *keep, F.col(_PARSED)["messages"][0]["op"].alias("op"), F.col(_PARSED)["messages"][0]["x"].alias("x")
    )


def decode_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Envelopes of topic records: the value bytes read as UTF-8 JSON.

    The key and the record metadata are dropped unless named in ``keep``.
    Works unchanged on batch and streaming frames.
    """
    return decode_text(records, F.col("value").cast("string"), keep)


def filter_unconfirmed(envelopes: DataFrame) -> DataFrame:
    """Only unconfirmed-transaction messages: ``op`` exactly ``'utx'``.

    The match is case-sensitive; ``'UTX'``, ``'utx_v2'``, other kinds and a
    null op are dropped.  Rows pass unchanged, repeats included.
    """
    return envelopes.where(F.col("op") == F.lit(UNCONFIRMED_OP))


def _flat_input(element: Column) -> Column:
    prev = element["prev_out"]
    fields = F.struct(
        element["sequence"].alias("sequence"),
        prev["spent"].alias("prev_spent"),
        prev["tx_index"].alias("prev_tx_index"),
        prev["type"].alias("prev_type"),
        prev["addr"].alias("prev_addr"),
        prev["value"].alias("prev_value"),
        prev["n"].alias("prev_n"),
        prev["script"].alias("prev_script"),
        element["script"].alias("script"),
    )
    return F.when(element.isNotNull(), fields)


def message_view(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flat columns of decoded messages: ``op`` and every field of ``x``.

    Each input's ``prev_out`` fields are lifted beside ``sequence`` and
    ``script`` as ``prev_spent`` … ``prev_script``; lists keep their order
    and a null element stays null.
    """
    x = F.col("x")
    return envelopes.select(
        *keep,
        "op",
        x["lock_time"].alias("lock_time"),
        x["ver"].alias("ver"),
        x["size"].alias("size"),
        F.transform(x["inputs"], _flat_input).alias("inputs"),
        x["time"].alias("time"),
        x["tx_index"].alias("tx_index"),
        x["vin_sz"].alias("vin_sz"),
        x["hash"].alias("hash"),
        x["vout_sz"].alias("vout_sz"),
        x["relayed_by"].alias("relayed_by"),
        x["out"].alias("out"),
    )
