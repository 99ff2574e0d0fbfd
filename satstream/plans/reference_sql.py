"""Reference SQL (DuckDB) for the datasets, used to test the Spark jobs.

Each constant is one query over views named after the exported tables
(``feed_records``, ``archive_lines``).  The SQL decodes JSON with DuckDB's
own functions and checks every field's kind explicitly, so it tests the
validity rule, the leg explosion and the aggregation independently of
Spark's JSON reader.  ``processed_at`` is a run time and is not meant to be
compared.
"""

from __future__ import annotations

from ..functions.timefn import MAX_EPOCH_SECONDS


def _type(doc: str, path: str) -> str:
    return f"json_type({doc}, '{path}')"


def _integer(doc: str, path: str, sql_type: str) -> str:
    """Missing, null, or an integer literal that fits ``sql_type``."""
    t = _type(doc, path)
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string({doc}, '{path}') AS {sql_type}) IS NOT NULL))"
    )


def _scalar(doc: str, path: str) -> str:
    t = _type(doc, path)
    return f"({t} IS NULL OR {t} NOT IN ('OBJECT', 'ARRAY'))"


def _kind(doc: str, path: str, kind: str) -> str:
    t = _type(doc, path)
    return f"({t} IS NULL OR {t} IN ('NULL', '{kind}'))"


def _every(doc: str, path: str, var: str, check: str) -> str:
    return f"coalesce(list_bool_and(list_transform(json_extract({doc}, '{path}[*]'), lambda {var}: {check})), true)"


def _leg(doc: str, prefix: str) -> list[str]:
    return [
        _scalar(doc, f"{prefix}.spent"),
        _integer(doc, f"{prefix}.tx_index", "BIGINT"),
        _integer(doc, f"{prefix}.type", "INTEGER"),
        _scalar(doc, f"{prefix}.addr"),
        _integer(doc, f"{prefix}.value", "BIGINT"),
        _integer(doc, f"{prefix}.n", "INTEGER"),
        _scalar(doc, f"{prefix}.script"),
    ]


_INPUT_OK = " AND ".join(
    [_kind("i", "$", "OBJECT"), _integer("i", "$.sequence", "BIGINT"), _kind("i", "$.prev_out", "OBJECT")]
    + _leg("i", "$.prev_out")
    + [_scalar("i", "$.script")]
)
_OUTPUT_OK = " AND ".join([_kind("o", "$", "OBJECT")] + _leg("o", "$"))

# A message is valid when it is a JSON object whose known fields have their declared kinds.
_MESSAGE_OK = " AND ".join(
    [
        "json_type(j) = 'OBJECT'",
        _scalar("j", "$.op"),
        _kind("j", "$.x", "OBJECT"),
        _integer("j", "$.x.lock_time", "INTEGER"),
        _integer("j", "$.x.ver", "INTEGER"),
        _integer("j", "$.x.size", "INTEGER"),
        _kind("j", "$.x.inputs", "ARRAY"),
        _every("j", "$.x.inputs", "i", _INPUT_OK),
        _integer("j", "$.x.time", "BIGINT"),
        _integer("j", "$.x.tx_index", "BIGINT"),
        _integer("j", "$.x.vin_sz", "INTEGER"),
        _scalar("j", "$.x.hash"),
        _integer("j", "$.x.vout_sz", "INTEGER"),
        _scalar("j", "$.x.relayed_by"),
        _kind("j", "$.x.out", "ARRAY"),
        _every("j", "$.x.out", "o", _OUTPUT_OK),
    ]
)

_FOLDER = r"date=(\d{4}-\d{2}-\d{2})/hour=(\d{2})/"

FEED_MESSAGES_CTE = f"""
messages AS (
  SELECT j, CAST(NULL AS DATE) AS date, CAST(NULL AS INTEGER) AS hour
  FROM (SELECT decode(value) AS j FROM feed_records WHERE value IS NOT NULL)
  WHERE CASE WHEN json_valid(j) THEN {_MESSAGE_OK} ELSE false END
)"""

ARCHIVE_MESSAGES_CTE = f"""
messages AS (
  SELECT line AS j,
         TRY_CAST(regexp_extract(object_key, '{_FOLDER}', 1) AS DATE) AS date,
         TRY_CAST(regexp_extract(object_key, '{_FOLDER}', 2) AS INTEGER) AS hour
  FROM archive_lines
  WHERE CASE WHEN json_valid(line) THEN {_MESSAGE_OK} ELSE false END
)"""

_LEGS_CTES = f"""
tx AS (
  SELECT CASE WHEN t BETWEEN -{MAX_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}
              THEN make_timestamp(t * 1000000) END AS ts,
         CASE WHEN t BETWEEN -{MAX_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS} THEN t END AS t,
         json_extract_string(j, '$.x.hash') AS hash,
         TRY_CAST(json_extract_string(j, '$.x.size') AS INTEGER) AS size,
         j
  FROM (SELECT j, TRY_CAST(json_extract_string(j, '$.x.time') AS BIGINT) AS t
        FROM messages WHERE json_extract_string(j, '$.op') = 'utx')
),
inputs AS (
  SELECT ts, t, hash,
         json_extract_string(i, '$.prev_out.addr') AS address,
         TRY_CAST(json_extract_string(i, '$.prev_out.value') AS BIGINT) AS value_sat
  FROM (SELECT ts, t, hash, unnest(json_extract(j, '$.x.inputs[*]')) AS i FROM tx)
),
outputs AS (
  SELECT ts, t, hash,
         json_extract_string(o, '$.addr') AS address,
         TRY_CAST(json_extract_string(o, '$.value') AS BIGINT) AS value_sat
  FROM (SELECT ts, t, hash, unnest(json_extract(j, '$.x.out[*]')) AS o FROM tx)
)"""


def _with(messages_cte: str, body: str) -> str:
    return f"WITH {messages_cte},{_LEGS_CTES}\n{body.strip()}\n"


def _input_struct(var: str) -> str:
    return (
        f"CASE WHEN json_type({var}) = 'NULL' THEN NULL ELSE {{"
        f"'sequence': TRY_CAST(json_extract_string({var}, '$.sequence') AS BIGINT), "
        f"'prev_spent': json_extract_string({var}, '$.prev_out.spent'), "
        f"'prev_tx_index': TRY_CAST(json_extract_string({var}, '$.prev_out.tx_index') AS BIGINT), "
        f"'prev_type': TRY_CAST(json_extract_string({var}, '$.prev_out.type') AS INTEGER), "
        f"'prev_addr': json_extract_string({var}, '$.prev_out.addr'), "
        f"'prev_value': TRY_CAST(json_extract_string({var}, '$.prev_out.value') AS BIGINT), "
        f"'prev_n': TRY_CAST(json_extract_string({var}, '$.prev_out.n') AS INTEGER), "
        f"'prev_script': json_extract_string({var}, '$.prev_out.script'), "
        f"'script': json_extract_string({var}, '$.script')}} END"
    )


def _output_struct(var: str) -> str:
    return (
        f"CASE WHEN json_type({var}) = 'NULL' THEN NULL ELSE {{"
        f"'spent': json_extract_string({var}, '$.spent'), "
        f"'tx_index': TRY_CAST(json_extract_string({var}, '$.tx_index') AS BIGINT), "
        f"'type': TRY_CAST(json_extract_string({var}, '$.type') AS INTEGER), "
        f"'addr': json_extract_string({var}, '$.addr'), "
        f"'value': TRY_CAST(json_extract_string({var}, '$.value') AS BIGINT), "
        f"'n': TRY_CAST(json_extract_string({var}, '$.n') AS INTEGER), "
        f"'script': json_extract_string({var}, '$.script')}} END"
    )


def _list_of(doc: str, path: str, var: str, element: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') = 'ARRAY' "
        f"THEN list_transform(json_extract({doc}, '{path}[*]'), lambda {var}: {element}) END"
    )


_MESSAGE_COLUMNS = f"""
  json_extract_string(j, '$.op') AS op,
  TRY_CAST(json_extract_string(j, '$.x.lock_time') AS INTEGER) AS lock_time,
  TRY_CAST(json_extract_string(j, '$.x.ver') AS INTEGER) AS ver,
  TRY_CAST(json_extract_string(j, '$.x.size') AS INTEGER) AS size,
  {_list_of("j", "$.x.inputs", "i", _input_struct("i"))} AS inputs,
  TRY_CAST(json_extract_string(j, '$.x.time') AS BIGINT) AS time,
  TRY_CAST(json_extract_string(j, '$.x.tx_index') AS BIGINT) AS tx_index,
  TRY_CAST(json_extract_string(j, '$.x.vin_sz') AS INTEGER) AS vin_sz,
  json_extract_string(j, '$.x.hash') AS hash,
  TRY_CAST(json_extract_string(j, '$.x.vout_sz') AS INTEGER) AS vout_sz,
  json_extract_string(j, '$.x.relayed_by') AS relayed_by,
  {_list_of("j", "$.x.out", "o", _output_struct("o"))} AS out"""


def _narrow(doc: str, path: str, var: str, addr: str, value: str) -> str:
    element = (
        f"{{'address': json_extract_string({var}, '{addr}'), "
        f"'value_sat': TRY_CAST(json_extract_string({var}, '{value}') AS BIGINT)}}"
    )
    return _list_of(doc, path, var, element)


def _hourly_activity(width: int, step: int) -> str:
    return f"""
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + {width}) * 1000000) AS window_end,
       CAST(sum(size) AS BIGINT) AS total,
       CAST(count(hash) AS BIGINT) AS count
FROM (SELECT t - ((t % {step}) + {step}) % {step} - k * {step} AS ws, size, hash
      FROM tx, range({width // step}) r(k) WHERE t IS NOT NULL)
GROUP BY ws ORDER BY ws"""


def _volume(legs: str, width: int, step: int) -> str:
    return f"""
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + {width}) * 1000000) AS window_end,
       CAST(sum(value_sat) AS BIGINT) / 1e8 AS total
FROM (SELECT t - ((t % {step}) + {step}) % {step} - k * {step} AS ws, value_sat
      FROM {legs}, range({width // step}) r(k) WHERE t IS NOT NULL)
GROUP BY ws ORDER BY ws"""


def _daily_top(legs: str) -> str:
    return f"""
SELECT window_start, window_end, address, total, rank FROM (
  SELECT make_timestamp(ds * 1000000) AS window_start,
         make_timestamp((ds + 86400) * 1000000) AS window_end,
         address,
         CAST(sum(value_sat) AS BIGINT) / 1e8 AS total,
         CAST(dense_rank() OVER (PARTITION BY ds ORDER BY CAST(sum(value_sat) AS BIGINT) / 1e8 DESC NULLS LAST)
              AS INTEGER) AS rank
  FROM (SELECT t - ((t % 86400) + 86400) % 86400 AS ds, address, value_sat FROM {legs} WHERE t IS NOT NULL)
  GROUP BY ds, address
) WHERE rank <= 10
ORDER BY window_start DESC, rank, address NULLS LAST"""


def _all_time_top(legs: str, key: str) -> str:
    return f"""
SELECT {key}, CAST(sum(value_sat) AS BIGINT) / 1e8 AS total, CAST(now() AS TIMESTAMP) AS processed_at
FROM {legs} GROUP BY {key}
ORDER BY total DESC NULLS LAST, {key} ASC NULLS LAST
LIMIT 10"""


# Topic records ------------------------------------------------------------------

DECODED_MESSAGES_SQL = _with(FEED_MESSAGES_CTE, f"SELECT {_MESSAGE_COLUMNS}\nFROM messages")

UNCONFIRMED_MESSAGES_SQL = _with(
    FEED_MESSAGES_CTE, f"SELECT {_MESSAGE_COLUMNS}\nFROM messages WHERE json_extract_string(j, '$.op') = 'utx'"
)

NORMALIZED_TRANSACTIONS_SQL = _with(
    FEED_MESSAGES_CTE,
    f"""
SELECT ts AS "timestamp", hash, size,
       {_narrow("j", "$.x.inputs", "i", "$.prev_out.addr", "$.prev_out.value")} AS inputs,
       {_narrow("j", "$.x.out", "o", "$.addr", "$.value")} AS outputs
FROM tx""",
)

TX_HEADERS_SQL = _with(FEED_MESSAGES_CTE, 'SELECT ts AS "timestamp", hash, size FROM tx')

INPUT_LEGS_SQL = _with(
    FEED_MESSAGES_CTE, 'SELECT ts AS "timestamp", hash, address, value_sat / 1e8 AS value FROM inputs'
)

OUTPUT_LEGS_SQL = _with(
    FEED_MESSAGES_CTE,
    'SELECT ts AS "timestamp", hash, address, value_sat / 1e8 AS value, '
    "CAST(now() AS TIMESTAMP) AS processed_at FROM outputs",
)

# Archive --------------------------------------------------------------------------

ARCHIVE_SCAN_SQL = _with(ARCHIVE_MESSAGES_CTE, f"SELECT date, hour, {_MESSAGE_COLUMNS}\nFROM messages")

ARCHIVE_SCAN_RANGE_SQL = _with(
    ARCHIVE_MESSAGES_CTE,
    f"""SELECT date, hour, {_MESSAGE_COLUMNS}
FROM messages
WHERE (date > DATE '2025-05-10' OR (date = DATE '2025-05-10' AND hour >= 0))
  AND (date < DATE '2025-05-11' OR (date = DATE '2025-05-11' AND hour < 0))""",
)

HOURLY_ACTIVITY_SQL = _with(ARCHIVE_MESSAGES_CTE, _hourly_activity(3600, 3600))
SLIDING_ACTIVITY_SQL = _with(ARCHIVE_MESSAGES_CTE, _hourly_activity(3600, 1800))
HOURLY_INPUT_VOLUME_SQL = _with(ARCHIVE_MESSAGES_CTE, _volume("inputs", 3600, 3600))
HOURLY_OUTPUT_VOLUME_SQL = _with(ARCHIVE_MESSAGES_CTE, _volume("outputs", 3600, 3600))
SLIDING_INPUT_VOLUME_SQL = _with(ARCHIVE_MESSAGES_CTE, _volume("inputs", 3600, 1800))
SLIDING_OUTPUT_VOLUME_SQL = _with(ARCHIVE_MESSAGES_CTE, _volume("outputs", 3600, 1800))
DAILY_TOP_INPUT_ADDRESSES_SQL = _with(ARCHIVE_MESSAGES_CTE, _daily_top("inputs"))
DAILY_TOP_OUTPUT_ADDRESSES_SQL = _with(ARCHIVE_MESSAGES_CTE, _daily_top("outputs"))
TOP_INPUT_ADDRESSES_SQL = _with(ARCHIVE_MESSAGES_CTE, _all_time_top("inputs", "address"))
TOP_OUTPUT_ADDRESSES_SQL = _with(ARCHIVE_MESSAGES_CTE, _all_time_top("outputs", "address"))
TOP_TRANSACTIONS_SQL = _with(ARCHIVE_MESSAGES_CTE, _all_time_top("outputs", "hash"))

# Series kept live over the topic equal the batch series over its records.
LIVE_HOURLY_ACTIVITY_SQL = _with(FEED_MESSAGES_CTE, _hourly_activity(3600, 3600))
LIVE_HOURLY_INPUT_VOLUME_SQL = _with(FEED_MESSAGES_CTE, _volume("inputs", 3600, 3600))
LIVE_HOURLY_OUTPUT_VOLUME_SQL = _with(FEED_MESSAGES_CTE, _volume("outputs", 3600, 3600))

# Every record with a value, as one archive line in the folder of its UTC record hour.
ARCHIVED_LINES_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
       replace(replace(decode(value), chr(13), ' '), chr(10), ' ') AS line
FROM feed_records
WHERE value IS NOT NULL
"""

_AMOUNTS = "[TRY_CAST(json_extract_string(e, '{}') AS HUGEINT) FOR e IN json_extract(j, '$.x.{}[*]')]"

FEE_RATES_SQL = _with(
    ARCHIVE_MESSAGES_CTE,
    f"""
, amounts AS (
  SELECT t - ((t % 3600) + 3600) % 3600 AS w, size,
         {_AMOUNTS.format("$.prev_out.value", "inputs")} AS spent, {_AMOUNTS.format("$.value", "out")} AS paid
  FROM tx WHERE t IS NOT NULL
),
fees AS (
  SELECT w, size, CASE WHEN len(spent) > 0 AND len(paid) > 0 AND size > 0 AND list_count(spent) = len(spent)
                        AND list_count(paid) = len(paid) AND list_sum(spent) >= list_sum(paid)
                       THEN list_sum(spent) - list_sum(paid) END AS fee
  FROM amounts
),
rates AS (
  SELECT w, fee, CAST(fee AS DOUBLE) / size AS rate, count(fee) OVER (PARTITION BY w) AS n,
         row_number() OVER (PARTITION BY w ORDER BY CAST(fee AS DOUBLE) / size NULLS LAST) AS place
  FROM fees
)
SELECT make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 3600) * 1000000) AS window_end,
       count(fee) AS priced, count(*) - count(fee) AS unpriced, CAST(sum(fee) AS DOUBLE) / 100000000 AS fees,
       min(rate) FILTER (place * 100 >= n * 10) AS rate_p10,
       min(rate) FILTER (place * 100 >= n * 50) AS rate_p50,
       min(rate) FILTER (place * 100 >= n * 90) AS rate_p90
FROM rates GROUP BY w
""",
).replace(")\n, amounts AS", "),\namounts AS")

TOPIC_AUDIT_SQL = f"""
WITH records AS (
  SELECT partition, "offset" AS o, timezone('UTC', "timestamp") AS ts, value, decode(value) AS j FROM feed_records
),
kinds AS (
  SELECT ts, TRY_CAST(json_extract_string(CASE WHEN json_valid(j) THEN j END, '$.x.time') AS BIGINT) AS t,
         CASE WHEN value IS NULL THEN 'empty'
              WHEN NOT coalesce(CASE WHEN json_valid(j) THEN {_MESSAGE_OK} ELSE false END, false) THEN 'invalid'
              WHEN json_extract_string(j, '$.op') = 'utx' THEN 'transaction' ELSE 'foreign' END AS kind,
         value IS NOT NULL AND row_number() OVER (PARTITION BY value ORDER BY ts, partition, o) > 1 AS again,
         o - lag(o) OVER (PARTITION BY partition ORDER BY o) - 1 AS gap
  FROM records
)
SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS records,
       count(*) FILTER (kind = 'empty') AS empty, count(*) FILTER (kind = 'invalid') AS invalid,
       count(*) FILTER (kind = 'foreign') AS "foreign", count(*) FILTER (kind = 'transaction') AS transactions,
       count(*) FILTER (again) AS repeated,
       count(*) FILTER (kind = 'transaction' AND t >= -{MAX_EPOCH_SECONDS} AND t < epoch(date_trunc('hour', ts))) AS late,
       CAST(coalesce(sum(greatest(gap, 0)), 0) AS BIGINT) AS lost
FROM kinds GROUP BY ALL
"""

# Dataset name -> reference SQL.
BY_DATASET = {
    "decode_messages": DECODED_MESSAGES_SQL,
    "filter_unconfirmed": UNCONFIRMED_MESSAGES_SQL,
    "normalize_transactions": NORMALIZED_TRANSACTIONS_SQL,
    "tx_headers": TX_HEADERS_SQL,
    "legs_in": INPUT_LEGS_SQL,
    "legs_out": OUTPUT_LEGS_SQL,
    "archive_scan": ARCHIVE_SCAN_SQL,
    "archive_scan_range": ARCHIVE_SCAN_RANGE_SQL,
    "activity_hourly": HOURLY_ACTIVITY_SQL,
    "fee_rates_hourly": FEE_RATES_SQL,
    "topic_audit": TOPIC_AUDIT_SQL,
    "activity_sliding": SLIDING_ACTIVITY_SQL,
    "volume_hourly_in": HOURLY_INPUT_VOLUME_SQL,
    "volume_hourly_out": HOURLY_OUTPUT_VOLUME_SQL,
    "volume_sliding_in": SLIDING_INPUT_VOLUME_SQL,
    "volume_sliding_out": SLIDING_OUTPUT_VOLUME_SQL,
    "top_addresses_daily_in": DAILY_TOP_INPUT_ADDRESSES_SQL,
    "top_addresses_daily_out": DAILY_TOP_OUTPUT_ADDRESSES_SQL,
    "top_addresses_in": TOP_INPUT_ADDRESSES_SQL,
    "top_addresses_out": TOP_OUTPUT_ADDRESSES_SQL,
    "top_transactions": TOP_TRANSACTIONS_SQL,
    "stream_headers": TX_HEADERS_SQL,
    "stream_legs_in": INPUT_LEGS_SQL,
    "stream_legs_out": OUTPUT_LEGS_SQL,
    "stream_activity_hourly": LIVE_HOURLY_ACTIVITY_SQL,
    "stream_volume_hourly_in": LIVE_HOURLY_INPUT_VOLUME_SQL,
    "stream_volume_hourly_out": LIVE_HOURLY_OUTPUT_VOLUME_SQL,
    "archive_sink": ARCHIVED_LINES_SQL,
}
