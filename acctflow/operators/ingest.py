"""Validation of JSON message logs: accept, coerce, or quarantine with a reason.

One payload is accepted when it is exactly one JSON object whose fields are
all known, whose numeric fields hold a JSON number, a numeric string or
null, and whose numbers fit their types. Accepted values are coerced the
lenient way producers expect: a repeated field keeps its last value,
numbers (and numeric strings) truncate toward zero, absent or null numbers
mean 0, and a number in a text field becomes its text.

Every check is a built-in expression evaluated in the scan stage, so a bad
record never fails the job and validation adds no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctflow.functions.numbers import REWRITTEN_PATTERN, is_numeric, quoted_numbers, truncated_long
from acctflow.functions.windows import event_time
from acctflow.schemas import MAX_EVENT_MS, TXN_FIELDS, TXN_PAYLOAD

# Rejection reasons, in the order they are checked.
REASONS = ("empty", "malformed", "unknown_field", "bad_number", "bad_time")

_INTEGRAL_RANGES = {
    T.IntegerType(): (-(2 ** 31), 2 ** 31 - 1),
    T.LongType(): (-(2 ** 63), 2 ** 63 - 1),
}

# Strict JSON: no single quotes, comments, NaN or leading zeros.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}


# JSON white space.
_BLANKS = " \t\r\n"

# Most fields that a plain object may repeat; a longer one only takes the slower way.
_PLAIN_FIELDS = 32


def _plain_object(raw: Column, names: Sequence[str]) -> Column:
    """True for text that is one object of known fields with plain values, if it is valid JSON at all.

    Plain values are whole numbers, null, and strings without escapes. Such an
    object has no unknown field, nothing after it, and no number that the parser
    writes anew, so one match spares nearly every record those checks.
    """
    known = [n for n in names if re.fullmatch(r"\w+", n, re.ASCII)]
    if not known:
        return F.lit(False)
    blank, text = f"[{_BLANKS}]*+", r'"[^"\\\x00-\x1f]*+"'
    field = f'{blank}"(?:{"|".join(known)})"{blank}:{blank}(?:{text}|0|-?[1-9][0-9]*+|null){blank}'
    return F.coalesce(raw.rlike(rf"\A{blank}\{{{field}(?:,{field}){{0,{_PLAIN_FIELDS - 1}}}+\}}{blank}\z"), F.lit(False))


def _one_object(raw: Column) -> Column:
    """True when valid JSON text is one object with nothing before or after it.

    The parser stops after the first value. Unless the first closing brace ends
    the text, it is parsed again as the only item of an array and as the only
    field of an object, which text after the value would break or add to.
    """
    t = F.trim(raw, F.lit(_BLANKS))
    alone = (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1) & F.coalesce(
        F.size(F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}")))) == 1, F.lit(False))
    return t.startswith("{") & F.when(F.instr(t, "}") == F.char_length(t), F.lit(True)).otherwise(F.coalesce(alone, F.lit(False)))


def _text_schema(record: T.StructType) -> T.StructType:
    fields = [T.StructField(f.name, T.StringType()) for f in record.fields]
    return T.StructType(fields + [T.StructField("_corrupt", T.StringType())])


def _own_text(field: str) -> Column:
    """A parsed field's text, a number's as it stands in the payload: the parser writes 1.50 as 1.5."""
    text = F.col(f"_j.{field}")
    number = is_numeric(text) | text.isin('"Infinity"', '"-Infinity"')
    return F.when(F.col("_exact").isNotNull() & number, F.col(f"_exact.{field}")).otherwise(text)


def validate_log(log: DataFrame, record: T.StructType = TXN_PAYLOAD,
                 time_field: str | None = "occurred",
                 time_range: tuple[int, int] = (0, MAX_EVENT_MS), ignored: Sequence[str] = ()) -> DataFrame:
    """The log with `reason` (null when accepted) and the typed payload fields.

    Text fields keep their exact characters; integral fields are truncated
    toward zero, absent or null meaning 0. `time_field`, when given, must
    also lie within `time_range` after truncation, else 'bad_time'. Typed
    fields are null on rejected records. Fields named in `ignored` may be
    present and hold anything.

    The work is split into projections that each reference the previous
    one's columns, so the JSON is parsed once per record and each number
    once per field.
    """
    raw, plain = F.col("_raw"), F.col("_plain")
    names = (*record.fieldNames(), *ignored)
    known = F.array(*[F.lit(name) for name in names])
    integral = [f for f in record.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))]

    # Each step sits in a one-row generator: filters on its results cannot be
    # pushed below a generator, so the optimizer never copies the JSON parse
    # or the verdict into each expression that reads them.
    text = F.col("value").cast("string")
    seen = log.select("*", F.inline(F.array(F.struct(text.alias("_raw"), _plain_object(text, names).alias("_plain")))))
    parsed = seen.select(
        *[F.col(c) for c in log.columns],
        F.inline(F.array(F.struct(
            F.from_json(raw, _text_schema(record), _JSON_OPTIONS).alias("_j"),
            F.when(~plain & raw.rlike(REWRITTEN_PATTERN), F.from_json(quoted_numbers(raw), _text_schema(record), _JSON_OPTIONS)).alias("_exact"),
            F.when(plain, F.array().cast("array<string>")).otherwise(F.json_object_keys(raw)).alias("_keys"),
            (plain | _one_object(raw)).alias("_single")))))
    fields = parsed.select(
        "*", *[_own_text(f.name).alias(f"_t_{f.name}") for f in record.fields])
    numbers = fields.select(
        *[F.col(c) for c in fields.columns],
        F.inline(F.array(F.struct(
            *[truncated_long(F.col(f"_t_{f.name}")).alias(f"_n_{f.name}") for f in integral]))))

    bad_number = F.lit(False)
    for f in integral:
        text, n = F.col(f"_t_{f.name}"), F.col(f"_n_{f.name}")
        if f.name == time_field:
            fits = F.lit(True)  # out-of-range times are 'bad_time'
        else:
            lo, hi = _INTEGRAL_RANGES[f.dataType]
            fits = n.isNotNull() & n.between(lo, hi)
        bad_number = bad_number | ~F.coalesce(text.isNull() | (is_numeric(text) & fits), F.lit(False))
    bad_time = F.lit(False)
    if time_field is not None:
        text, n = F.col(f"_t_{time_field}"), F.col(f"_n_{time_field}")
        bad_time = ~F.coalesce(text.isNull() | (n.isNotNull() & n.between(*time_range)), F.lit(False))
    malformed = (F.col("_j").isNull() | F.col("_j._corrupt").isNotNull()
                 | ~F.col("_single") | F.col("_keys").isNull())
    unknown = F.size(F.array_except("_keys", known)) > 0
    value = F.col("value")
    reason = (F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("empty"))
              .when(malformed, F.lit("malformed"))
              .when(unknown, F.lit("unknown_field"))
              .when(bad_number, F.lit("bad_number"))
              .when(bad_time, F.lit("bad_time")))
    judged = numbers.select("*", F.inline(F.array(F.struct(reason.alias("reason")))))

    def typed(f: T.StructField) -> Column:
        if f in integral:
            v = F.coalesce(F.col(f"_n_{f.name}"), F.lit(0)).cast(f.dataType)
        else:
            v = F.col(f"_t_{f.name}").cast(f.dataType)
        return F.when(F.col("reason").isNull(), v).alias(f.name)

    return judged.select(*[F.col(c) for c in log.columns], "reason", *[typed(f) for f in record.fields])


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per log record.

    Rows sharing (topic, partition, offset) are whole-row copies, so they
    agree on every projected column: a distinct over the columns in hand
    (which must include the record id) is exact, hash-based and partially
    aggregated map side.
    """
    return df.distinct()


def ingest_json_log(log: DataFrame, record: T.StructType, time_field: str | None = None) -> DataFrame:
    """Accepted records of any JSON log, typed by `record`, copies removed.

    Columns: partition, offset, arrival, then the fields of `record`.
    """
    v = validate_log(log, record, time_field)
    return distinct_records(
        v.filter(F.col("reason").isNull())
         .select("topic", "partition", "offset", F.col("timestamp").alias("arrival"),
                 *[f.name for f in record.fields])
    ).drop("topic")


def ingest_transactions(log: DataFrame) -> DataFrame:
    """Accepted transaction records with event time, one row per record.

    Redeliveries (same payload at another offset) stay separate rows.
    """
    return ingest_json_log(log, TXN_PAYLOAD, "occurred").withColumn(
        "event_time", event_time(F.col("occurred")))


def rejected_records(log: DataFrame, record: T.StructType = TXN_PAYLOAD,
                     time_field: str | None = "occurred") -> DataFrame:
    """Records that fail validation: position, append time, raw bytes and reason."""
    v = validate_log(log.select("topic", "partition", "offset", "timestamp", "value"), record, time_field)
    return distinct_records(
        v.filter(F.col("reason").isNotNull())
         .select("topic", "partition", "offset", F.col("timestamp").alias("arrival"), "value", "reason")
    ).drop("topic")


def rejected_transactions(log: DataFrame) -> DataFrame:
    return rejected_records(log, TXN_PAYLOAD, "occurred")


def unknown_payload_fields(log: DataFrame, known: Sequence[str] = TXN_FIELDS) -> DataFrame:
    """Unexpected top-level field names across payloads that are one JSON object.

    Counts each record once per name it contains. Names are aggregated map
    side, so the shuffle carries one row per (task, name).
    """
    recs = distinct_records(log.select("topic", "partition", "offset", "value"))
    raw = F.col("value").cast("string")
    parsed = F.from_json(raw, T.StructType([T.StructField("_corrupt", T.StringType())]), _JSON_OPTIONS)
    objects = recs.filter(parsed.isNotNull() & parsed["_corrupt"].isNull() & _one_object(raw))
    names = objects.select(F.explode(F.array_distinct(F.json_object_keys(raw))).alias("field"))
    known_arr = F.array(*[F.lit(k) for k in known])
    return (names.filter(~F.array_contains(known_arr, F.col("field")))
                 .groupBy("field").agg(F.count(F.lit(1)).alias("records")))


def with_event_time(txn: DataFrame, occurred: str = "occurred") -> DataFrame:
    """Typed transactions with `event_time`; rows whose time is not representable are dropped."""
    return (txn.filter(F.col(occurred).between(0, MAX_EVENT_MS))
               .withColumn("event_time", F.timestamp_millis(F.col(occurred))))
