"""Parse feed messages into typed ticks, and quarantine the rest with a reason.

A message is a JSON object such as

    {"symbol": "WXYZ", "timestamp": "2026-03-06 15:00:00", "volume": 12,
     "open": "10.5", "high": "11", "low": "10.25", "close": "10.75"}

Numbers may be quoted or bare; unknown keys are ignored.  Payloads are parsed
once with `from_json`, so the rules below are plain column expressions in the
JVM:

* not a JSON object (truncated, empty, an array, null, a bare value)
  -> `malformed_json`
* `symbol` absent, null, empty or not a string -> `missing_symbol`
* `timestamp` not text `yyyy-MM-dd HH:mm:ss[.f{1,6}]` (read as UTC)
  -> `bad_timestamp`
* any of open/high/low/close/volume present but neither null, empty, a JSON
  number nor a string holding a decimal number, or not finite -> `bad_number`

The first reason that applies wins.  Absent, null or empty numbers become
`missing` (0.0 by default, or NULL).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import decimal_text, finite_or_null
from tickstats.schemas import NUMBER_FIELDS, TICK_COLUMNS

REASONS = ("malformed_json", "missing_symbol", "bad_timestamp", "bad_number")

TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

def _utc_timestamp(text: Column) -> Column:
    """Strict `yyyy-MM-dd HH:mm:ss[.ffffff]` text read as UTC; NULL otherwise.

    The explicit `Z` makes the reading independent of the session time zone,
    and try_cast rejects impossible dates and times.
    """
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


# Nobody who writes a payload can know the name of this run's end mark.
_END = f"_end_{uuid.uuid4().hex}"


def _payload_schema(keys: list[str]) -> str:
    """The keys read from a payload, and the end mark of `_wrapped`.  `symbol` is read as VARIANT because its JSON type
    matters (it must be a string); every other key is read as text: a JSON
    string gives its content, a number its literal, null gives NULL, and
    true/false, arrays or objects give text that no number pattern accepts."""
    fields = [f"`{k}`: {'variant' if k == 'symbol' else 'string'}" for k in keys]
    return "array<struct<" + ", ".join(fields) + f", `{_END}`: string>>"


def _wrapped(value: Column) -> Column:
    """The payload as the first of two array elements, the second an end mark.
    Only a payload that is one whole JSON value leaves exactly these two: text
    after it either breaks the array, ends it early or adds elements."""
    return F.concat(F.lit("["), value, F.lit(f',{{"{_END}":"1"}}]'))


def classify_messages(
    messages: DataFrame,
    missing: float | None = 0.0,
    event_time: Column | None = None,
) -> DataFrame:
    """Every input row with its parsed tick columns and `reason`.

    `reason` is NULL for a valid message.  `messages` needs `message_id` and
    the decoded text in `value`; other columns pass through.  With
    `event_time` given (for example the publish time), the payload
    timestamp is neither required nor used.

    Each payload is parsed once by `from_json` (a streaming parser that skips
    keys of no interest, however long).  The work is staged in projections so
    each extracted value is computed once per row.
    """
    passthrough = [F.col(c) for c in messages.columns]
    keys = ["symbol", *NUMBER_FIELDS, "id"] + ([] if event_time is not None else ["timestamp"])

    payload = F.from_json(_wrapped(F.col("value")), _payload_schema(keys), {"allowSingleQuotes": "false"})
    # Filters stay above a generator, so none of them repeats the parser.
    parsed = messages.select(*passthrough, F.explode(F.array(payload)).alias("_all"))
    parsed = parsed.select(*passthrough, "_all", F.get("_all", F.lit(0)).alias("_p"))
    is_object = (
        (F.size("_all") == 2)
        & F.col("_p").isNotNull()
        & (F.get("_all", F.lit(1))[_END] == "1")
        & F.col("value").rlike(r"^\s*\{")
    )
    looked_up = parsed.select(
        *passthrough,
        F.coalesce(is_object, F.lit(False)).alias("_is_object"),
        F.schema_of_variant(F.col("_p.symbol")).alias("_symbol_kind"),
        F.try_variant_get(F.col("_p.symbol"), "$", "string").alias("_symbol"),
        *[F.col(f"_p.{k}").alias(f"_t_{k}") for k in keys if k != "symbol"],
    )

    # A projection of its own, so that each text is matched once, however often its number is used.
    texts = [c for c in looked_up.columns if c not in {f"_t_{k}" for k in NUMBER_FIELDS}]
    empty = lambda text: text.isNull() | (text == "")
    looked_up = looked_up.select(
        *texts,
        *[empty(F.col(f"_t_{k}")).alias(f"_missing_{k}") for k in NUMBER_FIELDS],
        *[decimal_text(F.col(f"_t_{k}")).alias(f"_n_{k}") for k in NUMBER_FIELDS],
    )

    def number(k: str) -> tuple[Column, Column]:
        is_missing = F.col(f"_missing_{k}")
        parsed_value = finite_or_null(f"_n_{k}")
        value = F.when(is_missing, F.lit(missing).cast("double")).otherwise(parsed_value)
        return value, is_missing | parsed_value.isNotNull()

    ts = _utc_timestamp(F.col("_t_timestamp")) if event_time is None else event_time
    valued = looked_up.select(
        *passthrough,
        "_is_object",
        ((F.col("_symbol_kind") == "STRING") & (F.length("_symbol") > 0)).alias("_has_symbol"),
        "_symbol",
        ts.alias("_ts"),
        F.col("_t_id").alias("_id"),
        *[c for k in NUMBER_FIELDS for c in (number(k)[0].alias(f"_val_{k}"), number(k)[1].alias(f"_ok_{k}"))],
    )

    numbers_ok = F.lit(True)
    for k in NUMBER_FIELDS:
        numbers_ok = numbers_ok & F.coalesce(F.col(f"_ok_{k}"), F.lit(False))
    reason = (
        F.when(~F.col("_is_object"), F.lit("malformed_json"))
        .when(~F.coalesce(F.col("_has_symbol"), F.lit(False)), F.lit("missing_symbol"))
        .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    # A generator again, so that a filter on the reason doesn't repeat the rules below it.
    reasoned = valued.withColumn("reason", F.explode(F.array(reason)))
    valid = F.col("reason").isNull()
    return reasoned.select(
        *passthrough,
        "reason",
        F.when(valid, F.col("_symbol")).alias("symbol"),
        F.when(valid, F.col("_ts")).alias("ts"),
        *[F.when(valid, F.col(f"_val_{k}")).alias(k) for k in NUMBER_FIELDS],
        F.when(valid, F.col("_id")).alias("id"),
    )


def parse_ticks(messages: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """One tick per valid message_id: message_id, symbol, ts, open, high,
    low, close, volume, id.

    Parsing runs map-side; deduplication happens afterwards on the narrow
    tick rows, so the shuffle moves ticks, not payloads.  Redelivered copies
    of a message are identical and parse to identical rows, so DISTINCT keeps
    one per message_id as a hash aggregate.
    """
    parsed = classify_messages(messages, missing=missing)
    return parsed.filter(F.col("reason").isNull()).select(*TICK_COLUMNS).distinct()


def rejected_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct rejected message: message_id, value, reason."""
    parsed = classify_messages(messages)
    return (
        parsed.filter(F.col("reason").isNotNull())
        .select("message_id", "value", "reason")
        .distinct()
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Distinct rejected messages per reason, for feed monitoring."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def arrival_ticks(messages: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Ticks timed by message arrival (publish_time) instead of the payload
    timestamp, which is then not required.  One per message_id.  Arrival
    order is publish time then message id, so the payload's vendor tag is
    left out (NULL) rather than taking part in the order."""
    parsed = classify_messages(messages, missing=missing, event_time=F.col("publish_time"))
    ticks = parsed.filter(F.col("reason").isNull()).withColumn("id", F.lit(None).cast("string"))
    return ticks.select(*TICK_COLUMNS).distinct()
