"""Time-series points and their export as line protocol.

A point is (time, measurement, tags, fields): a timestamp, a measurement
name, a string-to-string tag map and a string-to-double field map.  Return
points are measured as `time_series<SYMBOL>`, statistics points as
`<SYMBOL>_HISTORICAL`, both with the single tag `tag=return`; raw tick points
carry `tag=tick`.  A field whose value is NULL, NaN or infinite is left out,
and a point left with no fields is dropped.

Line protocol renders a point as one text line:

    time_seriesABCD\\ B,tag=return close=0.2,high=0.2,low=-0.1,open=0.1,volume=3000 1583746275000000000

with commas and spaces in the measurement escaped by a backslash, tags and
fields sorted by key, each value written as a plain decimal that reads back
as the same double, and the time in nanoseconds since the epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import is_finite

RETURN_FIELDS = (
    ("open", "open_return"),
    ("close", "close_return"),
    ("high", "high_return"),
    ("low", "low_return"),
    ("volume", "volume"),
)

STATS_FIELDS = (
    ("avgOpenReturn", "avg_open_return"),
    ("avgCloseReturn", "avg_close_return"),
    ("stdOpenReturn", "std_open_return"),
    ("stdCloseReturn", "std_close_return"),
    ("volatilityOpen", "volatility_open"),
    ("volatilityClose", "volatility_close"),
)

TICK_FIELDS = (("open", "open"), ("close", "close"), ("high", "high"), ("low", "low"), ("volume", "volume"))

SEND_BATCH_SIZE = 1000


def to_points(
    df: DataFrame,
    time: Column,
    measurement: Column,
    tags: dict[str, str],
    fields: Sequence[tuple[str, str]],
    drop_empty: bool = True,
) -> DataFrame:
    """Shape rows as points; `fields` maps field keys to source columns."""
    tag_map = F.create_map(*[x for k, v in tags.items() for x in (F.lit(k), F.lit(v))])
    field_map = F.create_map(*[x for key, c in fields for x in (F.lit(key), F.col(c).cast("double"))])
    kept = F.map_filter(field_map, lambda k, v: v.isNotNull() & is_finite(v))
    points = df.select(
        time.alias("time"),
        measurement.alias("measurement"),
        tag_map.alias("tags"),
        kept.alias("fields"),
    )
    if drop_empty:
        points = points.filter(F.size("fields") > 0)
    return points


def return_points(returns: DataFrame, tag: str = "return") -> DataFrame:
    """One point per window return, timed at the window end."""
    return to_points(
        returns,
        time=F.col("window_end"),
        measurement=F.concat(F.lit("time_series"), F.col("symbol")),
        tags={"tag": tag},
        fields=RETURN_FIELDS,
    )


def stats_points(stats: DataFrame, tag: str = "return") -> DataFrame:
    """One point per running-statistics row; n is not exported."""
    return to_points(
        stats,
        time=F.col("window_end"),
        measurement=F.concat(F.col("symbol"), F.lit("_HISTORICAL")),
        tags={"tag": tag},
        fields=STATS_FIELDS,
    )


def tick_points(ticks: DataFrame, tag: str = "tick") -> DataFrame:
    """One point per parsed tick with its raw prices, timed at the tick."""
    return to_points(
        ticks,
        time=F.col("ts"),
        measurement=F.concat(F.lit("time_series"), F.col("symbol")),
        tags={"tag": tag},
        fields=TICK_FIELDS,
        drop_empty=False,
    )


def _escape(text: Column, chars: str) -> Column:
    for ch in chars:
        text = F.replace(text, F.lit(ch), F.lit("\\" + ch))
    return text


def _decimal_parts(text: Column) -> dict[str, Column]:
    """Pieces of a double's string form needed to write it without exponent.

    Spark prints a double like Java: plain ("123.456", "3000.0") or, below
    1e-3 and from 1e7 up, in scientific form with one digit before the point
    ("1.2E-4", "1.5E20").  Returns the sign and the unsigned text."""
    negative = text.startswith("-")
    unsigned = F.when(negative, F.substr(text, F.lit(2))).otherwise(text)
    return {"negative": negative, "unsigned": unsigned}


def _plain_from(negative: Column, unsigned: Column, e_at: Column) -> Column:
    """The plain decimal text from the parts; no regular expressions."""
    plain = F.when(unsigned.endswith(".0"), F.substr(unsigned, F.lit(1), F.length(unsigned) - 2)).otherwise(unsigned)
    mantissa = F.substr(unsigned, F.lit(1), e_at - 1)
    exponent = F.substr(unsigned, e_at + 1).cast("int")
    fraction = F.substr(mantissa, F.lit(3))
    digits = F.concat(F.substr(mantissa, F.lit(1), F.lit(1)), F.when(fraction == "0", F.lit("")).otherwise(fraction))
    point = exponent + 1
    shifted = (
        F.when(exponent < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits))
        .when(point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits))))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    body = F.when(e_at > 0, shifted).otherwise(plain)
    return F.concat(F.when(negative & (body != "0"), F.lit("-")).otherwise(F.lit("")), body)


def plain_decimal(value: Column) -> Column:
    """A finite double as plain decimal text with no exponent, e.g. 0.0001,
    3000 or -1.25, that parses back to the same double.

    Spark's double-to-string cast gives the shortest digits that identify
    the double, sometimes in scientific form ("1.0E-4"); the decimal point is
    moved by the exponent and a trailing ".0" is dropped.
    """
    parts = _decimal_parts(value.cast("string"))
    return _plain_from(parts["negative"], parts["unsigned"], F.instr(parts["unsigned"], "E"))


def _pairs_generic(column: str, sep: str, lead: str, value) -> Column:
    return F.array_join(
        F.transform(
            F.array_sort(F.map_entries(column)),
            lambda e: F.concat(F.lit(lead), _escape(e["key"], ", ="), F.lit("="), value(e["value"])),
        ),
        sep,
    )


def _escape_text(text: str, chars: str) -> str:
    for ch in chars:
        text = text.replace(ch, "\\" + ch)
    return text


def _with_plain_decimals(df: DataFrame, sources: dict[str, Column]) -> DataFrame:
    """Add one plain-decimal text column per source double (NULL for NULL),
    computed in stages so that each intermediate value is named once and the
    whole chain stays in generated code.  Same text as `plain_decimal`."""
    names = list(sources)
    keep = [F.col(c) for c in df.columns]
    texts = df.select(*keep, *[sources[o].cast("string").alias(f"{o}_t") for o in names])
    split = []
    for o in names:
        pieces = _decimal_parts(F.col(f"{o}_t"))
        split += [pieces["negative"].alias(f"{o}_n"), pieces["unsigned"].alias(f"{o}_u")]
    parts = texts.select(*keep, *split)
    located = parts.select(
        *keep,
        *[F.col(f"{o}_n") for o in names],
        *[F.col(f"{o}_u") for o in names],
        *[F.instr(F.col(f"{o}_u"), "E").alias(f"{o}_e") for o in names],
    )
    return located.select(
        *keep,
        *[_plain_from(F.col(f"{o}_n"), F.col(f"{o}_u"), F.col(f"{o}_e")).alias(o) for o in names],
    )


def line_protocol(
    points: DataFrame,
    field_keys: Sequence[str] | None = None,
    tag_keys: Sequence[str] | None = None,
) -> DataFrame:
    """One `line` per point.

    With the possible field and tag keys given, lines are built from plain
    column expressions in staged projections (all in generated code);
    otherwise from the map entries with a lambda, whatever the keys.
    """
    if tag_keys is None:
        tags = _pairs_generic("tags", "", ",", lambda v: _escape(v, ", ="))
    else:
        tag_parts = []
        for key in sorted(tag_keys):
            v = F.try_element_at(F.col("tags"), F.lit(key))
            tag_parts.append(F.when(v.isNotNull(), F.concat(F.lit("," + _escape_text(key, ", =") + "="), _escape(v, ", ="))))
        tags = F.concat_ws("", *tag_parts)
    nanos = (F.unix_micros("time") * F.lit(1000)).cast("string")
    head = F.concat(_escape(F.col("measurement"), ", "), tags)
    if field_keys is None:
        fields = _pairs_generic("fields", ",", "", plain_decimal)
        return points.select(F.concat(head, F.lit(" "), fields, F.lit(" "), nanos).alias("line"))

    keys = sorted(field_keys)
    staged = _with_plain_decimals(
        points.select(head.alias("_head"), nanos.alias("_nanos"), "fields"),
        {f"_f{i}": F.try_element_at(F.col("fields"), F.lit(k)) for i, k in enumerate(keys)},
    )
    pairs = [
        F.when(F.col(f"_f{i}").isNotNull(), F.concat(F.lit(_escape_text(k, ", =") + "="), F.col(f"_f{i}")))
        for i, k in enumerate(keys)
    ]
    line = F.concat(F.col("_head"), F.lit(" "), F.concat_ws(",", *pairs), F.lit(" "), F.col("_nanos"))
    return staged.select(line.alias("line"))


POINT_FIELD_KEYS = tuple(sorted({k for k, _ in RETURN_FIELDS + STATS_FIELDS + TICK_FIELDS}))
POINT_TAG_KEYS = ("tag",)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write lines as text files to a folder, replacing what a previous run
    wrote there, so a rerun overwrites rather than appends."""
    lines.write.mode("overwrite").text(path)


def send_lines(lines: DataFrame, send: Callable[[list[str]], None], batch_size: int = SEND_BATCH_SIZE) -> None:
    """Hand the lines of each partition to `send` in batches of at most
    `batch_size`, from the executors.  Delivery is at least once when tasks
    retry; points keyed by measurement, tags and time overwrite themselves in
    a time-series store, so a resend is harmless."""

    # Self-contained, so executors need only `send`, not this package.
    def each_partition(rows):
        batch = []
        for row in rows:
            batch.append(row.line)
            if len(batch) == batch_size:
                send(batch)
                batch = []
        if batch:
            send(batch)

    lines.foreachPartition(each_partition)


def spool_sender(folder: str) -> Callable[[list[str]], None]:
    """A sender that leaves each batch of lines as a file of its own in `folder` (a path or URI that all executors reach),
    for a collector that loads such files into a time-series store."""

    def send(lines: list[str]) -> None:
        import uuid

        from pyarrow import fs

        place, path = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder.removeprefix("file:"))
        place.create_dir(path)
        with place.open_output_stream(f"{path}/{uuid.uuid4().hex}.lines") as file:
            file.write("".join(line + "\n" for line in lines).encode())

    return send
