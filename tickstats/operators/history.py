"""History CSV lines to numeric open and close returns, and their rejects.

Rules of a history file:

* line 1 is the header; its field count F sets the file's width and its
  names mean nothing (position decides: field 1 is the open return, field 2
  the close return, an optional field 3 is an increasing `index`);
* fields are separated by commas, and a field wrapped in double quotes loses
  the quotes;
* blank lines are skipped; a later line with other than F fields is dropped;
* an empty cell counts as 0.0; any other cell, trimmed, must be a finite
  decimal number (plain or scientific), else the row is dropped.

The symbol is the directory name between `returns/` and the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import INTEGER_PATTERN, decimal_text_to_double

_BLANK = r"^\s*$"


def _fields(line: Column) -> Column:
    """Comma-separated fields, each unwrapped from surrounding double quotes."""
    return F.transform(F.split(line, ",", -1), lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def history_symbol(file_path: Column) -> Column:
    """The symbol of a history file: the directory between `returns/` and
    the file name."""
    return F.regexp_extract(file_path, r"returns/(.+)/[^/]*$", 1)


def split_history(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its symbol, fields and file width.

    Columns: symbol, file_path, line_no, line, fields, width.  The header
    widths form one row per file; the join on file_path lets Spark broadcast
    them when small (adaptive execution measures them) and shuffle otherwise.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_path",
        F.size(F.split("line", ",", -1)).alias("width"),
    )
    body = lines.filter((F.col("line_no") > 1) & ~F.col("line").rlike(_BLANK))
    return body.join(headers, "file_path", "inner").select(
        history_symbol(F.col("file_path")).alias("symbol"),
        "file_path",
        "line_no",
        "line",
        _fields(F.col("line")).alias("fields"),
        "width",
    )


def _cell(fields: Column, position: int) -> Column:
    """Field `position` (0-based) as text, NULL when empty or missing."""
    return F.nullif(F.get(fields, position), F.lit(""))


def history_scan(lines: DataFrame) -> DataFrame:
    """Kept rows (field count equal to the header's): symbol, file_path,
    line_no, open_text, close_text, with spaces kept and NULL for empty."""
    split = split_history(lines)
    return split.filter(F.size("fields") == F.col("width")).select(
        "symbol",
        "file_path",
        "line_no",
        _cell(F.col("fields"), 0).alias("open_text"),
        _cell(F.col("fields"), 1).alias("close_text"),
    )


def _cell_value(text: Column) -> Column:
    """0.0 for an empty cell, the number for a finite decimal, else NULL."""
    return F.when(text.isNull(), F.lit(0.0)).otherwise(decimal_text_to_double(text))


def clean_history(scanned: DataFrame) -> DataFrame:
    """Numeric returns: symbol, file_path, line_no, open_return, close_return.

    Empty cells count as 0.0; a row with a cell that is not a finite decimal
    number (junk such as `abc`, `n/a`, `#DIV/0!`, `NaN`) is dropped.
    """
    valued = scanned.select(
        "symbol",
        "file_path",
        "line_no",
        _cell_value(F.col("open_text")).alias("open_return"),
        _cell_value(F.col("close_text")).alias("close_return"),
    )
    return valued.filter(F.col("open_return").isNotNull() & F.col("close_return").isNotNull())


def classify_history_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with `reason`: NULL when cleaning keeps it,
    `field_count` when its width differs from the header's, else
    `bad_number` when a cell is neither empty nor a finite decimal number."""
    split = split_history(lines)
    open_v = _cell_value(_cell(F.col("fields"), 0))
    close_v = _cell_value(_cell(F.col("fields"), 1))
    reason = F.when(F.size("fields") != F.col("width"), F.lit("field_count")).when(
        open_v.isNull() | close_v.isNull(), F.lit("bad_number")
    )
    return split.select("symbol", "file_path", "line_no", "line", reason.alias("reason"))


def history_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine report: every non-blank data line that cleaning drops, with
    the reason `field_count` (width differs from the header's) or
    `bad_number` (a cell neither empty nor a finite decimal number)."""
    return classify_history_lines(lines).filter(F.col("reason").isNotNull())


def newest_first(lines: DataFrame, k: int = 100) -> DataFrame:
    """Per symbol, the k cleaned rows with the largest `index` (field 3 of
    three-field files, an integer), newest first: symbol, rank, index,
    open_return, close_return, file_path, line_no.

    `row_number() <= k` over a per-symbol window is planned by Spark as a
    window group limit: each task keeps only its own top k per symbol before
    the shuffle, so a heavy symbol sends k rows per task, not all its rows.
    """
    split = split_history(lines).filter((F.col("width") == 3) & (F.size("fields") == 3))
    index_text = F.get(F.col("fields"), 2)
    rows = split.select(
        "symbol",
        "file_path",
        "line_no",
        _cell_value(_cell(F.col("fields"), 0)).alias("open_return"),
        _cell_value(_cell(F.col("fields"), 1)).alias("close_return"),
        F.when(index_text.rlike(INTEGER_PATTERN), F.trim(index_text).try_cast("long")).alias("index"),
    ).filter(F.col("open_return").isNotNull() & F.col("close_return").isNotNull() & F.col("index").isNotNull())
    w = Window.partitionBy("symbol").orderBy(F.col("index").desc(), F.col("file_path"), F.col("line_no"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "symbol",
        F.col("rank").cast("int").alias("rank"),
        "index",
        "open_return",
        "close_return",
        "file_path",
        "line_no",
    )


def union_history(history: DataFrame, live: DataFrame) -> DataFrame:
    """Cleaned history rows (source 'history') followed by live window
    returns (source 'live'), duplicates kept: symbol, source, open_return,
    close_return.  A plain UNION ALL; nothing is shuffled."""
    hist = history.select("symbol", F.lit("history").alias("source"), "open_return", "close_return")
    new = live.select("symbol", F.lit("live").alias("source"), "open_return", "close_return")
    return hist.unionByName(new)
