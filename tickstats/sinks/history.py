"""Past returns as CSV files that grow by a day at a time.

A history folder holds `day=<label>/name=<symbol>/part-*.csv`, the open return in the first field and the close return in
the second.  A day is one folder, written as a whole: running its job again replaces it and
adds nothing twice.  Symbols may hold any character, so folder names carry them URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_history_day(returns: DataFrame, folder: str, day: str) -> None:
    """Write the returns (symbol, open_return, close_return) of one day, in place of what an earlier run wrote for it.

    Rows are dealt by symbol, so that each has few files, and a heavy symbol is split over
    several.  Numbers are written with all digits and read back as the same doubles."""
    # Underscores too, as a name of underscores and words stands for NULL.
    name = F.replace(F.url_encode("symbol"), F.lit("_"), F.lit("%5F"))
    rows = returns.select(name.alias("name"), "open_return", "close_return")
    writer = rows.hint("rebalance", "name").write.mode("overwrite").partitionBy("name").option("header", True)
    writer.csv(f"{folder}/day={day}")
