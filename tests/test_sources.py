"""Reading history CSV folders into numbered lines."""

import os

from tickstats import operators as ops
from tickstats.sources import read_history_files


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_history_files_become_numbered_lines(spark, scratch):
    root = f"{scratch}/returns"
    write(f"{root}/JPM/part-00000.csv", "openReturn,closeReturn\n0.01,0.02\n-0.01,\n\n0.5\n")
    write(f"{root}/ABCD B/part-00001.csv", "﻿a,b,index\r\n0.1,0.2,3\r\nabc,0.1,4\r\n")
    lines = read_history_files(spark, root)
    got = sorted((r.file_path, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("returns/ABCD B/part-00001.csv", 1, "﻿a,b,index"),
        ("returns/ABCD B/part-00001.csv", 2, "0.1,0.2,3"),
        ("returns/ABCD B/part-00001.csv", 3, "abc,0.1,4"),
        ("returns/JPM/part-00000.csv", 1, "openReturn,closeReturn"),
        ("returns/JPM/part-00000.csv", 2, "0.01,0.02"),
        ("returns/JPM/part-00000.csv", 3, "-0.01,"),
        ("returns/JPM/part-00000.csv", 4, ""),
        ("returns/JPM/part-00000.csv", 5, "0.5"),
    ]
    clean = {(r.symbol, r.line_no): (r.open_return, r.close_return) for r in ops.clean_history(ops.history_scan(lines)).collect()}
    assert clean == {("JPM", 2): (0.01, 0.02), ("JPM", 3): (-0.01, 0.0), ("ABCD B", 2): (0.1, 0.2)}
    rejects = {(r.symbol, r.line_no): r.reason for r in ops.history_rejects(lines).collect()}
    assert rejects == {("JPM", 5): "field_count", ("ABCD B", 3): "bad_number"}


def test_history_files_round_trip_the_stored_lines(spark, data_dir, scratch):
    """Writing the stored history lines back out as CSV files and reading
    the folder gives the same lines and the same cleaned history."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_dir}/sf0.001/history_lines.parquet").to_pylist()
    files = {}
    for row in table:
        files.setdefault(row["file_path"], {})[row["line_no"]] = row["line"]
    for path, lines in files.items():
        text = "\n".join(lines[i] for i in range(1, max(lines) + 1)) + "\n"
        write(f"{scratch}/{path}", text)
    read = read_history_files(spark, f"{scratch}/returns")
    stored = spark.read.parquet(f"{data_dir}/sf0.001/history_lines.parquet")
    assert sorted(read.collect()) == sorted(stored.select("file_path", "line_no", "line").collect())
    a = sorted(ops.clean_history(ops.history_scan(read)).collect())
    b = sorted(ops.clean_history(ops.history_scan(stored)).collect())
    assert a == b and len(a) > 0
