"""Streaming jobs, keyed merges and numbered text files on small made-up inputs."""

import os
import re

from pyspark.sql import functions as F

from corespan.operators import upsert
from corespan.operators.upsert import merge_latest, read_table
from corespan.session import new_folder
from corespan.sources.text_files import read_lines
from corespan.streaming import sink
from corespan.streaming.sink import read_latest

LINE_SCHEMA = ("line_id long, transaction_id string, product_id string, description string, quantity long, "
               "invoice_ts timestamp_ntz, unit_price double, customer_id long, country string, "
               "ingest_ts timestamp_ntz")


def order_lines(spark):
    import datetime as dt

    t = dt.datetime(2021, 3, 1, 10, 0)
    day = dt.timedelta(days=1)
    # Made-up order lines: a repeated delivery, a return, an unknown buyer and a line 50 days late.
    rows = [
        (1, "1", "A", "x", 2, t, 1.0, 7, "UK", t),
        (1, "1", "A", "x", 2, t, 1.0, 7, "UK", t),
        (2, "1", "B", "x", 1, t, 1.0, 7, "UK", t),
        (3, "2", "A", "x", 5, t + day, 1.0, 8, "UK", t + day),
        (4, "3", "A", "x", -5, t + day, 1.0, 9, "UK", t + day),
        (5, "4", "B", "x", 1, t + 2 * day, 1.0, None, "UK", t + 2 * day),
        (6, "5", "B", "x", 3, t, 1.0, 9, "UK", t + 50 * day),
        (7, "6", "C", "x", 1, t + 60 * day, 1.0, 8, "UK", t + 60 * day),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def run_in_two_parts(spark, table, order, start):
    src, ck = new_folder(spark, "test-src"), new_folder(spark, "test-ck")
    ordered = sorted(table.collect(), key=lambda r: r[order])
    half = len(ordered) // 2
    for part, rows in enumerate([ordered[:half], ordered[half:]]):
        for i, r in enumerate(rows):
            spark.createDataFrame([r], table.schema).write.parquet(f"{src}/p{part}-{i:03d}")
        stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        start(stream, ck).awaitTermination()


def test_latest_rows_are_found_without_a_sort(spark):
    out, schema = new_folder(spark, "test-latest"), "word string, occurrences long"
    for batch, rows in enumerate([[("a", 1), (None, 1), ("b", 5)], [("a", None), (None, 2)]]):
        sink.write_batch(spark.createDataFrame(rows, schema), out, batch)
    latest = read_latest(spark, out, schema, ["word"])
    assert {tuple(r) for r in latest.collect()} == {("a", None), (None, 2), ("b", 5)}
    assert "Sort" not in latest._jdf.queryExecution().executedPlan().toString()


def test_merge_keeps_latest_and_repeats_are_no_ops(spark):
    lines = order_lines(spark)
    target = new_folder(spark, "test-target")
    assert merge_latest(spark, target, lines.filter("line_id >= 4"), "line_id", "ingest_ts", buckets=4) == 4
    assert merge_latest(spark, target, lines.filter("line_id < 4"), "line_id", "ingest_ts", buckets=4) == 3
    assert merge_latest(spark, target, lines, "line_id", "ingest_ts", buckets=4) == 0
    later = lines.filter("line_id = 2").withColumn("ingest_ts", F.col("ingest_ts") + F.expr("INTERVAL 1 DAY"))
    assert merge_latest(spark, target, later.withColumn("quantity", F.lit(9).cast("long")), "line_id", "ingest_ts", buckets=4) == 1
    got = {r["line_id"]: r["quantity"] for r in read_table(spark, target, lines.schema).collect()}
    assert got == {1: 2, 2: 9, 3: 5, 4: -5, 5: 1, 6: 3, 7: 1}


def test_merge_of_new_keys_leaves_stored_rows_in_place(spark):
    lines = order_lines(spark).dropDuplicates(["line_id"])
    target = new_folder(spark, "test-added")
    for part in ("line_id < 4", "line_id >= 4"):
        merge_latest(spark, target, lines.filter(part), "line_id", "ingest_ts", buckets=1)
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{target}/data").count() == read_table(spark, target, lines.schema).count() == 7


def test_merge_keeps_no_rows_in_memory(spark, monkeypatch):
    lines = order_lines(spark)
    monkeypatch.setattr(type(lines), "persist", None)
    target = new_folder(spark, "test-direct")
    assert merge_latest(spark, target, lines, "line_id", "ingest_ts") == 7


def test_merge_rewrites_buckets_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(upsert, "MOST_FOLDERS", 2)
    target, schema = new_folder(spark, "test-odd"), "id long, text string, at long"

    def merged(*rows):
        return merge_latest(spark, target, spark.createDataFrame(rows, schema), "id", "at", buckets=2)

    def stored():
        return sorted(map(tuple, read_table(spark, target, schema).collect()), key=str)

    first = [(None, "a", 1), (1, None, 1), (2, "c", None), (3, "d", 3)]
    assert merged(*first, *first) == 4
    files = spark.read.option("recursiveFileLookup", True).parquet(target).inputFiles()
    assert merged() == merged(*first) == 0
    assert spark.read.option("recursiveFileLookup", True).parquet(target).inputFiles() == files
    assert merged((1, "new", 2), (2, "late", 5), (3, "old", 2)) == 1
    assert stored() == [(1, "new", 2), (2, "c", None), (3, "d", 3), (None, "a", 1)]
    for i in range(4, 12):
        assert merged((i, "more", i)) == 1
    assert stored() == sorted([(1, "new", 2), (2, "c", None), (3, "d", 3), (None, "a", 1)]
                              + [(i, "more", i) for i in range(4, 12)], key=str)


def test_line_numbers_across_splits(spark, tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    lines_a = [f"line {i}" + ("\r" if i % 7 == 0 else "") for i in range(3000)] + ["", "last"]
    (folder / "a.txt").write_bytes(("\n".join(lines_a) + "\n").encode())
    (folder / "b.txt").write_bytes("x\r\ny\n\nz\rmid\n".encode())
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        got = {(os.path.basename(r["file_path"]), r["line_no"]): r["line"]
               for r in read_lines(spark, str(folder)).collect()}
    finally:
        spark.conf.set(key, before)
    want = {("a.txt", i): s.removesuffix("\r") for i, s in enumerate(lines_a)}
    want.update({("b.txt", 0): "x", ("b.txt", 1): "y", ("b.txt", 2): "", ("b.txt", 3): "z\rmid"})
    assert got == want
