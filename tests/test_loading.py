"""Loaders that write their tables, field ends, and sketches beyond their exact range."""

from pyspark.sql import functions as F

from corespan.functions.parsing import is_integer_field
from corespan.operators import retail, sketches
from corespan.plans import clustering
from corespan.plans import retail as jobs
from corespan.plans import text as text_jobs
from corespan.sources.text_files import read_lines
from tests.conftest import data_dir


def test_feed_lines_are_typed_or_quarantined(spark):
    folder = data_dir("sf0.01")
    typed, rejects = jobs.load_invoice_feed_tables(spark, folder)
    ids = spark.read.parquet(f"{folder}/invoice_feed.parquet").select("line_id")
    assert typed.select("line_id").union(rejects.select("line_id")).exceptAll(ids).count() == 0
    assert typed.count() + rejects.count() == ids.count()
    assert rejects.count() > 0


def test_points_are_stored_by_file(spark):
    folder = data_dir("sf0.1")
    points, invalid = clustering.load_point_feed_tables(spark, folder)
    files = {f.split("/file=")[1].split("/")[0] for f in points.inputFiles()}
    assert len(files) == points.select("file_name").distinct().count() == 10
    assert points.count() + invalid.count() == spark.read.parquet(f"{folder}/point_feed.parquet").count()


def test_only_one_carriage_return_ends_a_line(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"a\r\r\nb b\r\n\n")
    assert [r.line for r in read_lines(spark, str(tmp_path)).orderBy("line_no").collect()] == ["a\r", "b b", ""]
    counts = {r.word: r.occurrences for r in text_jobs.word_count_from_files(spark, str(tmp_path)).collect()}
    assert counts == {"a\r": 1, "b": 2, "": 1}


def test_a_line_break_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), (" +3 ",)], "v string")
    assert [r[0] for r in rows.select(is_integer_field(F.col("v"))).collect()] == [True, False, True]


def test_summary_without_purchases_has_a_total_row(spark):
    empty = spark.read.parquet(data_dir("sf0.001") + "/invoice_lines.parquet").limit(0)
    assert [tuple(r) for r in retail.country_summary(empty).collect()] == [(None, 0, 0, 0)]


def test_sketches_of_large_groups(spark):
    rows = spark.range(400_000).selectExpr("if(id < 900, 'small', 'large') as k", "id as v")
    for parts in (1, 7, 40):
        found = {r.k: r.n for r in rows.repartition(parts).groupBy("k")
                 .agg(sketches.distinct_estimate(F.col("v")).alias("n")).collect()}
        assert found["small"] == 900
        assert abs(found["large"] - 399_100) <= 0.03 * 399_100


def test_popularity_from_text_files(spark, tmp_path):
    # Order lines made up for the test.
    (tmp_path / "a.txt").write_bytes(b"1,P,x,2,2011-01-01 8:00,1.0,7,France\r\n1,P,x,2,2011-01-01 8:00,1.0,7,France\n")
    (tmp_path / "b.txt").write_bytes(b"2,P,x,1,,1.0,8,France\n3,P,x,1,,1.0,9,france\n4,Q,x,-1,,1.0,7,France\nbad\n")
    found = jobs.popularity_from_files(spark, str(tmp_path), "France").collect()
    assert [tuple(r) for r in found] == [("P", 2)]
