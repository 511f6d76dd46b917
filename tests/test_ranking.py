from pyspark.sql import functions as F

from corespan.operators.ranking import top_k, top_k_per_group, with_position
from corespan.plans import clustering


def test_positions_are_global_across_partitions(spark):
    df = spark.range(20_000).select((F.col("id") * 7919 % 20_000).cast("string").alias("key")).repartition(8)
    got = sorted((r["key"], r["position"]) for r in with_position(df, [F.asc("key")]).collect())
    assert [p for _, p in got] == list(range(1, 20_001))
    assert [k for k, _ in got] == sorted(k for k, _ in got)


def test_top_k_orders_ties(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "k string, v long")
    got = [(r["rank"], r["k"]) for r in top_k(df, 3, [F.desc("v"), F.asc("k")]).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]
    per = top_k_per_group(df.withColumn("g", F.lit(1)), 1, ["g"], [F.asc("v")]).collect()
    assert [(r["k"], r["rank"]) for r in per] == [("d", 1)]


def test_positions_of_many_wide_rows(spark):
    n = 600_000
    df = spark.range(n).select(F.format_string("%07d", F.col("id") * 7919 % n).alias("key"), F.uuid().alias("other"))
    wrong = with_position(df, [F.asc("key")]).where("position <> cast(key as long) + 1")
    assert wrong.count() == 0
    assert with_position(df, [F.asc("key")]).select("position").distinct().count() == n


def test_every_depot_is_its_own_nearest(spark, tmp_path):
    n = 30_000
    points = spark.range(n).selectExpr("id * 3 as point_id", "array(cast(id % 300 as double), cast(id div 300 as double)) as vec",
                                       "cast(60 as bigint) as weight")
    points.write.parquet(str(tmp_path / "pickup_points.parquet"))
    near = clustering.nearest_center(spark, str(tmp_path))
    assert near.where("dist = 0 and point_id = center_id").count() == near.count() == n
    weights = clustering.center_weights(spark, str(tmp_path))
    assert weights.where("points = 1").count() == weights.count() == n
