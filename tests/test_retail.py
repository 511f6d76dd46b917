import pytest
from pyspark.sql import functions as F

from corespan.operators import retail
from corespan.plans import retail as jobs
from corespan.sources.invoice_feed import invoice_rejects, parse_invoice_lines
from tests.conftest import data_dir
from tests.sqlcheck import assert_matches_sql

# Nine made-up order lines: a repeat purchase, a padded quantity, a stray quote,
# a full return, a zero quantity, a lower-case country and a product only returned.
RETAIL9 = [
    "T1,10,MUG,2,2010-12-01 8:45,1.50,1,France",
    "T2,10,MUG,5,2010-12-02 9:00,1.50,1,France",
    "T3,10,MUG, 24,2010-12-02 10:15,1.50,2,Italy",
    'T4,9,"7 INCH PLATE,1,2010-12-03 11:00,2.00,2,Italy',
    "T5,9,PLATE,3,2010-12-03 12:00,2.00,3,France",
    "T6,9,PLATE,-3,2010-12-04 12:00,2.00,3,France",
    "T7,2B,TAPE,0,2010-12-05 8:05,0.65,1,France",
    "T8,2B,TAPE,1,2010-12-05 8:10,0.65,4,france",
    "T9,77,BAG,-1,2010-12-06 9:30,4.00,2,Italy",
]


@pytest.fixture(scope="module")
def retail9(spark):
    rows = [(i, "retail9.csv", i, line) for i, line in enumerate(RETAIL9)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    return parse_invoice_lines(lines).persist()


def pops(df):
    return {r["product_id"]: r["popularity"] for r in df.collect()}


def test_every_fixture_line_is_accepted(retail9):
    assert retail9.count() == 9
    t3 = retail9.filter("transaction_id = 'T3'").first()
    assert t3["quantity"] == 24 and t3["description"] == "MUG"
    assert retail9.filter("transaction_id = 'T4'").first()["description"] == '"7 INCH PLATE'


@pytest.mark.parametrize("country,rows,pairs,pop", [
    ("all", 6, 5, {"10": 2, "2B": 1, "9": 2}),
    ("France", 3, 2, {"10": 1, "9": 1}),
    ("Italy", 2, 2, {"10": 1, "9": 1}),
])
def test_fixture_counts(retail9, country, rows, pairs, pop):
    assert retail.purchases(retail9, country).count() == rows
    assert retail.pair_count(retail9, country).first()["pairs"] == pairs
    for strategy in retail.STRATEGIES:
        assert pops(retail.popularity(retail9, country, strategy, buckets=3)) == pop


def test_ranking_ties_and_listing(retail9):
    pop = retail.popularity(retail9)
    top = retail.rank_products(pop, 1).collect()
    assert [(r["rank"], r["product_id"]) for r in top] == [(1, "10")]
    listing = retail.list_products(pop).orderBy("position").collect()
    assert [r["product_id"] for r in listing] == ["10", "2B", "9"]
    assert [r["position"] for r in listing] == [1, 2, 3]
    with pytest.raises(ValueError):
        retail.rank_products(pop, 0)


def test_rejects_report_first_failing_check(spark):
    # Made-up raw lines, each broken in one way.
    lines = ["a,b,c", "T,P,D,x,2021-01-01 1:00,1.0,5,UK", "T,P,D,3,2021-01-01 1:00,1.0,abc,UK",
             "T,P,D,3,2021-01-01 1:00,1.0,12.0,UK", "T,P,D,+3,bad date,,007,UK\r", ""]
    df = spark.createDataFrame([(i, "f", i, s) for i, s in enumerate(lines)],
                               "line_id long, file_name string, line_no long, line string")
    reasons = {r["line_id"]: r["reason"] for r in invoice_rejects(df).collect()}
    assert reasons == {0: "field_count", 1: "quantity", 2: "customer", 3: "customer", 5: "field_count"}
    ok = parse_invoice_lines(df).first()
    assert (ok["quantity"], ok["customer_id"], ok["invoice_ts"], ok["unit_price"], ok["country"]) == (
        3, 7, None, None, "UK\r")
    with pytest.raises(Exception):
        parse_invoice_lines(df, on_error="fail").collect()


CASES = [
    (jobs.top_products, jobs.TOP_PRODUCTS_SQL),
    (jobs.product_popularity, jobs.PRODUCT_POPULARITY_SQL),
    (jobs.product_popularity_country, jobs.PRODUCT_POPULARITY_FRANCE_SQL),
    (jobs.distinct_product_customer, jobs.DISTINCT_PRODUCT_CUSTOMER_SQL),
    (jobs.product_customer_pair_count, jobs.PAIR_COUNT_GERMANY_SQL),
    (jobs.distinct_product_count, jobs.DISTINCT_PRODUCT_COUNT_SQL),
    (jobs.row_counts, jobs.ROW_COUNTS_SQL),
    (jobs.popularity_all_countries, jobs.POPULARITY_ALL_COUNTRIES_SQL),
    (jobs.top_products_per_country, jobs.TOP_PRODUCTS_PER_COUNTRY_SQL),
    (jobs.country_purchase_summary, jobs.COUNTRY_PURCHASE_SUMMARY_SQL),
    (jobs.load_invoice_feed, jobs.LOAD_INVOICE_FEED_SQL),
    (jobs.invoice_feed_rejects, jobs.INVOICE_FEED_REJECTS_SQL),
    (jobs.retail_popularity_report, jobs.RETAIL_POPULARITY_REPORT_SQL),
    (jobs.retail_popularity_listing, jobs.RETAIL_POPULARITY_LISTING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_strategies_agree_on_tables(spark):
    tx = spark.read.parquet(f"{data_dir('sf0.01')}/invoice_lines.parquet")
    a = retail.popularity(tx, strategy="distinct")
    for s in ("pairs", "salted"):
        b = retail.popularity(tx, strategy=s, buckets=5)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_rejects_negative_h(spark):
    with pytest.raises(ValueError):
        jobs.retail_popularity_report(spark, "/nonexistent", h=-1)


def test_sketched_counts_are_close(spark):
    folder = data_dir("sf0.01")
    exact = jobs.product_popularity(spark, folder).withColumnRenamed("popularity", "e")
    approx = jobs.approx_product_popularity(spark, folder)
    j = approx.join(exact, "product_id", "full_outer")
    assert j.filter(F.col("e").isNull() | F.col("popularity").isNull()).count() == 0
    assert j.select(F.max(F.abs(F.col("popularity") - F.col("e")) / F.col("e"))).first()[0] <= 0.05
