import zlib

from pyspark.sql import functions as F

from corespan.llm import language, queries


def test_held_out_accuracy(spark, small):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = queries.document_languages(spark, small).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in unseen) >= 0.97 * len(unseen)


def test_odd_texts_and_nothing_to_learn_from(spark):
    texts = [None, "", "123 !?", "the cat", "der Hund " * 20000, "é"]
    docs = spark.createDataFrame([(i % 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None), ("", "fr")],
                                     "text string, lang string")
    found = {r.text: (r.lang_pred, r.score) for r in language.predict(docs, language.train(labelled)).collect()}
    assert [found[t] for t in texts[:3]] == [("und", 0.0)] * 3
    assert all(found[t][0] in ("en", "de", "fr") and 0 < found[t][1] <= 1 for t in texts[3:])
    untaught = language.predict(docs, language.train(labelled.limit(0)))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_every_held_out_text_counts_for_the_least_scores(spark, monkeypatch):
    # Made-up texts of one language; the last 30 of 2,000 read badly.
    docs = spark.range(2_000).select(F.format_string("text %04d", "id").alias("text"), F.lit("en").alias("lang"))
    seen = []

    def scored(rows, network):
        seen.append(rows.where("length(text) = 9").distinct().count())
        return rows.withColumn("lang_pred", F.lit("en")).withColumn("score", F.when(F.col("text") >= "text 1970", 0.2).otherwise(0.8))

    monkeypatch.setattr(language, "predict", scored)
    assert abs(language.least_scores(docs, None)[3] - language.MARGIN * 0.2) < 1e-9
    assert seen == [2_000]


def test_the_network_reads_each_text_once_for_the_least_scores(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    cut = docs.select("lang", F.md5("text").alias("whole"), F.lit(1).alias("cut"), "text")
    scored = language._scored_once(cut, language.train(docs, docs_per_language=20))
    assert scored._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
