from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_store_an_encoded_corpus_without_copies(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ids = corpus_pipeline.run(spark, sf001)
    assert ids.columns == ["doc_id", "ids"] and ids.where(F.size("ids") == 0).count() == 0
    assert 0 < ids.select("doc_id").distinct().count() < docs.count()
    assert ids.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_stages_take_odd_rows_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (None, "the words", "en", "s", 9), (2, "the é words", "en", None, 3), (2, "the é words", "en", None, 3),
            (3, "é" * 120, "fr", "s", 120), (4, "x" + "é" * 120 + " end", "fr", "s", 120), (5, "12", "en", "s", 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    for docs in (table, table.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "").checkpoint()
            assert docs.columns == table.columns
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()
