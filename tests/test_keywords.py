"""Keywords of groups of texts."""

from graphreach.operators import keywords


def test_more_texts_take_more_tasks_to_count_words(spark, scratch, monkeypatch):
    monkeypatch.setattr(keywords, "TEXTS_TOGETHER", 2)
    texts = spark.createDataFrame([(str(i % 4), "all " + "x" * (i + 1)) for i in range(40)], "group string, text string")
    found = keywords.keywords(texts, scratch).filter("rank = 1").collect()
    assert len(found) == 4 and not any(r.word == "all" for r in found)
    assert len(spark.read.parquet(f"{scratch}/word-counts").inputFiles()) > 8
