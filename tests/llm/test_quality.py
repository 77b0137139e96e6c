"""The quality model learns from every trusted document."""

from __future__ import annotations

from chartlake.llm import quality


def test_every_good_document_is_trusted(spark, tmp_path, monkeypatch):
    documents = spark.range(8200).selectExpr("id as doc_id", "concat('plain text ', id) as text")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    documents.selectExpr("doc_id", "int(doc_id >= 100) as quality").write.parquet(f"{tmp_path}/labels.parquet")
    counted = []
    fit = quality.fit_quality
    monkeypatch.setattr(quality, "fit_quality", lambda docs, good: counted.append((docs.count(), good.count())) or fit(docs, good))
    assert quality.judge_documents(spark, str(tmp_path)).count() == 8200
    assert counted == [(8200, 8100)]


def test_texts_without_a_good_label_stay_where_they_are(spark, tmp_path, monkeypatch):
    spark.range(100).selectExpr("id as doc_id", "concat('plain text ', id) as text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    trusted = []
    fit = quality.fit_quality
    monkeypatch.setattr(quality, "fit_quality", lambda docs, good: trusted.append(good) or fit(docs, good))
    assert quality.judge_documents(spark, str(tmp_path)).count() == 100
    plan = trusted[0]._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the result down to the scans: texts are filtered, then moved.
    assert plan.index("Exchange") < plan.index("ArrowEvalPython")
    assert [r.doc_id for r in trusted[0].collect()] == [1]
