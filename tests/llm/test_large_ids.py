"""64-bit ids and set numbers stay exact beside NULL ones, also when a task gets its rows in small batches."""

from __future__ import annotations

import pytest

from chartlake.llm import jaccard, packing, warc
from chartlake.workspace import new_work_dir

BIG = 1 << 60


@pytest.fixture(autouse=True)
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_near_duplicates_beside_null_texts(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), None, " ".join(words), "", " ".join([*words[:299], "x"]), None, " ".join(words), "other"]
    table = spark.createDataFrame([(BIG + i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id - BIG: r.component_id - BIG for r in jaccard.near_duplicate_groups(table).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 3, 4: 0, 5: 5, 6: 0, 7: 7}


def test_ids_of_archived_pages(spark):
    html = ["a" * 200, "b" * 70_000, "a" * 200, None, "a" * 200, "c"]
    pages = spark.createDataFrame([(BIG + i, None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = new_work_dir(spark, "archive-test")
    warc.write_archives(pages.coalesce(1), path)
    got = {(r.page_id, r.refers_to) for r in warc.read_pages(spark, path).collect()}
    assert got == {(BIG, None), (BIG + 1, None), (BIG + 2, BIG), (BIG + 3, None), (BIG + 4, BIG), (BIG + 5, None)}


def test_ids_of_packed_documents(spark):
    sizes = spark.createDataFrame(
        [(BIG + 1, 5, "a", None), (None, 7, None, 3), (BIG + 3, 12, "a", 3)], "doc_id long, size long, source string, cluster long"
    )
    places = {(r.doc_id, r.start_word, r.n_words) for r in packing.pack(sizes, 10).collect()}
    assert places == {(BIG + 1, 0, 5), (None, 0, 7), (BIG + 3, 0, 10), (BIG + 3, 10, 2)}
