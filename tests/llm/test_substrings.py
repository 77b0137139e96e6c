"""Repeated passages: every document against a plain search of all earlier ones."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from chartlake.llm import substrings
from chartlake.llm.common import read_table

SCHEMA = "doc_id long, text string, start int, key string"


def plain_result(rows, width):
    """``doc_id, n_words, n_removed, hash of the kept words`` by looking up every run of words."""
    holders = {}
    words_of = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    for (doc_id, _), words in zip(rows, words_of):
        for i in range(len(words) - width + 1):
            run = tuple(words[i : i + width])
            if doc_id is not None:
                holders[run] = min(holders.get(run, doc_id), doc_id)
    out = []
    for (doc_id, _), words in zip(rows, words_of):
        gone = set()
        for i in range(len(words) - width + 1):
            if doc_id is not None and holders[tuple(words[i : i + width])] < doc_id:
                gone.update(range(i, i + width))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def digests(result):
    rows = result.collect()
    return sorted(((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in rows), key=repr)


@pytest.fixture(scope="module")
def rows():
    """Invented texts that share passages of many lengths, among them copies, loops, NULL and empty ones."""
    pick = random.Random(5)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(60)]
    passages = [pick.choices(vocabulary, k=k) for k in (5, 12, 13, 14, 30, 90)]
    made = [(1 << 60, None), ((1 << 60) + 1, ""), (-5, " \t\n"), (None, " ".join(passages[-1])), (7, "one")]
    for i in range(120):
        words = []
        for _ in range(pick.randrange(1, 6)):
            words += pick.choice(passages) if pick.random() < 0.6 else pick.choices(vocabulary, k=pick.randrange(20))
            if pick.random() < 0.2:
                words += pick.choice(passages)[pick.randrange(5) :]
        made.append((pick.randrange(-50, 400) + (1 << 60), pick.choice([" ", "\n", "  "]).join(words)))
    made += made[10:14] + [(9, "loop " * 40), (10, "loop " * 13), (8, "loop " * 12)]
    pick.shuffle(made)
    return made


@pytest.mark.parametrize("width", [3, 13])
@pytest.mark.parametrize("block_words,partitions", [(1, 4), (300, 3), (1 << 20, 1)])
def test_equals_plain_search(spark, monkeypatch, rows, width, block_words, partitions):
    monkeypatch.setattr(substrings, "BLOCK_WORDS", block_words)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(partitions)
    assert digests(substrings.without_copied_text(table, width)) == plain_result(rows, width)


def test_factors_name_their_place(spark):
    words = [f"w{i}" for i in range(40)]
    table = spark.createDataFrame(
        [(1, " ".join(words), 0, ""), (2, " ".join(["new", *words[5:30], "end"]), 0, "")], SCHEMA
    )
    factors = {r.doc_id: [tuple(f) for f in r.factors] for r in substrings.without_copied_text(table).collect()}
    assert factors == {1: [], 2: [(1, 25, 1, 5)]}


def test_whole_table_and_empty_table(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        table = read_table(spark, folder, "documents").select("doc_id", "text")
        got = sorted(map(tuple, substrings.remove_repeated_passages(spark, folder).collect()), key=repr)
        assert got == plain_result([tuple(r) for r in table.collect()], 13)
    assert substrings.without_copied_text(table.where("false")).count() == 0
