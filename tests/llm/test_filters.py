"""The filter audit against running every order of the filters over every document."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from chartlake.llm import filters
from chartlake.llm.common import read_table


def plain_audit(documents, labels):
    """Rows of the audit from ``(doc_id, text, source)`` and ``(doc_id, quality, toxic)``, order by order."""
    good = {i for i, quality, _ in labels if quality == 1}
    bad = {i for i, _, toxic in labels if toxic == 1}
    first = {}
    for i, text, _ in documents:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = {}
    for i, text, source in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first.get(text, i) < i,
        }
        parts.setdefault(source or "", []).append(({f for f in failed if failed[f]}, i in good, i in bad))
    out = []
    for part, rows in parts.items():
        removed_over_all = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                removed_over_all[name] += len(gone)
                steps.append((
                    part, "".join(order), step, len(left), len(gone), sum(name in r[0] for r in rows) - len(gone),
                    sum(r[0] == {name} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone), name,
                ))
        out += [(*s[:-1], removed_over_all[s[-1]]) for s in steps]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Invented texts on both sides of every limit, with copies, repeated rows, NULL ids, texts and sources."""
    pick = random.Random(11)
    out = [(1, None, None), (2, "", "a"), (None, "", "a"), (None, None, None), (3, " \n", "")]
    words = [f"w{i}" for i in range(150)]
    for i in range(150):
        text = " ".join(pick.choices(words[: pick.choice([60, 150])], k=pick.choice([3, 199, 200, 201, 260])))
        text = text.replace("w1 ", pick.choice(["w1 ", "W1 ", "$ ", "WWWW "]))
        out.append((pick.randrange(300) + (1 << 60), text, pick.choice(["a", "b", None])))
    out += [(i + 400 if i else None, t, s) for i, t, s in out[3:60]] + out[10:14]
    return out


def test_equals_every_order_run_by_hand(spark, rows):
    labels = [(r[0], i % 3 - 1, i % 2) for i, r in enumerate(rows[::2]) if r[0]] + [(2, None, 1), (2, 1, None), (77, 1, 1)]
    documents = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, failed int").repartition(5)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filters.filter_orders(filters.failure_combinations(documents, table))
    assert sorted(map(tuple, got.collect())) == plain_audit(rows, labels)
    assert filters.filter_orders(filters.failure_combinations(documents.where("false"), table)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    documents, labels = (read_table(spark, f"{data_root}/{folder}", t) for t in ("documents", "labels"))
    expected = plain_audit(
        [tuple(r) for r in documents.select("doc_id", "text", "source").collect()],
        [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()],
    )
    assert sorted(map(tuple, filters.audit_filters(spark, f"{data_root}/{folder}").collect())) == expected
