"""Each training-data operator against a plain version, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from chartlake.llm import jaccard, language, licenses, mixing, packing, quality, token_cache, toxicity, warc
from chartlake.workspace import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, score int, label string"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near copies of a few bases, licence lines, repeats, empty ones and NULL."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefgh", k=4)) for _ in range(400)]
    out = [None, "", " \n ", "one", "one", "Under the MIT License!", "under mit the license", "cc by nc, cc by nc",
           "WARC/1.1\r\nnot a record"]
    for _ in range(6):
        base = pick.choices(words, k=pick.choice([8, 21, 120]))
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 80)])
def test_near_duplicate_groups_equal_all_pairs(documents, texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(documents, width, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_rows_do_not_link_large_sets(spark):
    """Sets just below the threshold stay apart, however often their rows are repeated."""
    pick = random.Random(3)
    rows = []
    for base in range(6):
        words = [f"b{base}w{i}" for i in range(150)]
        for copy in range(8):
            # Two of these share 150 - 2 * 17 to 150 - 17 words: similarities on both sides of 0.8.
            changed = set(pick.sample(range(45), 17))
            text = " ".join(f"c{copy}{w}" if i in changed else w for i, w in enumerate(words))
            rows += [(100 * base + copy, text)] * (1 + copy % 4 * 3)
    repeated = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: set(t.split()) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicate_groups(repeated, 1, 80).collect()} == group


def test_one_of_the_repeated_rows_is_kept(spark):
    rows = [(1, "one text")] * 3 + [(2, "another")] + [(None, "without id")] * 2
    kept = jaccard.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == ["another", "one text", "without id"]


def test_license_phrases_and_near_phrases(documents):
    found = licenses.find_templates(documents, licenses.PHRASES).where("label is not null").collect()
    assert {(r.doc_id, r.start, r.label, r.exact) for r in found} == {
        (5, 0, "mit", True), (5, 1, "mit", False), (6, 0, "mit", False), (6, 1, "mit", False), (7, 0, "cc-by-nc", True), (7, 3, "cc-by-nc", True),
        (7, 1, "cc-by-nc", False), (7, 2, "cc-by-nc", False),
    }


def test_license_places_of_repeated_rows_count_once(spark):
    text = "Under the MIT license or cc by nc, under the mit license"
    rows = spark.createDataFrame([(1, text)] * 3 + [(2, "none")], "doc_id long, text string")
    assert {(r.doc_id, r.n_base) for r in licenses.license_labels(rows).collect()} == {(1, 3), (2, 0)}


def test_license_notices_and_texts(spark):
    mit = next(text for text, label in licenses.TEXTS.items() if label == "mit")
    wanted = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "Licensed under the GNU Lesser General Public License, version 3.": "",
        "Licensed under the Apache License, Version 2.0.": "apache-2",
        "Released under the MIT License.": "mit",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        f"Copyright someone. {mit.replace('claim', 'claims')} int main": "mit",
    } | {f"x {text} y": label for text, label in licenses.TEXTS.items()}
    rows = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.license_labels(rows).collect()}
    assert got == dict(enumerate(wanted.values()))


def test_archives_give_back_every_payload(spark):
    long = "é<p>" * 9000
    html = [None, "", "short", "short", long, long, "WARC/1.1\r\n" * 50 + "\r\n\r\n", "x" * 100, "x" * 100]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}\r\nx", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = new_work_dir(spark, "warc-test")
    warc.write_archives(pages, path)
    got = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    assert {i: got[i].refers_to for i in got} == {0: None, 1: None, 2: None, 3: None, 4: None, 5: 4, 6: None, 7: None, 8: 7}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert got[i].digest == hashlib.sha256(data).hexdigest() and got[i].complete
        assert got[i].payload is None if i in (5, 8) else bytes(got[i].payload) == data


def test_missing_segment_is_reported():
    parts = [{"segment": 1, "block": b"HTTP/1.1 200 OK\r\n\r\nab"}, {"segment": 3, "block": b"cd"}]
    assert warc._payload(parts, 23) is None
    assert warc.unchunked(b"5\r\nab") is None


def test_token_counts_use_the_cache(spark, documents, texts):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], token_cache.MODEL_FILE)
    cache = new_work_dir(spark, "cache-test")
    plain = SentencePieceProcessor(model_file=model)
    for rows in (documents.where("doc_id < 20"), documents):
        got = {r.doc_id: r.n_tokens for r in token_cache.count_tokens(rows, model, cache).collect()}
        assert got == {r.doc_id: len(plain.encode(texts[r.doc_id] or "")) for r in rows.collect()}
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in texts})


def test_mix_meets_targets(spark):
    rows = [(i, "abc"[i % 3] if i % 10 else None, 1 + i % 50) for i in range(3000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(got) == 3000 and got.times.between(0, 3).all()
    taken = (got.times * got["size"]).groupby(got.source.fillna("~")).sum()
    target = got.target.groupby(got.source.fillna("~")).first()
    assert ((taken - target).abs() <= 2).all()
    assert abs(target.sum() - got["size"].sum()) < 1e-6


def test_packing_respects_room_and_conflicts(spark):
    rows = [(i, 1 + i * 37 % 250, f"s{i % 4}" if i % 9 else None, i % 60) for i in range(600)]
    sizes = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long")
    got = packing.pack(sizes, capacity=100).toPandas()
    assert got.groupby("doc_id").n_words.sum().to_dict() == {i: s for i, s, *_ in rows}
    for _, bin_rows in got.sort_values("bin_offset").groupby("bin_id"):
        assert (bin_rows.bin_offset.iloc[1:].to_numpy() == (bin_rows.bin_offset + bin_rows.n_words).iloc[:-1].to_numpy()).all()
        assert bin_rows.n_words.sum() <= 100
        assert (bin_rows.doc_id % 60).is_unique


def test_near_copies_are_packed_apart(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words[:-1], f"own{i}"]), "s") for i in range(6)] + [(None, "without id", "s")]
    sizes = packing.near_copy_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    places = packing.pack(sizes).collect()
    assert len(places) == 7 and len({p.bin_id for p in places if p.doc_id is not None}) == 6


def test_packed_documents_keep_every_text(spark):
    rows = [(None, "a b"), (None, "c"), (1, "d"), (1, "e f"), (2, "g"), (2, "g"), (3, None)]
    got = packing.packed_documents(spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string"))
    assert got.columns == ["doc_id", "text", "source", "places"]
    found = {(r.doc_id, r.text): [p.n_words for p in r.places or []] for r in got.collect()}
    assert found == {(None, "a b"): [2], (None, "c"): [1], (1, "d"): [1], (1, "e f"): [2], (2, "g"): [1, 1], (3, None): []}


def test_misspelled_and_quoted_terms():
    model = toxicity.ToxicityModel(-2.0, {"rotten$": 6.0, "foulmou": 6.0}, {"rotten$": 3.0, "foulmou": 3.0})
    match = model.automaton.match
    assert match("rotten") == ("rotten$", 0) and match("foulmouthed") == ("foulmou", 0)
    assert all(match(w) == ("rotten$", 1) for w in ("roten", "rottten", "rotxen", "rottne"))
    assert match("rottenly") is None and match("rton") is None
    plain, quoted = model.score("a rotten thing"), model.score('the word "rotten" is old')
    assert plain[0] > toxicity.TOXIC_FROM > quoted[0] and model.score(None) == model.score("")


def test_toxic_share_is_that_of_all_labels(spark):
    """With more toxic documents than the lexicon is learned from, plain texts stay clean."""
    toxic = toxicity.SAMPLE_PER_CLASS + 1000
    # Made-up texts; "vilest" stands in for an insult.
    rows = spark.range(5 * toxic).selectExpr(
        "id as doc_id", "concat('note ', id, if(id % 5 = 0, ' vilest', ' kind')) as text", "int(id % 5 = 0) as toxic"
    )
    kept = toxicity.clean_documents(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert kept.selectExpr("count(*)", "count_if(doc_id % 5 = 0)").first()[:] == (4 * toxic, 0)


def test_misspelling_of_a_term_with_inflected_forms(spark):
    # Made-up texts; "vilest" and "vilests" stand in for an insult and its plural, "vliest" for a misspelling.
    insults = ["vilest"] * 20 + ["vilests"] * 10 + ["vliest"] * 10
    rows = [(f"note {i} {word}", 1) for i, word in enumerate(insults)] + [(f"note {i} kind", 0) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert [model.find(w)[0][:2] for w in ("vilest", "vilests")] == [("vilest", 0)] * 2
    assert all(model.find(w)[0][:2] == ("vilest", 1) for w in ("vi1est", "vilset", "vilets"))
    assert model.score("so vi1est")[0] > toxicity.TOXIC_FROM > model.score("so kind")[0]


def test_stem_that_clean_texts_hold_by_chance_needs_several_words(spark):
    # Made-up texts; words that start with "vilest" stand in for insults.
    ends = [a + b for a in "abcdefgh" for b in "klmnopqr"]
    toxic = [(f"note {i} " + " ".join("vilest" + ends[(i + j * j) % 64] for j in range(1, 5)), 1) for i in range(60)]
    clean = [(f"note {i} kind" + (f" vilest{ends[i % 64]}" if i % 8 == 0 else ""), 0) for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(toxic + clean, "text string, toxic int"))
    assert all(model.score(text)[0] > toxicity.TOXIC_FROM for text, _ in toxic)
    assert all(model.score(text)[0] < toxicity.TOXIC_FROM for text, _ in clean)
    assert model.score("vilestzz")[0] < toxicity.TOXIC_FROM < model.score("vilestzz vilestyy vilestxx")[0]


def test_language_of_odd_texts():
    import pandas as pd

    rows = [(lang, int(g), 1) for lang, text in (("aa", "abab abba baba"), ("bb", "xyxy yxxy xyyx"))
            for g in language.grams(language.letters_only(text))]
    counts = pd.DataFrame(rows, columns=["lang", "gram", "n"]).groupby(["lang", "gram"], as_index=False).sum()
    trees = language.ContextTrees(["aa", "bb"], counts)
    assert trees.identify("ABBA 12")[0] == "aa" and trees.identify("yx!")[0] == "bb"
    assert [trees.identify(t)[0] for t in (None, "", "12 !")] == ["und"] * 3


def test_quality_counts():
    run = "a b c d e"
    assert quality.plain_counts(f"{run} x {run}\n# \n\n# \nz")[:4] == (14, 14, 2, 1)
    assert quality.repeated_words(f"{run} x {run}".encode().split()) == 10
    assert quality.repeated_words(b"a a a a a a".split()) == 6
    assert quality.plain_counts(None) == (0, 0, 0, 0, 0)
