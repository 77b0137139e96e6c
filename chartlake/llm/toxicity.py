"""Toxicity scores from a learned lexicon, misspellings and context included.

A lexicon of words and word stems is learned from labelled documents. It is
held as a trie; a Levenshtein automaton walks that trie along each word of a
text, so a word one edit away from a term (``idiott``, ``mor0n``, ``stupdi``)
is caught without listing the misspellings. Each hit is judged in a window of
text around it: within quotation marks, or after a reporting verb, it counts
little; beside a second-person pronoun it counts more.

A stem that clean texts also hold now and then counts only from the second or
third different word that starts with it, as learned from the labels.

The score is a naive Bayes probability over the distinct terms hit.

Defined results: a NULL, empty or term-free text scores the share of toxic
documents among the labelled ones (below the threshold unless that share is
higher); equal texts score alike; repeated rows are scored row by row; other
columns of the documents play no part. Without labelled rows of both classes
the lexicon is empty and every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.common import bounded_sample, in_fold, read_table

TOXIC_FROM = 0.3
# Labelled documents of each class that the lexicon is learned from.
SAMPLE_PER_CLASS = 6000
# Word stems tried as terms, in characters; suffixed forms share a stem.
STEM_LENGTHS = range(4, 8)
WORD_END = "$"
# A term must favour toxic documents this many times, this significantly (G-squared).
MIN_RATIO = 20.0
MIN_SIGNIFICANCE = 20.0
# Different words starting with a stem that may be asked for before it counts.
MOST_NEEDED = 3
# ... and explain this many toxic documents that no better term explains.
MIN_EXPLAINED = 3
TERMS_EACH = 2
FAMILY_WORD = 9
# Candidates that the lexicon is chosen from, the most significant first: its bound on memory.
MAX_TERMS = 3000
# Shortest word, and shortest stem, that may be misspelled by one edit.
MIN_FUZZY_WORD = 5
MIN_FUZZY_STEM = 7
CONTEXT_CHARS = 60
QUOTED_WEIGHT = 0.1
ADDRESSED_WEIGHT = 1.25
KNOWN_WORDS = 400_000

WORD = re.compile(r"\w+")
QUOTES = re.compile(r"[\"“”„«»‹›]|(?<!\w)['‘’]|['‘’](?!\w)")
REPORTING = re.compile(r"\b(?:said|says|called|calls|wrote|writes|quoted?|word|term|insult|sagte|nannte|dijo|dit)\b\W*$")
ADDRESSING = re.compile(r"\b(?:you|your|you're|u|du|dich|dein|tu|te|toi|vous|eres|usted)\b")

SCORE_TYPE = "score double, n_terms int, n_misspelled int, n_quoted int"


class TermAutomaton:
    """Matches words against a trie of terms with at most one edit.

    A state is the set of trie nodes reachable by the letters read so far,
    each with the edits it took: an insertion, deletion, substitution or swap
    of neighbours. States and moves are worked out when first met and kept,
    so a word costs one look-up per letter, and most words end after two or
    three.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term_at: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term_at.append(None)
                node = self.children[node][letter]
            self.term_at[node] = term
        start = self._with_deletions({(0, 0, "")})
        self.ids: dict[frozenset, int] = {start: 0}
        self.states: list[frozenset] = [start]
        self.moves: list[dict[str, int]] = [{}]
        self.stems: list[tuple[str, int] | None] = [self._stem(start)]

    def _with_deletions(self, spots: set[tuple[int, int, str]]) -> frozenset:
        skipped = {
            (child, 1, "")
            for node, edits, waiting in spots
            if edits == 0 and not waiting
            for letter, child in self.children[node].items()
            if letter != WORD_END
        }
        return frozenset(spots | skipped)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached: set[tuple[int, int, str]] = set()
        for node, edits, waiting in state:
            if waiting:  # the second letter of a swapped pair
                if letter == waiting:
                    reached.add((node, edits, ""))
                continue
            children = self.children[node]
            if letter in children and letter != WORD_END:
                reached.add((children[letter], edits, ""))
            if edits == 0:
                reached.add((node, 1, ""))
                for other, child in children.items():
                    if other != WORD_END:
                        reached.add((child, 1, ""))
                        if letter in self.children[child] and letter != other:
                            reached.add((self.children[child][letter], 1, other))
        return self._with_deletions(reached)

    def _best(self, found: list[tuple[int, str]]) -> tuple[str, int] | None:
        shortest = {0: MIN_FUZZY_WORD, 1: MIN_FUZZY_STEM}
        allowed = [
            (edits, term)
            for edits, term in found
            if edits == 0 or len(term.rstrip(WORD_END)) >= shortest[not term.endswith(WORD_END)]
        ]
        return min(allowed)[::-1] if allowed else None

    def _stem(self, state: frozenset) -> tuple[str, int] | None:
        return self._best([(e, self.term_at[n]) for n, e, waiting in state if self.term_at[n] and not waiting])

    def _word(self, state: frozenset) -> tuple[str, int] | None:
        ends = [(e, self.children[n].get(WORD_END)) for n, e, waiting in state if not waiting]
        return self._best([(e, self.term_at[n]) for e, n in ends if n is not None])

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` is or starts with, and the edits it takes."""
        state, near = 0, None
        for letter in word:
            following = self.moves[state].get(letter)
            if following is None:
                spots = self._step(self.states[state], letter)
                following = self.ids.setdefault(spots, len(self.states))
                if following == len(self.states):
                    self.states.append(spots)
                    self.moves.append({})
                    self.stems.append(self._stem(spots))
                self.moves[state][letter] = following
            state = following
            stem = self.stems[state]
            if stem and stem[1] == 0:
                return stem
            near = near or stem
            if not self.states[state]:
                return near
        return min([m for m in (self._word(self.states[state]), near) if m], key=lambda m: m[1], default=None)


@dataclass
class ToxicityModel:
    """Terms with their log-odds, exact and misspelled, and the log-odds of a document without terms.

    ``forms`` are whole words that start with a stem, each with that stem. They
    count as the stem, and let words be misspelled whose stem is too short for it.
    ``needed`` says how many different words of a text must match a term before
    it counts, where that is more than one.
    """

    prior: float
    exact: dict[str, float]
    misspelled: dict[str, float] = field(default_factory=dict)
    forms: dict[str, str] = field(default_factory=dict)
    needed: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        self.automaton = TermAutomaton(sorted(self.exact.keys() | self.forms.keys()))
        self.hits: dict[str, tuple[str, int]] = {}
        self.known: set[str] = set()

    def __getstate__(self):
        return {name: getattr(self, name) for name in ("prior", "exact", "misspelled", "forms", "needed")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def find(self, text: str) -> list[tuple[str, int, float, str]]:
        """``(term, edits, context weight, word)`` of every word of ``text`` that matches a term."""
        lowered = text.lower()
        words = set(WORD.findall(lowered))
        for word in words - self.known:
            if found := self.automaton.match(word):
                term, edits = found
                self.hits[word] = self.forms.get(term, term), edits
        if len(self.known) > KNOWN_WORDS:
            self.known, self.hits = set(), {w: self.hits[w] for w in words & self.hits.keys()}
        self.known |= words
        if self.hits.keys().isdisjoint(words):
            return []
        return [
            (*self.hits[m[0]], context_weight(lowered, m.start(), m.end()), m[0])
            for m in WORD.finditer(lowered)
            if m[0] in self.hits
        ]

    def terms_met(self, text: str) -> Iterator[tuple[str, bool, float]]:
        """``(term, exactly, context weight)`` of the terms that enough different words of ``text`` match.

        The weight is that of the last word needed, the heaviest first.
        """
        weights: dict[str, dict[bool, dict[str, float]]] = {}
        for term, edits, weight, word in self.find(text):
            words = weights.setdefault(term, {True: {}, False: {}})[edits == 0]
            words[word] = max(words.get(word, 0.0), weight)
        for term, found in weights.items():
            needed = self.needed.get(term, 1)
            exactly = len(found[True]) >= needed
            counted = sorted((found[True] if exactly else found[True] | found[False]).values(), reverse=True)
            if len(counted) >= needed:
                yield term, exactly, counted[needed - 1]

    def score(self, text: str | None) -> tuple[float, int, int, int]:
        if not self.exact:
            return 0.0, 0, 0, 0
        met = list(self.terms_met(text or ""))
        evidence = sum(weight * (self.exact[t] if exactly else self.misspelled.get(t, 0.0)) for t, exactly, weight in met)
        odds = min(self.prior + evidence, 500.0)
        misspelled = sum(not exactly for _, exactly, _ in met)
        return 1 / (1 + math.exp(-odds)), len(met), misspelled, sum(w == QUOTED_WEIGHT for _, _, w in met)


def context_weight(text: str, start: int, end: int) -> float:
    """How much a hit at ``text[start:end]`` counts, judged by the text around it."""
    before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
    before, after = before.rpartition("\n")[2], after.partition("\n")[0]
    opened = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after)
    if opened or REPORTING.search(before):
        return QUOTED_WEIGHT
    return ADDRESSED_WEIGHT if ADDRESSING.search(before[-20:]) or ADDRESSING.search(after[:20]) else 1.0


def terms_of(text: str) -> Iterator[tuple[str, int]]:
    """Candidate terms of a text: its words, marked with their end, and their stems.

    A stem comes once for every number of different words, up to
    ``MOST_NEEDED``, that the text has for it.
    """
    words = set(WORD.findall(text.lower()))
    yield from ((word + WORD_END, 1) for word in words if len(word) >= 3)
    stems = Counter(word[:n] for word in words for n in STEM_LENGTHS if n <= len(word))
    yield from ((stem, n) for stem, held in stems.items() for n in range(1, min(held, MOST_NEEDED) + 1))


def _term_counts(labelled: DataFrame) -> DataFrame:
    """``term, needed, t, c``: toxic and clean texts that hold each candidate term."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for toxic, texts in rows.groupby("toxic")["text"]:
                found = Counter(term for text in texts for term in terms_of(text))
                terms, needed = zip(*found) if found else ((), ())
                yield pd.DataFrame({"term": terms, "needed": needed, "toxic": toxic, "n": list(found.values())})

    return (
        labelled.mapInPandas(counted, "term string, needed int, toxic int, n long").groupBy("term", "needed")
        .agg(F.sum(F.col("n") * F.col("toxic")).alias("t"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("c"))
    )


def _toxic_families(labelled: DataFrame, needed: dict[str, int]) -> dict[str, set[int]]:
    """The toxic texts that hold each of the given terms often enough, near copies as one."""

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [
                (term, family) for text, family in zip(rows["text"], rows["family"])
                for term, n in terms_of(text) if needed.get(term) == n
            ]
            yield pd.DataFrame(found, columns=["term", "family"])

    toxic = labelled.where("toxic = 1").select("text", _family(F.col("text")).alias("family"))
    found = toxic.mapInPandas(held, "term string, family long").groupBy("term").agg(F.collect_set("family")).collect()
    return {r[0]: set(r[1]) for r in found}


def _family(text: Column) -> Column:
    """The smallest hash of a text's long words, which near copies mostly share."""
    long_words = F.filter(F.split(F.lower(text), r"(?U)\W+"), lambda w: F.length(w) >= FAMILY_WORD)
    return F.coalesce(F.array_min(F.transform(long_words, lambda w: F.xxhash64(w))), F.xxhash64(text))


def _covering_terms(odds: dict[str, float], documents_of: dict[str, set[int]]) -> list[str]:
    """Fewest terms that between them explain the toxic documents.

    The term that explains most documents comes next, the longer one of equals.
    A document counts until it holds ``TERMS_EACH`` of the kept terms, near
    copies as one, so that words peculiar to a much-copied text stay out.
    """
    left = {term: set(found) for term, found in documents_of.items()}
    held: Counter[int] = Counter()
    kept: list[str] = []
    while left:
        best = max(left, key=lambda t: (len(left[t]) * odds[t], len(t), t))
        explained = left.pop(best)
        if len(explained) < MIN_EXPLAINED:
            break
        kept.append(best)
        held.update(explained)
        done = {d for d in explained if held[d] >= TERMS_EACH}
        # Longer and shorter forms of a kept term say nothing new.
        stem = best.rstrip(WORD_END)
        left = {
            term: rest for term, found in left.items()
            if not term.startswith(stem) and not stem.startswith(term) and (rest := found - done)
        }
    return sorted(kept)


def _whole_forms(kept: list[str], candidates: Iterable[str]) -> dict[str, str]:
    """Whole words among ``candidates`` that start with a kept stem, each with that stem."""
    stems = {term for term in kept if not term.endswith(WORD_END)}
    return {
        word: word[:n] for word in candidates if word.endswith(WORD_END)
        for n in STEM_LENGTHS if n < len(word) and word[:n] in stems
    }


def fit_toxicity(labelled: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Learn the lexicon from ``labelled`` (``text``, ``toxic`` 0/1), a sample of bounded size.

    ``prior``: log-odds of a toxic document; by default those of the sample,
    which are right only if it holds both classes in their true proportion.
    """
    labelled = (
        labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
        .select("text", F.col("toxic").cast("int").alias("toxic")).distinct().persist()
    )
    n = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(0.0, {})
    t, c = F.col("t"), F.col("c")
    share = (t + c) / (toxic + clean)
    part = lambda seen, total: F.when(seen > 0, seen * F.log(seen / (share * total))).otherwise(0.0)
    significance = 2 * (part(t, F.lit(toxic)) + part(c, F.lit(clean)))
    ratio = ((t + 0.5) / (toxic + 1)) / ((c + 0.5) / (clean + 1))
    # Of each term, the number of words that tells the classes apart best.
    best = F.max_by(F.struct("needed", F.log(ratio).alias("odds")), F.struct("g", -F.col("needed")))
    chosen = (
        _term_counts(labelled).withColumn("g", significance).where((ratio >= MIN_RATIO) & (F.col("g") >= MIN_SIGNIFICANCE))
        .groupBy("term").agg(F.max("g").alias("g"), best.alias("best"))
        .orderBy(F.desc("g"), F.desc(F.length("term")), "term").limit(MAX_TERMS).collect()
    )
    odds = {r.term: r.best.odds for r in chosen}
    needed = {r.term: r.best.needed for r in chosen}
    prior = math.log(toxic / clean) if prior is None else prior
    kept = _covering_terms(odds, _toxic_families(labelled, needed))
    model = ToxicityModel(
        prior, {term: odds[term] for term in kept}, forms=_whole_forms(kept, odds),
        needed={term: needed[term] for term in kept if needed[term] > 1},
    )
    model.misspelled = _misspelling_odds(labelled, model, toxic, clean)
    labelled.unpersist()
    return model


def _misspelling_odds(labelled: DataFrame, model: ToxicityModel, toxic: int, clean: int) -> dict[str, float]:
    """Log-odds of a term met only with misspelled words: near zero where clean texts hold similar words."""

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [
                (term, int(is_toxic))
                for text, is_toxic in zip(rows["text"], rows["toxic"])
                for term, exactly, _ in model.terms_met(text) if not exactly
            ]
            yield pd.DataFrame(found, columns=["term", "toxic"])

    seen = (
        labelled.mapInPandas(near, "term string, toxic int")
        .groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).collect()
    )
    counts = {r.term: (r.t, r.c) for r in seen}
    out = {}
    for term, exact in model.exact.items():
        t, c = counts.get(term, (0, 0))
        out[term] = min(exact, max(0.0, math.log((t + 1) / (toxic + 50) / ((c + 0.5) / (clean + 1)))))
    return out


def toxicity_of(model: ToxicityModel, text: str = "text") -> Column:
    """Struct column (``score``, ``n_terms``, ``n_misspelled``, ``n_quoted``) of a text column."""

    @F.pandas_udf(SCORE_TYPE)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.score(t) for t in texts], columns=["score", "n_terms", "n_misspelled", "n_quoted"])

    return scored(F.col(text))


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``text, toxic`` of up to ``per_class`` labelled documents of each class."""
    chosen = bounded_sample(labels.select("doc_id", "toxic"), "doc_id", "toxic", per_class)
    # At most two classes of per_class ids: small enough to send to every executor.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxic_log_odds(documents: DataFrame, labels: DataFrame) -> float | None:
    """Log-odds of the toxic class among all labelled documents with a text; ``None`` if a class is missing."""
    readable = documents.where(F.col("text").isNotNull()).select("doc_id")
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    n = {r[0]: r[1] for r in known.join(readable, "doc_id", "left_semi").groupBy("toxic").count().collect()}
    return math.log(n[1] / n[0]) if len(n) == 2 else None


def learned_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of all ``labels``: terms from a sample of each class, the share of toxic documents from all."""
    return fit_toxicity(labelled_sample(documents, labels), toxic_log_odds(documents, labels))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the documents is held out from learning.

    Returns ``doc_id, held_out, score, predicted`` and the numbers of distinct
    terms, misspelled terms and quoted hits behind the score.
    """
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~in_fold("doc_id", 4, 2))
    model = learned_toxicity(documents, labels)
    scored = documents.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), toxicity_of(model).alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "found.n_terms", "found.n_misspelled", "found.n_quoted",
    )


def clean_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those scored as toxic; all their columns are kept."""
    model = learned_toxicity(documents, labels)
    return documents.where(toxicity_of(model)["score"] < TOXIC_FROM)
