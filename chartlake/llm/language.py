"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts, up to three bytes deep, with counts
of the bytes that follow. A text's code length in a language is the number of
bits that the language's frozen counts need for it: each byte is coded in the
longest context that has seen it, after an escape from every longer context
that has not. The language with the shortest code wins.

Texts are lower-cased, and runs of anything but letters become one space, so
digits, markup and punctuation tell nothing.

Defined results: a text that is NULL or has no letter is ``und`` with score 0;
equal code lengths go to the first language by name; equal texts get equal
answers, repeated rows too; other columns play no part. With nothing to learn
from, every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.common import bounded_sample, in_fold, read_table

UNKNOWN = "und"
# Documents of each language that the context trees are learned from.
SAMPLE_PER_LANGUAGE = 1500
ORDER = 3
CHUNK_BYTES = 1 << 20
# Above this many bits a byte, a text is not prose of any learned language.
MAX_BITS_PER_BYTE = 7.5

NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> bytes:
    """The text's words as UTF-8, each after one space; empty without a letter."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):
        return b""
    return f" {words} ".encode("utf-8", "ignore")


def grams(data: bytes, order: int = ORDER) -> np.ndarray:
    """For each byte after the first ``order``, it and those before it as one number."""
    codes = np.frombuffer(b" " * order + data, np.uint8).astype(np.uint32)
    n = len(data)
    out = np.zeros(n, np.uint32)
    for i in range(order + 1):
        out = (out << np.uint32(8)) | codes[i : i + n]
    return out


class ContextTrees:
    """Code lengths in bits of every seen context and byte, for all languages side by side."""

    def __init__(self, languages: list[str], counts: pd.DataFrame):
        """``counts``: ``lang, gram, n`` of the longest grams."""
        self.languages = languages
        column = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
        gram = counts["gram"].to_numpy(np.int64).astype(np.uint32)
        n = counts["n"].to_numpy(np.float64)
        self.seen: list[np.ndarray] = []
        self.bits: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        self.escapes: list[np.ndarray] = []
        for order in range(ORDER + 1):
            keys, at = np.unique(gram & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            table = np.zeros((len(keys), len(languages)))
            np.add.at(table, (at, column), n)
            contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
            np.add.at(total, of, table)
            np.add.at(kinds, of, table > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                direct = np.log2((total + kinds)[of] / table)
            lower = self.code_lengths(keys & np.uint32((1 << 8 * order) - 1), order - 1)
            self.seen.append(keys)
            self.contexts.append(contexts)
            self.escapes.append(escape.astype(np.float32))
            self.bits.append(np.where(table > 0, direct, escape[of] + lower).astype(np.float32))

    def code_lengths(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of each gram's last byte after the bytes before it, one column per language."""
        if order < 0:
            return np.full((len(codes), len(self.languages)), 8.0, np.float32)
        keys = self.seen[order]
        at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
        out = self.bits[order][at]
        new = np.flatnonzero(keys[at] != codes)
        if len(new):
            contexts, wanted = self.contexts[order], codes[new] >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
            escape = np.where((contexts[at] == wanted)[:, None], self.escapes[order][at], np.float32(0))
            out[new] = escape + self.code_lengths(codes[new] & np.uint32((1 << 8 * order) - 1), order - 1)
        return out

    def identify(self, text: str | None) -> tuple[str, float, float]:
        """Language, its posterior probability, and bits per byte in it."""
        data = letters_only(text)
        if not data or not self.languages:
            return UNKNOWN, 0.0, 0.0
        codes = grams(data)
        bits = sum(
            self.code_lengths(codes[i : i + CHUNK_BYTES]).sum(axis=0, dtype=np.float64)
            for i in range(0, len(codes), CHUNK_BYTES)
        )
        best = int(np.argmin(bits))
        chance = 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()
        return self.languages[best], float(chance), float(bits[best] / len(data))


def fit_languages(rows: DataFrame) -> ContextTrees:
    """Learn one context tree per language from ``text, lang``, a sample of bounded size."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                codes = [grams(letters_only(t)) for t in texts]
                gram, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

    counts = (
        rows.where(F.col("lang").isNotNull()).select("lang", "text")
        .mapInPandas(counted, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    )
    return ContextTrees(sorted(counts["lang"].unique()), counts)


def language_of(trees: ContextTrees, spark: SparkSession, text: str = "text") -> Column:
    """Struct column (``lang``, ``score``, ``bits_per_byte``) of a text column."""
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double, bits_per_byte double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.identify(t) for t in texts], columns=["lang", "score", "bits_per_byte"])

    return identified(F.col(text))


def sampled_texts(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    return bounded_sample(documents.select("doc_id", "text", "lang"), "doc_id", "lang", per_language)


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a third of the documents is held out from learning.

    Returns ``doc_id, held_out, lang_pred, score, bits_per_byte``.
    """
    documents = read_table(spark, tables_dir, "documents")
    trees = fit_languages(sampled_texts(documents.where(~in_fold("doc_id", 3, 1))))
    found = documents.select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), language_of(trees, spark).alias("found")
    )
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte"
    )


def known_language_documents(documents: DataFrame) -> DataFrame:
    """``documents`` written in one of their labelled languages; all their columns are kept.

    Rejected are texts without a letter and texts that even the best language
    codes in more than ``MAX_BITS_PER_BYTE`` bits a byte.
    """
    found = language_of(fit_languages(sampled_texts(documents)), documents.sparkSession)
    return documents.where((found["lang"] != UNKNOWN) & (found["bits_per_byte"] <= MAX_BITS_PER_BYTE))
