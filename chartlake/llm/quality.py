"""Quality rules: repetition counts and a hashed n-gram likelihood ratio.

Two multinomials over hashed character n-grams are compared: one of trusted
documents, one of the whole corpus. A document's score is the mean, over its
n-grams, of the log-ratio of their probabilities, so length cancels out. Every
document whose score is at least a fixed threshold is kept; the threshold is
set once from the trusted documents, far below their usual scores.

Defined results: a NULL or empty text has no words, scores 0 and fails the
word-count rule; equal texts, repeated rows too, get equal rows; other columns
play no part. Without trusted documents every score is 0 and only the plain
rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.common import WorkTables, ascii_words, in_filter, read_table, window_hashes, word_hashes

NGRAM = 3
BUCKETS = 1 << 16
# Standard deviations below the trusted mean at which a document is dropped.
TOLERANCE = 12.0
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
CHUNK_BYTES = 1 << 22

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def ngram_buckets(data: bytes) -> np.ndarray:
    """A bucket number for each run of ``NGRAM`` bytes."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    n = len(codes) - NGRAM + 1
    if n <= 0:
        return np.empty(0, np.uint32)
    packed = np.zeros(n, np.uint32)
    for i in range(NGRAM):
        packed = packed * np.uint32(257) + codes[i : i + n]
    return (packed * np.uint32(2654435769)) >> np.uint32(16)


def bucket_counts(texts: pd.Series) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    for text in texts:
        data = (text or "").encode("utf-8", "ignore")
        for i in range(0, len(data), CHUNK_BYTES):
            counts += np.bincount(ngram_buckets(data[i : i + CHUNK_BYTES + NGRAM - 1]), minlength=BUCKETS)
    return counts


@dataclass
class LikelihoodRatio:
    """Log-ratio of trusted to corpus probability by bucket, and the score below which documents go."""

    ratio: np.ndarray
    threshold: float

    def score(self, text: str | None) -> float:
        data = (text or "").encode("utf-8", "ignore")
        total, n = 0.0, max(0, len(data) - NGRAM + 1)
        for i in range(0, len(data), CHUNK_BYTES):
            total += float(self.ratio[ngram_buckets(data[i : i + CHUNK_BYTES + NGRAM - 1])].sum())
        return total / n if n else 0.0


def _counted(documents: DataFrame) -> np.ndarray:
    """Bucket counts over all texts of ``documents``, added up partition by partition."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += bucket_counts(batch["text"])
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    rows = documents.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return out


def fit_quality(documents: DataFrame, trusted: DataFrame) -> LikelihoodRatio:
    """Compare all of ``trusted`` with all of ``documents``; both have ``text``."""
    # Stored rather than cached: read back, small shuffle partitions make few tasks, each with one set of counts.
    work = WorkTables(trusted.sparkSession, "quality")
    trusted = work.write("trusted", trusted.select("text").where(F.length("text") > 0))
    good = _counted(trusted)
    if not good.sum():
        work.drop("trusted")
        return LikelihoodRatio(np.zeros(BUCKETS), 0.0)
    corpus = _counted(documents)
    smoothed = [(c + 0.5) / (c.sum() + 0.5 * BUCKETS) for c in (good, corpus)]
    model = LikelihoodRatio(np.log(smoothed[0] / smoothed[1]), 0.0)
    score = F.pandas_udf(lambda texts: texts.map(model.score), "double")
    mean, spread = trusted.select(score("text").alias("s")).agg(F.avg("s"), F.stddev_pop("s")).first()
    model.threshold = mean - TOLERANCE * spread
    work.drop("trusted")
    return model


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """How many words lie in a run of ``width`` words that the text holds more than once."""
    runs = window_hashes(word_hashes(words), width)
    if len(runs) < 2:
        return 0
    _, at, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[at] > 1)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + width, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.encode("utf-8", "surrogatepass").split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated runs."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = ascii_words(text, lower=False)
    spaces = len(data) - len(data.translate(None, WHITE_SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, repeated_lines(text), repeated_words(words)


COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def quality_of(model: LikelihoodRatio, text: str = "text") -> Column:
    """Struct column of the plain counts and the likelihood-ratio ``score`` of a text column."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNT_COLUMNS) + ", score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(*plain_counts(t), model.score(t)) for t in texts]
            yield pd.DataFrame(rows, columns=[*COUNT_COLUMNS, "score"])

    return judged(F.col(text))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, plain-rule failures and the keep decision of every document.

    Trusted are all documents labelled as good quality. Returns ``doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    score``.
    """
    documents = read_table(spark, tables_dir, "documents")
    good = read_table(spark, tables_dir, "labels").where("quality = 1 and doc_id is not null").select("doc_id")
    # Other documents mostly go before the join, so that few texts are moved without need.
    likely = documents.where(in_filter(good, "doc_id")("doc_id"))
    model = fit_quality(documents, likely.join(good.hint("shuffle_hash"), "doc_id", "left_semi"))
    judged = documents.select("doc_id", quality_of(model).alias("q")).select("doc_id", "q.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return judged.select(
        "doc_id", *COUNT_COLUMNS, failed.alias("base_failed"),
        (~failed & (F.col("score") >= model.threshold)).alias("kept"), "score",
    )
