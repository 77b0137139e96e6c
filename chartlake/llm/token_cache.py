"""Token counts with a digest cache.

Counts are kept in a table by two digests: of the text and of the tokenizer
file. A run joins its texts to that table, encodes one text for each digest
that is missing, adds the new counts to the table and reads all counts from it.
A text that was ever counted with this tokenizer is not encoded again.

Only digests are compared and grouped; a text is moved once, and only if it
stands for its digest, so a text repeated millions of times costs one row.

Defined results: a NULL text counts as an empty one; repeated rows each get a
row; rows of equal id and different text are counted apart; other columns play
no part; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.common import read_table, written
from chartlake.workspace import new_work_dir

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
BATCH_TEXTS = 64


@cache
def _tokenizer(model: bytes):
    """The tokenizer of a serialised model, loaded once per worker."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _encode(texts: DataFrame, model: bytes) -> DataFrame:
    """``digest, n_tokens`` of ``digest, text``."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shared.value)
        for rows in batches:
            texts = rows["text"].tolist()
            counts = [
                len(ids)
                for i in range(0, len(texts), BATCH_TEXTS)
                for ids in tokenizer.encode(texts[i : i + BATCH_TEXTS], num_threads=1)
            ]
            yield pd.DataFrame({"digest": rows["digest"], "n_tokens": counts})

    return texts.mapInPandas(counted, "digest binary, n_tokens long")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException:  # nothing counted yet
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(documents: DataFrame, model_file: str, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``documents`` (``doc_id, text``).

    ``model_file`` is read on the driver and sent to the executors;
    ``cache_path`` is the table of counts, created when missing.
    """
    spark = documents.sparkSession
    with open(model_file, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    texts = documents.select("doc_id", text.alias("text"), digest.alias("digest"))
    keyed = written(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "token-digests")
    known = _stored(spark, cache_path).where(F.col("tokenizer") == version)
    # One row stands for each digest that has no count yet.
    missing = (
        keyed.groupBy("digest").agg(F.min(F.struct("doc_id")).alias("row"))
        .join(known, "digest", "left_anti").select("digest", F.col("row.doc_id").alias("_id"))
    )
    chosen = texts.join(
        missing.withColumnRenamed("digest", "_digest").hint("shuffle_hash"),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left_semi",
    )
    _encode(chosen.select("digest", "text"), model).withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy(
        "tokenizer"
    ).parquet(cache_path)
    # Rows that repeat id and text are encoded alike, so any of their counts will do.
    counts = _stored(spark, cache_path).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document, from a cache that starts empty.

    The tokenizer's folder comes from ``TOKENIZER_DIR``.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counted = count_tokens(read_table(spark, tables_dir, "documents"), model_file, new_work_dir(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
