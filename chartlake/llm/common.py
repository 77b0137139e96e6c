"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chartlake.workspace import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SAMPLE_SPAN = 1 << 30
FILTER_BITS = 1 << 23


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when the query ends, not when it next collects garbage.

    For queries that write their result: later steps read that, so disk holds
    the shuffles of one step at a time.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared working folder and read back.

    Later steps read the stored rows instead of repeating the work behind
    them, also after an executor is lost.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    with shuffles_dropped(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class WorkTables:
    """Tables that one job writes for its own later steps, and drops once they have served.

    They lie in a new folder made for the job; only what it wrote there is removed.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_work_dir(spark, purpose)
        self.paths: dict[str, str] = {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` stored and read back; a table must be dropped before its name is used again."""
        if name in self.paths:
            raise ValueError(f"Work table {name} is still in use")
        path = f"{self.folder}/{name}-{uuid4().hex}"
        with shuffles_dropped(self.spark):
            rows.write.parquet(path)
        self.paths[name] = path
        return self.spark.read.schema(rows.schema).parquet(path)

    def rename(self, name: str, new: str) -> None:
        """Have the stored table ``name`` known as ``new``; its files stay where they are."""
        if new in self.paths:
            raise ValueError(f"Work table {new} is still in use")
        self.paths[new] = self.paths.pop(name)

    def drop(self, name: str) -> None:
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def split_words(text: Column, separators: str) -> Column:
    """What lies between runs of ``separators``, a regular expression; nothing for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key's text leaves ``fold`` when divided by ``folds``; false for a NULL key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, group: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each value of ``group``, all of them where there are fewer.

    Rows are chosen by a hash of ``key``, so reruns choose the same ones. Rows
    with a NULL ``group`` are left out. ``group`` is a class column: its
    distinct values are few enough to list.
    """
    sizes = {r[0]: r[1] for r in rows.where(F.col(group).isNotNull()).groupBy(group).count().collect()}
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(SAMPLE_SPAN))
    chosen = [
        (F.col(group) == F.lit(value)) & (place < int(SAMPLE_SPAN * min(1.0, per_group / count)))
        for value, count in sorted(sizes.items())
    ]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))


def in_filter(keys: DataFrame, column: str) -> Callable[[str], Column]:
    """A test that holds for every number in ``keys[column]`` and few others.

    It is a bit table of fixed size, so it can go to every executor however
    many keys there are; with very many it lets more pass, and only costs time.
    """
    bits = np.zeros(FILTER_BITS, bool)
    places = keys.select(F.pmod(column, F.lit(FILTER_BITS)).cast("int").alias("bit")).distinct().toArrow()["bit"]
    bits[places.to_numpy()] = True
    table = keys.sparkSession.sparkContext.broadcast(np.packbits(bits))

    @F.pandas_udf("boolean")
    def held(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        unpacked = np.unpackbits(table.value).astype(bool)
        for numbers in batches:
            yield pd.Series(unpacked[np.mod(numbers.fillna(0).astype(np.int64), FILTER_BITS)])

    return held


def ascii_words(text: str | None, lower: bool = True) -> list[bytes]:
    """UTF-8 words between ASCII white space; only A-Z are lower-cased."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value (multiply and fold, twice)."""
    out = values * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring values, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = mixed(out + hashes[i : i + n])
    return out
