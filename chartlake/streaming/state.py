"""Small tables the streaming handlers keep beside their checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.tables import read_if_written
from chartlake.workspace import ensure_checkpoint_dir

# Spark lets the plan of a cached table merge small shuffle partitions only on request.
MERGE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def sized_by_data(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``process`` for ``foreachBatch``, with as many partitions in cached rows as their size asks for.

    A micro-batch is small and is read many times from its cached rows. With the
    full number of shuffle partitions every step would start hundreds of nearly
    empty tasks, and write a file from each.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set(MERGE_CACHED_PARTITIONS, "true")
        process(batch, batch_id)

    return run


def history_file_names(spark: SparkSession, history: Mapping[str, DataFrame]) -> DataFrame:
    """``(feed, file_name)`` of every file in the history tables, written out once.

    The history tables do not change under a stream, and a list of file names
    is small, so handlers read it once instead of on every micro-batch.
    """
    ensure_checkpoint_dir(spark)
    names = spark.createDataFrame([], "feed STRING, file_name STRING")
    for feed, table in history.items():
        names = names.unionByName(table.select(F.lit(feed).alias("feed"), F.col("src_file").alias("file_name")))
    return names.distinct().checkpoint()
