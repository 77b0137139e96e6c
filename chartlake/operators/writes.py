"""Writing chart rows into period-partitioned Parquet tables.

Chart tables are partitioned by their period and by the file the rows came
from (``date, src_file`` or ``end_date, src_file``). A file is the unit of
loading, so a file's rows can be replaced as a whole without touching other
files of the same day -- the two Spotify feeds share a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _by_partition(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    # One task per table partition, so every partition is written as one file.
    return rows.repartition(*partition_cols) if partition_cols else rows


def append_partitioned(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Append ``rows`` to the table at ``path``, creating it on first write.

    Rows already in the table are never changed or removed.
    """
    writer = _by_partition(rows, partition_cols).write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def append_spread(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Append ``rows`` like :func:`append_partitioned`, for few and large partitions.

    Every task writes the rows it holds, so a partition gets several files
    and its rows need not pass through one task.
    """
    rows.write.mode("append").partitionBy(*partition_cols).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace the table partitions that ``rows`` touch, leaving all others as they are.

    Uses dynamic partition overwrite as a writer option on a path write, which
    keeps untouched partitions; running it twice with the same rows changes
    nothing.
    """
    (
        _by_partition(rows, partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
