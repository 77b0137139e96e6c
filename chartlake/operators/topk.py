"""Top-k per group.

``row_number() <= k`` over a window lets Catalyst plan a ``WindowGroupLimit``
on each side of the shuffle, so at most ``k`` rows per group and map task
are shuffled, however large the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order``, numbered 1..k.

    ``order`` must be total (end with a tie-breaker) for the cut to be stable.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(window)).where(F.col(position_col) <= k)
