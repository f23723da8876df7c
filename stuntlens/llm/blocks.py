"""Comparing the rows of a group with one another, in blocks that each fit one task.

A group of any size is parted into blocks; each pair of blocks is one task, so no task holds
more than two blocks, and tasks hand back links of a spanning forest, not all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1000


def block_pairs(rows: DataFrame, group: list[str], key: str, weight: str | None = None,
                block_weight: int = 1) -> DataFrame:
    """Each row once for every pair of blocks of its group that it takes part in.

    Adds `block_a` <= `block_b` (the task) and `block` (the row's own). Blocks hold about
    BLOCK_ROWS rows and `block_weight` of the column `weight`, if one is given.
    """
    need = F.ceil(F.count("*") / F.lit(BLOCK_ROWS))
    if weight:
        need = F.greatest(need, F.ceil(F.sum(weight) / F.lit(block_weight)))
    sizes = rows.groupBy(*group).agg(need.cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(key), "blocks").cast("int")
    return (rows.join(sizes, group).withColumn("block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other")})
            .drop("other", "blocks"))


def local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id that its links lead to."""
    roots = ids.copy()
    linked = linked.copy()
    np.fill_diagonal(linked, True)
    rows, columns = np.nonzero(linked)
    starts = np.searchsorted(rows, np.arange(len(ids)))
    while len(ids):
        low = np.minimum.reduceat(roots[columns], starts)
        if (low == roots).all():
            break
        roots = low
    return roots
