"""Bounded samples of labelled rows, for models that are fitted in one place."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, n_rows: int, wanted: int, seed: int) -> DataFrame:
    """The `wanted` rows whose doc_id has the smallest hash, of n_rows in all.

    Rows with a larger hash than these can have are left out where they are, so hardly more than
    `wanted` rows are sent to the task that orders them, however many tasks there are.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    # Hashes are spread evenly; ten standard deviations more than wanted always hold enough.
    share = (wanted + 10 * math.sqrt(wanted) + 10) / max(n_rows, 1)
    if share < 1:
        rows = rows.where(order <= int(2 ** 64 * share) - 2 ** 63)
    return rows.orderBy(order, "doc_id").limit(wanted)
