"""Join helpers: broadcast only behind a row-count check, shuffle join beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side (rows) that is shipped to every task. Manifest-derived
# tables hold one row per capture, far below this bound; beyond it the join
# falls back to a shuffle join and adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large fact table with a dimension table, broadcasting the dimension only when its size is proven small."""
    if dim.count() <= max_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
