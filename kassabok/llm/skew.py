"""Joins of many rows with one row per group, where a group may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.functions.prefix import block_width
from kassabok.llm.staging import staged

# Rows of one group that may meet in one task.
GROUP_ROWS = 1 << 16


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, *, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Inner join of rows with groups, which has one row per key and in `size` the number of
    rows that it meets.

    Rows of larger groups stay in the tasks that read them, and their groups are sent there.
    The bound on a group grows with the table, so that at most 100,000 groups can exceed it.
    Pass a written table as rows: it is read up to three times.
    """
    keys = list(keys)
    large = staged(groups.where(F.col(size) > block_width(rows.count(), group_rows)), "large-groups")
    if large.isEmpty():
        return rows.join(groups, keys)
    large = F.broadcast(large)
    rest = rows.join(large.select(*keys), keys, "left_anti")
    return rows.join(large, keys).unionByName(rest.join(groups, keys))
