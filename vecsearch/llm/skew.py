"""Joins of all rows with a table of groups, where one group may hold much of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that hold more than one part in so many of all rows are broadcast; there are fewer.
SHARES = 1000
#: Tasks that share the rows of one group in ``join_spread``.
PARTS = 32


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` with ``groups``, which has one row for each ``key`` and in column
    ``size`` the number of rows with that key. ``size`` is null for rows without a group.

    Fewer than ``SHARES`` groups can be large, so these are broadcast whatever the input's size,
    and no task gets all rows of one. Rows without a key are not shuffled."""
    large = F.col(size) * SHARES > rows.count()
    hot = groups.where(large)
    found = rows.join(F.broadcast(hot), key)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti").where(F.col(key).isNotNull())
    return found.unionByName(others.join(groups.where(~large), key, "left")).unionByName(
        rows.where(F.col(key).isNull()), allowMissingColumns=True)


def join_spread(rows: DataFrame, groups: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """Left join of ``rows`` with few ``groups`` on ``keys``. The rows of each group go to ``PARTS`` tasks
    by a hash of ``spread_by``; the group's own row is copied to them. For rows too wide to read twice."""
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int")
    copied = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("part", part).join(copied, [*keys, "part"], "left").drop("part")
