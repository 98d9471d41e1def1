"""Comparing all members of a group without gathering it in one task.

A large group is cut into blocks, and every two blocks (or one with itself) meet in some
task.  Small groups share tasks, so there are neither huge tasks nor millions of tiny ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meetings(rows: DataFrame, group: str, member: str, tasks: int) -> DataFrame:
    """``rows`` once for each pair of blocks that they belong to, with ``block``, ``low``, ``high`` and ``task``.

    ``rows`` has a bigint column ``blocks``, the number of blocks of the row's group.  Rows of one
    group with equal ``low`` and ``high`` meet; group by ``task`` to process them.
    """
    return (
        rows.withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .withColumn("task", F.pmod(F.xxhash64(group, "low", "high"), F.lit(tasks)))
        .drop("other", "blocks")
    )
