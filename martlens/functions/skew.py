"""Joins that spread hot keys over several tasks instead of one overloaded task.

Joining row-level data with a per-key table (one row per person, say) sends
every row of a key to one task.  Adaptive execution can split such a task
only when both join inputs come straight from a shuffle; a per-key table is
usually an aggregate, so here the split is explicit, by salting:

* a key whose weight (its number of rows on the large side, or an estimate
  of it) exceeds ``hot_rows`` is hot and gets ``ceil(weight / hot_rows)``
  salts; all other keys get the single salt 0.  There are at most
  ``total rows / hot_rows`` hot keys, so the list of hot keys and their salt
  counts is broadcast;
* every row of a hot key picks one of its key's salts from a hash of the
  whole row (deterministic, so a retried task sends each row where it went
  before), and the per-key row of a hot key is repeated once per salt;
* one shuffle join on ``(key, salt)`` finishes the job, so no task receives
  much more than ``hot_rows`` rows of one key, and each input is read once
  for the join (the per-key table once more for the hot-key list).

Every row meets exactly one copy of its key's per-key row, whichever salt it
picks, so the result is the plain inner join, whatever the weights say.
Identical rows pick the same salt; a key made of one row repeated millions of
times is better collapsed by a count before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is split over ceil(rows / HOT_KEY_ROWS) salts.
# At most total_rows / HOT_KEY_ROWS keys qualify, which bounds the broadcast.
HOT_KEY_ROWS = 2_000_000

_SALTS = "_salts"
_SALT = "_salt"


def join_per_key(
    rows: DataFrame, per_key: DataFrame, key: str, weight: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Inner join of ``rows`` with ``per_key`` (one row per ``key``) on ``key``.

    ``weight`` is a column of ``per_key`` that counts or estimates the rows of
    each key in ``rows``; it sets the number of salts of each key and is
    dropped from the result.
    """
    salts = F.coalesce(F.greatest(F.lit(1), F.ceil(F.col(weight) / F.lit(hot_rows))), F.lit(1)).cast("int")
    counted = per_key.withColumn(_SALTS, salts).drop(weight)
    hot = counted.where(F.col(_SALTS) > 1).select(key, _SALTS)
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns])
    salted_rows = (
        rows.join(F.broadcast(hot), key, "left")
        .withColumn(_SALT, F.when(F.col(_SALTS) > 1, F.pmod(row_hash, F.col(_SALTS)).cast("int")).otherwise(F.lit(0)))
        .drop(_SALTS)
    )
    salted_keys = counted.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))).drop(_SALTS)
    return salted_rows.join(salted_keys, [key, _SALT], "inner").drop(_SALT)
