"""Adding columns of a lookup table (the catalog, the offer dictionary) to the listing rows.

A few keys hold a large share of the rows: the largest complex, the commonest offer, or no offer at
all. A join that gathers rows by key would send each of these shares to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many rows, every task gets the whole lookup table.
BROADCAST_ROWS = 400_000
# A larger one is repeated so many times, and the rows of a key are dealt over the copies.
COPIES = 32


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left join of ``lookup`` on ``key``. The lookup's rows are counted first, up to the limit."""
    if lookup.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return rows.join(F.broadcast(lookup), on=key, how="left")
    copies = lookup.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    dealt = rows.withColumn("_copy", F.pmod(F.xxhash64(*rows.columns), F.lit(COPIES)).cast("int"))
    return dealt.join(copies, on=[key, "_copy"], how="left").drop("_copy")
