"""Pairs of rows that share a key, with hot keys split across tasks.

A plain self-join on the key sends every row of a key to one task, and one
key (say, the empty e-mail domain) can hold a large share of all rows.  Here
each key's ids are cut into blocks of about ``block`` ids, and every two blocks
of a key meet in a cell of their own.  So a task compares two blocks at a time,
whichever side of a pair they are on.  Small keys are one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK = 2048


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that shuffles both, whatever size Spark expects it to have.

    Spark takes an exploded or compressed table for much smaller than it is, and would
    gather it on the driver to send it to every task.
    """
    return df.hint("merge")


def pairs_sharing_key(rows: DataFrame, key: str, id_col: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``(key, id_1, id_2)`` for every two distinct ids with an equal non-null key, ``id_1 < id_2``.

    ``rows`` holds ``(key, id_col)``; repeated ``(key, id)`` rows count once.
    """
    base = in_blocks(rows.where(F.col(key).isNotNull()).select(key, id_col).distinct(), key, id_col, block)
    shared = base.where(F.col("size") > 1)
    left = shared.select(key, F.col(id_col).alias("a"), F.col("block").alias("low"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"))
    right = shared.select(key, F.col(id_col).alias("b"), F.explode(F.sequence(F.lit(0), "block")).alias("low"), F.col("block").alias("high"))
    # Within one block, each pair would come in both orders.
    once = (F.col("low") < F.col("high")) | (F.col("a") < F.col("b"))
    return left.join(shuffled(right), [key, "low", "high"]).where(once).select(key, F.least("a", "b").alias("id_1"), F.greatest("a", "b").alias("id_2"))


def in_blocks(rows: DataFrame, key: str, id_col: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """``rows`` with their key's ``size``, its number of ``blocks``, and the ``block`` that the id falls into."""
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("size")).withColumn("blocks", F.ceil(F.col("size") / F.lit(block)).cast("int"))
    return rows.join(shuffled(sizes), key).withColumn("block", F.pmod(F.xxhash64(id_col), F.col("blocks").cast("long")).cast("int"))


def star_edges(rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """``(src, dst)`` edges linking every id of a key to the key's smallest id.

    The edges connect exactly the same ids as all pairs of the key, with one
    edge per row instead of one per pair; used for connected components.
    """
    base = rows.where(F.col(key).isNotNull()).select(key, id_col).distinct()
    hub = base.groupBy(key).agg(F.min(id_col).alias("_hub"), F.count(F.lit(1)).alias("_size"))
    return (
        base.join(shuffled(hub.where(F.col("_size") > 1)), key)
        .where(F.col(id_col) != F.col("_hub"))
        .select(F.col("_hub").alias("src"), F.col(id_col).alias("dst"))
    )
