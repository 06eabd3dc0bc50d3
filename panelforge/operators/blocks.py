"""Bounded arrival blocks: how one entity's rows are spread over many tasks.

Per-entity work (modes, medians, fills, interpolation) normally runs as a
window partitioned by the entity key.  That puts every row of an entity into
one task, and a single placeholder key can hold a large share of a table.
Here rows are cut into *blocks* of consecutive positions (``position div
block_rows``).  A (key, block) group never exceeds ``block_rows`` rows, so:

* local windows run per (key, block) and stay bounded;
* per-entity results travel as small per-(key, block) context tables and are
  joined on (key, source, block), which splits a hot key over all its blocks;
* the big table is exchanged once, hash-partitioned by (source, block); every
  later window and context join reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 16384
MIN_BLOCK_ROWS = 1024
BLOCKS_PER_PARTITION = 4


def auto_block_rows(df: DataFrame, position: str = "line_no", partitions: int | None = None) -> int:
    """Block size giving about ``BLOCKS_PER_PARTITION`` blocks per shuffle partition.

    Reads one column (the largest position).  Tying the block count to the
    partition count keeps every task busy and bounds the per-key carry tables
    by a few rows per partition, whatever the data volume.
    """
    from panelforge.session import shuffle_partitions
    parts = partitions or shuffle_partitions(df.sparkSession)
    top = df.agg(F.max(F.col(position))).first()[0] or 0
    return max(MIN_BLOCK_ROWS, int(top) // (parts * BLOCKS_PER_PARTITION) + 1)


def with_block(df: DataFrame, position: str = "line_no", block_rows: int = DEFAULT_BLOCK_ROWS,
               name: str = "_blk") -> DataFrame:
    """Add the block number of each row: ``position div block_rows``."""
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    return df.withColumn(name, F.expr(f"`{position}` div {int(block_rows)}"))


def partition_by_block(df: DataFrame, block: tuple[str, ...] = ("src", "_blk"),
                       partitions: int | None = None) -> DataFrame:
    """The one exchange of the big table: whole blocks land in one task.

    The partition count is pinned (the session's shuffle partitions by
    default) so adaptive coalescing cannot fold the blocks into a few tasks.
    """
    from panelforge.session import shuffle_partitions
    n = partitions or shuffle_partitions(df.sparkSession)
    return df.repartition(n, *[F.col(c) for c in block])


def key_match(left: DataFrame, right: DataFrame, key: str | None, rkey: str | None,
              block: tuple[str, ...], rblock: tuple[str, ...], null_safe: bool) -> Column:
    conds = []
    if key is not None:
        conds.append(left[key].eqNullSafe(right[rkey]) if null_safe else left[key] == right[rkey])
    conds += [left[a] == right[b] for a, b in zip(block, rblock)]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def join_context(big: DataFrame, ctx: DataFrame, key: str | None, block: tuple[str, ...],
                 null_safe: bool = False) -> DataFrame:
    """Left-join a per-(key, block) context table onto the rows.

    ``ctx`` carries ``key`` and ``block`` columns plus context columns whose
    names do not clash with ``big``.  Rows whose key is null match nothing
    unless ``null_safe`` is set.
    """
    rkey = f"_ctx_{key}" if key is not None else None
    rblock = tuple(f"_ctx_{b}" for b in block)
    renamed = ctx
    if key is not None:
        renamed = renamed.withColumnRenamed(key, rkey)
    for a, b in zip(block, rblock):
        renamed = renamed.withColumnRenamed(a, b)
    joined = big.join(renamed, key_match(big, renamed, key, rkey, block, rblock, null_safe), "left")
    return joined.drop(*([rkey] if rkey else []), *rblock)


def segments(df: DataFrame, key: str, block: tuple[str, ...] = ("src", "_blk")) -> DataFrame:
    """Distinct (key, block) pairs with a non-null key (partially aggregated)."""
    return df.where(F.col(key).isNotNull()).groupBy(key, *block).agg(F.count(F.lit(1)).alias("_seg_rows"))


def attach_per_key(big: DataFrame, per_key: DataFrame, key: str,
                   block: tuple[str, ...] = ("src", "_blk"), seg: DataFrame | None = None) -> DataFrame:
    """Attach a one-row-per-key table to every row of that key without a hot key.

    The per-key table is first spread over the key's blocks (a small join),
    then joined on (key, block), so a key with millions of rows is split over
    all of its blocks instead of one join partition.
    """
    seg = segments(big, key, block) if seg is None else seg
    ctx = seg.select(key, *block).join(per_key, key, "inner")
    return join_context(big, ctx, key, block)
