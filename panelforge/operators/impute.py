"""Per-entity imputation operators, each a composition of the block primitives.

All take a DataFrame with an entity key and a total order (a source column
and a position column, by default ``src`` and ``line_no``) and return it with
the imputed columns replaced.  Rows with a null key get null, as grouped
operations leave null keys out of every group.  Every operator keeps the
row count and never runs a window over a whole entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.operators.blocks import DEFAULT_BLOCK_ROWS, attach_per_key, partition_by_block, with_block
from panelforge.operators.scan import Scan, scan_columns
from panelforge.operators.stats import group_medians, group_modes


def _blocked(df: DataFrame, position: str, block_rows: int, source: str) -> DataFrame:
    return partition_by_block(with_block(df, position, block_rows), (source, "_blk"))


def _finish(df: DataFrame, cols: dict[str, Column], key: str) -> DataFrame:
    return df.withColumns({c: F.when(F.col(key).isNotNull(), e) for c, e in cols.items()}).drop("_blk")


def _is_text(df: DataFrame, c: str) -> bool:
    return dict(df.dtypes)[c] == "string"


def _modes(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    text = {f"_mode_{c}": F.col(c) for c in cols if _is_text(df, c)}
    numeric = {f"_mode_{c}": F.col(c) for c in cols if not _is_text(df, c)}
    return group_modes(df, key, text=text, numeric=numeric)


def mode_overwrite(df: DataFrame, cols: list[str], key: str, source: str = "src", position: str = "line_no",
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Replace every value with the entity's mode (nulls do not vote; ties to the smallest)."""
    b = _blocked(df, position, block_rows, source)
    out = attach_per_key(b, _modes(b, key, cols), key, (source, "_blk"))
    types = dict(df.dtypes)
    res = _finish(out, {c: F.col(f"_mode_{c}").cast(types[c]) for c in cols}, key)
    return res.drop(*[f"_mode_{c}" for c in cols])


def mode_fill(df: DataFrame, cols: list[str], key: str, default=None, source: str = "src",
              position: str = "line_no", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Fill only nulls with the entity's mode, else with ``default``."""
    b = _blocked(df, position, block_rows, source)
    out = attach_per_key(b, _modes(b, key, cols), key, (source, "_blk"))
    types = dict(df.dtypes)
    fills = {c: F.coalesce(F.col(c), F.col(f"_mode_{c}").cast(types[c]), F.lit(default).cast(types[c]))
             for c in cols}
    return _finish(out, fills, key).drop(*[f"_mode_{c}" for c in cols])


def median_fill(df: DataFrame, cols: list[str], key: str, default=0.0, source: str = "src",
                position: str = "line_no", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Fill nulls with the entity's exact median (mean of the middle two), else ``default``."""
    b = _blocked(df, position, block_rows, source)
    med = group_medians(b, key, {f"_med_{c}": F.col(c) for c in cols})
    out = attach_per_key(b, med, key, (source, "_blk"))
    fills = {c: F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}"), F.lit(default).cast("double"))
             for c in cols}
    return _finish(out, fills, key).drop(*[f"_med_{c}" for c in cols])


def _scan_fill(df, cols, key, source, position, block_rows, forward, backward, calendar=None):
    b = _blocked(df, position, block_rows, source)
    if calendar is not None:
        b = b.withColumn("_cal", F.coalesce(calendar, F.lit(1 << 30)))
        scan = Scan(key, segment=("_cal", source, "_blk"), within=(position,), block=(source, "_blk"))
    else:
        scan = Scan(key, segment=(source, "_blk"), within=(position,), block=(source, "_blk"))
    ff = {f"_ff_{c}": c for c in cols} if forward else {}
    bf = {f"_bf_{c}": c for c in cols} if backward else {}
    out = scan_columns(b, scan, ffill=ff, bfill=bf, tag="i")
    fills = {c: F.coalesce(*([F.col(f"_ff_{c}")] if forward else []), *([F.col(f"_bf_{c}")] if backward else []))
             for c in cols}
    res = _finish(out, fills, key).drop(*ff, *bf)
    return res.drop("_cal") if calendar is not None else res


def forward_fill(df: DataFrame, cols: list[str], key: str, source: str = "src", position: str = "line_no",
                 block_rows: int = DEFAULT_BLOCK_ROWS, calendar: Column | None = None) -> DataFrame:
    """Carry the last non-null value forward within the entity."""
    return _scan_fill(df, cols, key, source, position, block_rows, True, False, calendar)


def fill_both_ways(df: DataFrame, cols: list[str], key: str, source: str = "src", position: str = "line_no",
                   block_rows: int = DEFAULT_BLOCK_ROWS, calendar: Column | None = None) -> DataFrame:
    """Forward fill, then backward fill, within the entity."""
    return _scan_fill(df, cols, key, source, position, block_rows, True, True, calendar)


def backfill_global(df: DataFrame, cols: list[str], source: str = "src", position: str = "line_no",
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Fill each null from the next non-null row of the whole table, across entities."""
    b = _blocked(df, position, block_rows, source)
    scan = Scan(None, segment=(source, "_blk"), within=(position,), block=(source, "_blk"))
    out = scan_columns(b, scan, bfill={f"_gb_{c}": c for c in cols}, tag="g")
    return out.withColumns({c: F.col(f"_gb_{c}") for c in cols}).drop(*[f"_gb_{c}" for c in cols], "_blk")


def interpolate_linear(df: DataFrame, cols: list[str], key: str, source: str = "src", position: str = "line_no",
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Fill inner gaps linearly by row position; edges take the nearest value."""
    b = _blocked(df, position, block_rows, source)
    scan = Scan(key, segment=(source, "_blk"), within=(position,), block=(source, "_blk"))
    out = scan_columns(b, scan, interp={f"_ip_{c}": c for c in cols}, tag="p")
    return out.withColumns({c: F.col(f"_ip_{c}") for c in cols}).drop(*[f"_ip_{c}" for c in cols], "_blk")


def masked_median_fill(df: DataFrame, col: str, key: str, mask: Column, donors: Column | None = None,
                       default=0.0, source: str = "src", position: str = "line_no",
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Replace values on ``mask`` rows with the entity median over ``donors`` rows, else ``default``.

    With ``donors`` left out, the median is taken over the masked rows themselves.
    """
    donors = mask if donors is None else donors
    b = _blocked(df.withColumn("_mask", mask).withColumn("_donor", donors), position, block_rows, source)
    med = group_medians(b, key, {"_med": F.when(F.col("_donor"), F.col(col))})
    out = attach_per_key(b, med, key, (source, "_blk"))
    fixed = F.when(F.col("_mask") & F.col(key).isNotNull(),
                   F.coalesce(F.col("_med"), F.lit(default).cast("double"))).otherwise(F.col(col))
    return out.withColumn(col, fixed).drop("_mask", "_donor", "_med", "_blk")


def repair_outliers_median(df: DataFrame, col: str, key: str, lo, hi, default=0.0, **kw) -> DataFrame:
    """Null values outside [lo, hi], refill from the entity median (else ``default``), round to an integer."""
    ranged = df.withColumn(col, F.when(F.col(col).between(lo, hi), F.col(col)))
    filled = median_fill(ranged, [col], key, default, **kw)
    return filled.withColumn(col, F.rint(F.col(col)).try_cast("long"))


def repair_outliers_carry(df: DataFrame, col: str, key: str, lo, hi, calendar: Column | None = None,
                          default=0.0, **kw) -> DataFrame:
    """Null values outside [lo, hi], carry neighbouring values in (forward, then back), else ``default``."""
    ranged = df.withColumn(col, F.when(F.col(col).between(lo, hi), F.col(col)))
    filled = fill_both_ways(ranged, [col], key, calendar=calendar, **kw)
    return filled.withColumn(col, F.when(F.col(key).isNotNull(),
                                         F.coalesce(F.col(col), F.lit(default)).cast("long")))
