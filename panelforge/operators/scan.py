"""Ordered scans per entity: forward fill, backward fill, row number, interpolation.

A scan walks each entity's rows in a total order.  The order is split into a
*segment* (coarse, e.g. source and arrival block, or month, source and block)
and a *within* part (fine, e.g. the line number).  Each scan runs in three
bounded steps:

1. local windows over (key, segment), ordered by the within part;
2. one summary row per (key, segment): row count, last and first non-null;
3. carries across segments: a window over the small summary table, ordered
   by segment, hands each segment the value from before or after it.

Carries are joined back on (key, block).  When the segment is finer than
the block (calendar order inside an arrival block), the carries of one
block are packed into an array keyed by the extra segment columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.blocks import join_context


@dataclass(frozen=True)
class Scan:
    """Where and in which order a scan runs.

    key: entity column, or None to scan the whole table as one sequence.
    segment: coarse order columns; (key, segment) groups must stay bounded.
    within: fine order columns inside a segment.
    block: the join columns of context tables; a subset of ``segment``.
    null_group: rows with a null key form one entity (else they get null).
    """

    key: str | None
    segment: tuple[str, ...] = ("src", "_blk")
    within: tuple[str, ...] = ("line_no",)
    block: tuple[str, ...] = ("src", "_blk")
    null_group: bool = False

    @property
    def keys(self) -> list[str]:
        return [self.key] if self.key is not None else []

    @property
    def extra(self) -> tuple[str, ...]:
        return tuple(s for s in self.segment if s not in self.block)


def _win(cols, order) -> Window:
    w = Window.partitionBy(*cols) if cols else Window
    return w.orderBy(*order)


class ScanRequest:
    """The columns one scan produces, and the temporary names it uses.

    ffill:  {out: col} last non-null value at or before the row.
    bfill:  {out: col} first non-null value at or after the row.
    rownum: out name for the 1-based position of the row in its entity.
    interp: {out: col} linear interpolation by position between the nearest
            non-null values before and after; edges take the nearest value.
    tag:    prefix of temporary columns, unique per scan in one plan.
    """

    def __init__(self, scan: Scan, ffill=None, bfill=None, rownum=None, interp=None, tag: str = "s"):
        self.scan = scan
        self.ffill = dict(ffill or {})
        self.bfill = dict(bfill or {})
        self.rownum = rownum
        self.interp = dict(interp or {})
        self.t = f"_{tag}"

    def n(self, name: str) -> str:
        return f"{self.t}{name}"

    @property
    def need_pos(self) -> bool:
        return bool(self.interp) or self.rownum is not None


def scan_local(df: DataFrame, r: ScanRequest) -> DataFrame:
    """Step 1: bounded local windows per (key, segment)."""
    scan = r.scan
    part = scan.keys + list(scan.segment)
    asc = [F.col(c).asc() for c in scan.within]
    desc = [F.col(c).desc() for c in scan.within]
    wf = _win(part, asc).rowsBetween(Window.unboundedPreceding, 0)
    wb = _win(part, desc).rowsBetween(Window.unboundedPreceding, 0)
    local = df
    if r.need_pos:
        local = local.withColumn(r.n("lr"), F.row_number().over(_win(part, asc)))
    cols = {}
    for out, c in r.ffill.items():
        cols[r.n(f"lf_{out}")] = F.last(c, True).over(wf)
    for out, c in r.bfill.items():
        cols[r.n(f"lb_{out}")] = F.last(c, True).over(wb)
    for out, c in r.interp.items():
        point = F.when(F.col(c).isNotNull(),
                       F.struct(F.col(r.n("lr")).alias("p"), F.col(c).cast("double").alias("v")))
        cols[r.n(f"lp_{out}")] = F.last(point, True).over(wf)
        cols[r.n(f"ln_{out}")] = F.last(point, True).over(wb)
    return local.withColumns(cols) if cols else local


def scan_context(local: DataFrame, r: ScanRequest) -> DataFrame:
    """Steps 2-3: per-segment summary and carries, keyed by (key, block)."""
    scan = r.scan
    keys, seg = scan.keys, list(scan.segment)
    order_key = F.struct(*[F.col(c) for c in scan.within])
    source = local if scan.null_group or scan.key is None else local.where(F.col(scan.key).isNotNull())
    aggs = [F.count(F.lit(1)).alias(r.n("cnt"))]
    for out, c in r.ffill.items():
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(r.n(f"sl_{out}")))
    for out, c in r.bfill.items():
        aggs.append(F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(r.n(f"sf_{out}")))
    for out, c in r.interp.items():
        point = F.struct(F.col(r.n("lr")).alias("p"), F.col(c).cast("double").alias("v"))
        live = F.when(F.col(c).isNotNull(), F.col(r.n("lr")))
        aggs.append(F.max_by(point, live).alias(r.n(f"sl_{out}")))
        aggs.append(F.min_by(point, live).alias(r.n(f"sf_{out}")))
    summary = source.groupBy(*keys, *seg).agg(*aggs)

    wpre = _win(keys, [F.col(c).asc() for c in seg]).rowsBetween(Window.unboundedPreceding, -1)
    wpost = _win(keys, [F.col(c).desc() for c in seg]).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    off = r.n("off")
    if r.need_pos:
        summary = summary.withColumn(off, F.coalesce(F.sum(r.n("cnt")).over(wpre), F.lit(0)))
        carry_cols.append(off)
    carries = {}
    for out in r.ffill:
        carries[r.n(f"cf_{out}")] = F.last(r.n(f"sl_{out}"), True).over(wpre)
    for out in r.bfill:
        carries[r.n(f"cb_{out}")] = F.last(r.n(f"sf_{out}"), True).over(wpost)
    for out in r.interp:
        last_pt, first_pt = F.col(r.n(f"sl_{out}")), F.col(r.n(f"sf_{out}"))
        g_last = F.when(last_pt.isNotNull(), F.struct((F.col(off) + last_pt.p).alias("p"), last_pt.v.alias("v")))
        g_first = F.when(first_pt.isNotNull(), F.struct((F.col(off) + first_pt.p).alias("p"), first_pt.v.alias("v")))
        carries[r.n(f"cp_{out}")] = F.last(g_last, True).over(wpre)
        carries[r.n(f"cn_{out}")] = F.last(g_first, True).over(wpost)
    if carries:
        summary = summary.withColumns(carries)
    carry_cols += list(carries)
    block = list(scan.block)
    if scan.extra:
        packed = F.collect_list(F.struct(*[F.col(c) for c in scan.extra], *[F.col(c) for c in carry_cols]))
        return summary.groupBy(*keys, *block).agg(packed.alias(r.n("pk")))
    return summary.select(*keys, *block, *carry_cols)


def _carry_names(r: ScanRequest) -> list[str]:
    names = [r.n("off")] if r.need_pos else []
    names += [r.n(f"cf_{o}") for o in r.ffill] + [r.n(f"cb_{o}") for o in r.bfill]
    for o in r.interp:
        names += [r.n(f"cp_{o}"), r.n(f"cn_{o}")]
    return names


def scan_unpack(joined: DataFrame, r: ScanRequest) -> DataFrame:
    """Pick the row's own entry from packed carries (segments finer than blocks)."""
    scan = r.scan
    if not scan.extra:
        return joined

    def match(x):
        cond = None
        for c in scan.extra:
            term = x[c].eqNullSafe(F.col(c))
            cond = term if cond is None else cond & term
        return cond

    pe = r.n("pe")
    joined = joined.withColumn(pe, F.element_at(F.filter(r.n("pk"), match), 1))
    return joined.withColumns({c: F.col(pe)[c] for c in _carry_names(r)}).drop(r.n("pk"), pe)


def scan_finish(joined: DataFrame, r: ScanRequest) -> DataFrame:
    """Combine local windows with joined carries into the output columns."""
    scan = r.scan
    joined = scan_unpack(joined, r)
    outs: dict[str, Column] = {}
    for out in r.ffill:
        outs[out] = F.coalesce(F.col(r.n(f"lf_{out}")), F.col(r.n(f"cf_{out}")))
    for out in r.bfill:
        outs[out] = F.coalesce(F.col(r.n(f"lb_{out}")), F.col(r.n(f"cb_{out}")))
    off = F.coalesce(F.col(r.n("off")), F.lit(0)) if r.need_pos else None
    if r.rownum is not None:
        outs[r.rownum] = (off + F.col(r.n("lr"))).cast("long")
    for out, c in r.interp.items():
        lp, ln = F.col(r.n(f"lp_{out}")), F.col(r.n(f"ln_{out}"))
        a = F.when(lp.isNotNull(), F.struct((off + lp.p).alias("p"), lp.v.alias("v"))).otherwise(F.col(r.n(f"cp_{out}")))
        b = F.when(ln.isNotNull(), F.struct((off + ln.p).alias("p"), ln.v.alias("v"))).otherwise(F.col(r.n(f"cn_{out}")))
        p = off + F.col(r.n("lr"))
        outs[out] = (F.when(F.col(c).isNotNull(), F.col(c).cast("double"))
                     .when(a.isNotNull() & b.isNotNull(), (b.v - a.v) / (b.p - a.p) * (p - a.p) + a.v)
                     .otherwise(F.coalesce(a.v, b.v)))
    if scan.key is not None and not scan.null_group:
        outs = {k: F.when(F.col(scan.key).isNotNull(), v) for k, v in outs.items()}
    temp = [c for c in joined.columns if c.startswith(r.t) and c not in outs]
    return joined.withColumns(outs).drop(*temp)


def scan_within(df: DataFrame, r: ScanRequest) -> DataFrame:
    """A scan of entities that each fit into one window (no segment columns): nothing is carried in."""
    return scan_finish(scan_local(df, r).withColumns({c: F.lit(None) for c in _carry_names(r)}), r)


def merge_contexts(contexts: list[DataFrame], keys: list[str]) -> DataFrame:
    """Full-outer merge of context tables that share their (key, block) columns."""
    out = contexts[0]
    for ctx in contexts[1:]:
        out = out.join(ctx, keys, "full")
    return out


def scan_apply(local: DataFrame, ctx: DataFrame, r: ScanRequest) -> DataFrame:
    """Join the carries onto the rows and combine them with the local windows."""
    joined = join_context(local, ctx, r.scan.key, tuple(r.scan.block), null_safe=r.scan.null_group)
    return scan_finish(joined, r)


def scan_columns(df: DataFrame, scan: Scan, ffill: dict[str, str] | None = None,
                 bfill: dict[str, str] | None = None, rownum: str | None = None,
                 interp: dict[str, str] | None = None, tag: str = "s") -> DataFrame:
    """Add scan results as new columns (see ``ScanRequest`` for the kinds)."""
    r = ScanRequest(scan, ffill, bfill, rownum, interp, tag)
    local = scan_local(df, r)
    return scan_apply(local, scan_context(local, r), r)
