"""User functions over each entity's whole ordered column.

All rows of an entity come to one task in order and are streamed to the function in
batches, so an entity of any size fits in memory as long as the function keeps only
what it needs.  ``whole`` wraps a plain pandas function that wants the entire column
at once; its task then holds the columns of one entity's rows, so select few.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

Streamed = Callable[[Iterator[pd.Series]], Iterable[pd.Series]]
OUT_ROWS = 10_000


def whole(fn: Callable[[pd.Series], object]) -> Streamed:
    """Let ``fn`` see an entity's entire column; like a pandas group transform, it may return one value for all rows."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        parts = list(batches)
        values = pd.concat(parts, ignore_index=True)
        result = fn(values)
        result = result.reset_index(drop=True) if isinstance(result, pd.Series) else pd.Series([result] * len(values))
        done = 0
        for part in parts:
            yield result[done:done + len(part)]
            done += len(part)
    return run


def _runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Rows cut where the key changes."""
    for batch in batches:
        if batch.num_rows:
            runs, start = pc.run_end_encode(batch.column(key)), 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield name, batch.slice(start, end - start)
                start = end


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, as most entities have few rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= OUT_ROWS:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, rows = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def group_transform(df: DataFrame, key: str, value: str, out: str, fn: Streamed,
                    order: tuple[str, ...] = ("src", "line_no"), out_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Add ``out``: what ``fn`` makes of each entity's values in the given order.

    ``fn`` gets the values of one entity as a stream of pandas Series and yields one
    Series of the same length for each.  Rows with a null key get null and are spread
    over all tasks.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64(*order))
    rows = df.repartition(F.col(key), spread).sortWithinPartitions(key, *order)
    kind = to_arrow_type(out_type)

    def answered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, parts in groupby(_runs(batches, key), lambda part: part[0]):
            waiting: deque[pa.RecordBatch] = deque()

            def values() -> Iterator[pd.Series]:
                for _, part in parts:
                    waiting.append(part)
                    yield part.column(value).to_pandas()
            results = (pd.Series([None] * len(v)) for v in values()) if name is None else fn(values())
            for result in results:
                part = waiting.popleft()
                column = pa.Array.from_pandas(result, type=kind)
                if len(column) != part.num_rows:
                    raise ValueError(f"{len(column)} results for {part.num_rows} rows of {name}")
                yield part.append_column(out, column)
            if waiting or next(parts, None):
                raise ValueError(f"the function ended before the rows of {name}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _gathered(answered(batches))
    return rows.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, out_type)]))
