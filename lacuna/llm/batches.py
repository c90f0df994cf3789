"""Columns that Python computes, batch by batch, next to columns it never touches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def send(df: DataFrame, value) -> Callable[[], object]:
    """Send a value of any class to all tasks; the result gives it there."""
    held = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(held.value)


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts: Python objects take many times the memory of Arrow data."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def of_size(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts whose ``text`` column has at most ``most_bytes``, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first, before = 0, 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(first, last - first)
            first, before = last, int(ends[last - 1])


def with_computed(
    df: DataFrame,
    inputs: list[str],
    added: str,
    prepare: Callable[[], Callable[..., list[tuple]]],
    drop: tuple[str, ...] = (),
    at_once: int = 500,
) -> DataFrame:
    """``df`` with the ``added`` columns (a DDL string), which replace columns of the same name.

    ``prepare`` runs once per task and gives the function that takes lists of
    the ``inputs`` and returns a tuple of the added values for each row, ``at_once`` rows at a time.
    Columns in ``drop`` are inputs only. All others pass through as Arrow
    data, so their values and types stay as they are."""
    from pyspark.sql.pandas.types import to_arrow_schema

    new = StructType.fromDDL(added)
    names = {n.lower() for n in new.names} | {n.lower() for n in drop}
    kept = [f for f in df.schema if f.name.lower() not in names]
    types = list(to_arrow_schema(new).types)
    out, labels = StructType(kept + list(new)), [f.name for f in kept] + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in small(batches, at_once):
            rows = compute(*[batch.column(c).to_pylist() for c in inputs])
            values = list(zip(*rows, strict=True)) or [()] * len(types)
            columns = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + columns, labels)

    return df.mapInArrow(run, out)
