"""Rows to and from Arrow batches, with ids kept as exact integers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
         "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}


def to_batch(rows: Iterable[tuple], schema: str) -> pa.RecordBatch:
    """A batch of rows in the order of a schema like ``doc_id bigint, text string``."""
    fields = [f.rsplit(" ", 1) for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, TYPES[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
        names=[name for name, _ in fields])


def id_texts(batches: Iterable[pa.RecordBatch], size: int = 500) -> Iterator[tuple[list, list]]:
    """Ids and texts of batches with ``doc_id`` and ``text``, a few hundred at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield part.column("doc_id").to_pylist(), part.column("text").to_pylist()


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``size`` bytes that never part rows with equal values."""
    held, held_size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        last = int(np.searchsorted(values, values[-1]))
        if held_size + batch.nbytes > size and (last or held and held[-1].column(column)[-1].as_py() != values[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, held_size, batch = [], 0, batch.slice(last)
        held.append(batch)
        held_size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)
