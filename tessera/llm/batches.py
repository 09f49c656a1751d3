"""Running numpy or Python code over whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.shipping import ship_by_value

ship_by_value(__name__)

_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
_PIECE_BYTES = 4 << 20


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about 4 MB, so that working memory stays small."""
    rows = max(1, batch.num_rows * _PIECE_BYTES // max(1, batch.nbytes))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def with_text_columns(docs: DataFrame, compute: Callable[[list[str | None]], Sequence], fields: str, text: str = "text") -> DataFrame:
    """Append columns computed from each whole text.

    ``compute`` takes a list of texts (null: None) and returns one sequence
    of values per field of ``fields`` (a DDL string).  Other columns pass
    through; a column that already has a new column's name is replaced.
    """
    added = T.StructType.fromDDL(fields)
    kept = [c for c in docs.columns if c not in added.names]
    source = docs.select(*[docs[c] for c in kept])
    kinds = [_ARROW[f.dataType.simpleString()] for f in added]
    place = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch):
                values = compute(piece.column(place).to_pylist())
                columns = [pa.array(v, type=kind) for v, kind in zip(values, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*piece.columns, *columns], names=[*kept, *added.names])

    return source.mapInArrow(run, T.StructType([*source.schema.fields, *added.fields]))


def key_runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in the first ``keys`` columns."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if not len(table):
            continue
        columns = [table.column(i).to_numpy() for i in range(keys)]
        edges = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        starts = [0, *edges.tolist()]
        for start, end in zip(starts, starts[1:]):
            yield table.slice(start, end - start)
        held = table.slice(starts[-1])
    if held is not None and len(held):
        yield held
