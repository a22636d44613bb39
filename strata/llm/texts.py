"""Run a function over the whole texts of a table, in batches of bounded size.

The functions work on Arrow string arrays, so numpy can see the UTF-8 bytes of
many texts at once. Every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes that one call gets, unless a single text is longer.
BATCH_BYTES = 12_000_000


def add_from_text(docs: DataFrame, fields: T.StructType, compute: Callable[[pa.StringArray], list[pa.Array]],
                  keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``fields`` computed from each text.

    ``compute`` gets an array of texts without nulls (a null text reads as an
    empty one) and returns one array per field. A kept column that has the
    name of a new field gives way to it.
    """
    kept = [c for c in docs.columns if c in keep and c not in fields.names]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text_"))
    schema = T.StructType([*rows.schema.fields[:-1], *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch):
                new = compute(part.column(part.num_columns - 1))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=schema.names)

    return rows.mapInArrow(run, schema)


def by_size(batch: pa.RecordBatch, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose last column, of strings, has at most ``most`` bytes."""
    _, ends = text_bytes(batch.column(batch.num_columns - 1))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts, with the end added."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]
