"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text that one call of a batch function gets at most (a longer text comes alone).
SLICE_BYTES = 1 << 22
#: The same for functions of single texts, whose results don't depend on it; it bounds their memory.
TEXT_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut a batch into runs of rows whose texts fill at most ``max_bytes``, with those texts as
    UTF-8 bytes (None for null)."""
    texts = batch.column(column).cast(pa.binary()).to_pylist()
    begin = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if i > begin and size + n > max_bytes:
            yield batch.slice(begin, i - begin), texts[begin:i]
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield batch.slice(begin), texts[begin:]


def map_texts(
    df: DataFrame,
    text_col: str,
    out: str,
    fields: str,
    fn: Callable[[list[bytes | None]], Sequence[Sequence]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a struct column ``out`` computed from one text column, batch by batch.

    ``fields`` is the struct's DDL; ``fn`` gets a list of texts and returns one sequence of values
    per field.  ``keep`` names the columns to return (default: all).  A column already named
    ``out`` is replaced.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c != out]
    read = list(dict.fromkeys([*keep, text_col]))
    struct = T.StructType.fromDDL(fields)
    source = df.select(*[F.col(f"`{c}`") for c in read])
    schema = T.StructType([*(source.schema[c] for c in keep), T.StructField(out, struct, False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inner = to_arrow_schema(struct)
        for batch in batches:
            for part, texts in slices(batch, text_col, TEXT_BYTES):
                values = [pa.array(v, type=f.type) for v, f in zip(fn(texts), inner, strict=True)]
                made = pa.StructArray.from_arrays(values, fields=list(inner))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), made], names=[*keep, out])

    return source.mapInArrow(run, schema)
