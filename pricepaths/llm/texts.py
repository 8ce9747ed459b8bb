"""Helpers shared by the corpus operators: text columns handed to Python in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def utf8(text: Column | str) -> Column:
    """The text as UTF-8 bytes, which Python tasks read without decoding."""
    return (F.col(text) if isinstance(text, str) else text).cast("string").cast("binary")


def per_batch(
    make: Callable[[], Callable[[list[bytes | None]], Iterable[tuple]]],
    schema: T.StructType,
    chunk_bytes: int = 4 << 20,
) -> Callable[[Column], Column]:
    """A column function that computes one struct per text, several texts at a time.

    ``make`` runs once per task and returns the function that maps a list of
    texts to one tuple per text.  Texts reach it in runs of about
    ``chunk_bytes``, so working memory does not depend on the Arrow batch
    size; a longer text forms a run of its own.
    """
    arrow = to_arrow_type(schema)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = make()
        for batch in batches:
            rows: list[tuple] = []
            for texts in _runs(batch, chunk_bytes):
                rows.extend(compute(texts))
            yield pa.array([dict(zip(names, row)) for row in rows], type=arrow)

    # Marked nondeterministic so that a filter on the result does not make
    # Spark evaluate the function a second time below the projection.
    return F.arrow_udf(run, schema).asNondeterministic()


def _runs(batch: pa.Array, chunk_bytes: int) -> Iterator[list[bytes | None]]:
    texts: list[bytes | None] = []
    size = 0
    for value in batch:
        data = value.as_py()
        texts.append(data)
        size += len(data or b"")
        if size >= chunk_bytes:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def text_parts(text: bytes, size: int = 4 << 20) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes, cut only before spaces."""
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + size) if start + size < len(text) else -1
        stop = len(text) if stop < 0 else stop
        yield text[start:stop]
        start = stop


def int_lists(arrays: Sequence[np.ndarray]) -> pa.Array:
    """An Arrow list column of whole numbers without going through Python objects."""
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if len(arrays) else np.zeros(0)
    kind = pa.list_(pa.field("element", pa.int32(), nullable=False))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int32)), type=kind)


def unit_interval(*keys: Column | int) -> Column:
    """A repeatable number strictly between 0 and 1, drawn from the keys."""
    bits = F.xxhash64(*[F.lit(k) if isinstance(k, int) else k for k in keys])
    return (F.shiftrightunsigned(bits, 12).cast("double") + 0.5) / float(1 << 52)


def empty_like(df: DataFrame) -> bool:
    """Whether ``df`` has no rows; reads at most one."""
    return df.isEmpty()
