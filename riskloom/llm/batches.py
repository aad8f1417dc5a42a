"""Helpers for processing text in size-bounded Arrow chunks, and shared NumPy utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.frames import text_bytes

CHUNK_BYTES = 4 * 1024 * 1024

Columns = Mapping[str, Sequence]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(chunk, texts)`` pairs with about ``chunk_bytes`` of text. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            chunk = batch.slice(start, stop - start)
            yield chunk, chunk["text"].to_pylist()


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Columns],
    schema: str,
    keep: Sequence[Column | str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of UTF-8 texts and append its output to the ``keep`` columns.

    ``func`` returns one value per text for each column in ``schema``. To return a different number
    of rows, it must add a ``text_no`` column with the index of each output row's source text.
    """
    input_df = docs.select(*keep, text_bytes())
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, chunk_bytes):
            result, passthrough = func(texts), chunk.drop_columns("text")
            if "text_no" in result:
                passthrough = passthrough.take(pa.array(result["text_no"], pa.int64()))
            arrays = [
                pa.array(result[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(
                passthrough.columns + arrays,
                passthrough.schema.names + arrow_schema.names,
            )

    return input_df.mapInArrow(
        process_batches, StructType(input_df.schema.fields[:-1] + result_schema.fields)
    )


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine prefix and suffix hashes element-wise into hashes of the full sequences."""
    combined = first * np.uint64(0x9E3779B97F4A7C15)
    combined ^= combined >> np.uint64(32)
    combined += second
    combined *= np.uint64(0xD6E8FEB86659FD93)
    return combined


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
