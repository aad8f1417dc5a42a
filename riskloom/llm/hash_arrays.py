"""Totals per 64-bit hash, aggregated by Spark into sorted arrays that workers memory-map.

Each hash is reduced to a shard ID and a 48-bit key within that shard. A shard stores the low 32
bits in key order, a bucket directory over the high 16 bits, and dictionary-encoded rows of totals.
This takes about six bytes per entry. Shard size is bounded, so the false positive rate is about
one in 100 million lookups regardless of table size.

Shards are small so that many tasks can aggregate them with little memory. They are then compacted
into large files, each searched as a whole, so lookup cost scales with the number of hashes rather
than the number of shards.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.llm.batches import Columns
from riskloom.llm.frames import releasing_shuffles
from riskloom.sources import files
from riskloom.sources.scratch import temporary_location

MAX_SHARDS = 2**16 - 1
SHARDS_PER_FILE = 256
PARTIAL_TOTALS_SCHEMA = "shard int, keys binary, totals binary"

_SHARD_SHIFT = np.uint64(48)
_BUCKET_SHIFT = np.uint64(32)
_N_BUCKETS = 2**16

# Keys per vectorized binary search, small enough for the working set to fit in the CPU cache.
_KEY_BATCH_SIZE = 8_192

# Shard layout fields: file index, byte offsets of the four sections, and dictionary code size.
# Empty shards are not stored in any file.
_FILE, _SECTIONS, _CODE_BYTES = 0, slice(1, 5), 5
_NO_FILE = -1
_CODE_MASKS = np.array([256**n - 1 for n in range(5)], np.uint32)


def _hashes_to_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Reduce hashes modulo the key space size. NumPy division is much faster than ``%``."""
    n_keys = np.uint64(n_shards) << _SHARD_SHIFT
    return hashes - hashes // n_keys * n_keys


def _bucket_index(keys: np.ndarray) -> np.ndarray:
    return (keys >> _BUCKET_SHIFT).view(np.int64) & (_N_BUCKETS - 1)


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))


def _sum_by_key(
    keys: np.ndarray, columns: np.ndarray, dtype: type
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys and a row of column sums for each key."""
    order = np.argsort(keys)
    keys = keys.take(order)
    is_first = np.append(True, keys[1:] != keys[:-1])
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_first) - 1
    sums = np.array([np.bincount(group_ids, column) for column in columns], dtype)
    return keys.compress(is_first), np.ascontiguousarray(sums.T)


def compute_partial_totals(
    hashes: np.ndarray, columns: np.ndarray, n_shards: int
) -> Columns:
    """Sum a task's columns by hash and return one ``PARTIAL_TOTALS_SCHEMA`` row per shard."""
    keys, sums = _sum_by_key(_hashes_to_keys(hashes, n_shards), columns, np.float32)
    shards = (keys >> _SHARD_SHIFT).astype(np.int32)
    starts = _find_run_starts(shards)
    shard_slices = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        "shard": shards[starts],
        "keys": [compress(keys[shard_slice].tobytes()) for shard_slice in shard_slices],
        "totals": [
            compress(sums[shard_slice].tobytes()) for shard_slice in shard_slices
        ],
    }


def _decompress_blocks(blocks: pa.ChunkedArray, dtype: type) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(decompress(block.as_py()) for block in blocks), dtype)


def _encode_shard(keys: np.ndarray, totals: np.ndarray) -> tuple[list[bytes], int]:
    """Serialize a shard, returning its sections and the dictionary code size in bytes.

    The sections are the bucket directory, key remainders, dictionary codes and distinct rows. Each
    is padded to a multiple of the row size to preserve alignment when shards are concatenated.
    """
    row_bytes = totals.itemsize * totals.shape[1]
    rows = pa.Array.from_buffers(
        pa.binary(row_bytes), len(totals), [None, pa.py_buffer(totals)]
    )
    encoded = rows.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    sections = [
        np.searchsorted(_bucket_index(keys), np.arange(_N_BUCKETS + 1))
        .astype(np.uint32)
        .tobytes(),
        keys.astype(np.uint32).tobytes(),
        codes.tobytes(),
        b"".join(encoded.dictionary.to_pylist()),
    ]
    return [
        section + bytes(-len(section) % row_bytes) for section in sections
    ], codes.itemsize


def _lookup_keys(
    buffer: np.ndarray, keys: np.ndarray, layout: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Binary-search a file buffer using each key's shard layout and return a mask of keys found.

    Matching rows are copied to ``out``. The rows for missing keys contain arbitrary values.
    """
    directory_offset, remainders_offset, codes_offset, rows_offset = layout[_SECTIONS]
    words = buffer.view(np.uint32)
    targets = keys.astype(np.uint32)
    bucket = (directory_offset >> 2) + _bucket_index(keys)
    base = remainders_offset >> 2
    entry_idx = words.take(bucket)
    n_remaining = words[1:].take(bucket) - entry_idx
    for _ in range((int(n_remaining.max()) - 1).bit_length()):
        half = n_remaining >> 1
        n_remaining -= half
        entry_idx += half * (words.take(base + (entry_idx + half)) <= targets)
    unaligned_words = np.ndarray(len(buffer) - 3, "<u4", buffer, strides=1)
    code_bytes = layout[_CODE_BYTES]
    codes = unaligned_words[codes_offset + entry_idx * code_bytes] & _CODE_MASKS.take(
        code_bytes
    )
    totals = buffer.view(np.float64).reshape(-1, out.shape[1])
    totals.take(rows_offset // totals.strides[0] + codes, axis=0, out=out, mode="clip")
    return (n_remaining > 0) & (words.take(base + entry_idx) == targets)


class ShardedHashTable:
    """File-backed hash table. Workers memory-map each file lazily and share its pages."""

    def __init__(
        self, folder: str, file_names: list[str], layout: np.ndarray, width: int
    ):
        self.folder, self.file_names = folder, file_names
        self.layout, self.width = layout, width
        self._mapped = {}

    def __getstate__(self) -> dict:
        return vars(self) | {"_mapped": {}}

    def _file(self, file_id: int) -> np.ndarray:
        if file_id not in self._mapped:
            local_dir = self.folder.removeprefix("file:")
            if local_dir == self.folder:
                local_dir = SparkFiles.get(PurePosixPath(self.folder).name)
            with pa.memory_map(f"{local_dir}/{self.file_names[file_id]}") as file:
                self._mapped[file_id] = np.frombuffer(file.read_buffer(), np.uint8)
        return self._mapped[file_id]

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return a row of totals for each hash, or zeros if the hash is not found."""
        keys = _hashes_to_keys(hashes, self.layout.shape[1])
        shards = (keys >> _SHARD_SHIFT).astype(np.uint16)
        order = np.argsort(shards, kind="stable")
        keys = keys.take(order)
        shards = shards.take(order).astype(np.intp)
        file_ids = self.layout[_FILE].take(shards)
        file_boundaries = np.flatnonzero(file_ids[1:] != file_ids[:-1]) + 1
        starts = np.union1d(file_boundaries, np.arange(0, len(keys), _KEY_BATCH_SIZE))
        rows = np.empty((len(keys) + 1, self.width))
        found = np.zeros(len(keys), bool)
        for start, stop in pairwise([*starts, len(keys)]):
            if file_ids[start] != _NO_FILE:
                buffer = self._file(file_ids[start])
                batch = slice(start, stop)
                layout = self.layout.take(shards[batch], axis=1)
                found[batch] = _lookup_keys(
                    buffer, keys[batch], layout, rows[1:][batch]
                )
        rows[0], row_indices = 0, np.empty_like(order)
        row_indices[order] = np.arange(1, len(rows)) * found
        return rows.take(row_indices, axis=0)


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    if location.startswith("file:"):
        return LocalFileSystem(), location.removeprefix("file:")
    return FileSystem.from_uri(location.replace("s3a://", "s3://"))


def _write_unique_file(output_dir: str, chunks: Iterable[bytes]) -> str:
    """Write a file with a name that is unique across task attempts, and return the name."""
    (file_system, path), name = (
        _resolve_file_system(output_dir),
        f"{uuid.uuid4().hex}.bin",
    )
    with file_system.open_output_stream(f"{path}/{name}") as sink:
        for chunk in chunks:
            sink.write(chunk)
    return name


def _read_files(input_dir: str, file_names: Iterable[str]) -> Iterator[bytes]:
    file_system, path = _resolve_file_system(input_dir)
    for name in file_names:
        with file_system.open_input_file(f"{path}/{name}") as source:
            yield source.read()


def _compact_shards(
    spark: SparkSession,
    groups: Sequence[Sequence[Row]],
    input_dir: str,
    output_dir: str,
) -> list[str]:
    """Compact each shard group into one file, one task per group, and return the file names."""
    file_names = [[shard.name for shard in group] for group in groups]

    def compact_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id in batch["id"].to_pylist():
                name = _write_unique_file(
                    output_dir, _read_files(input_dir, file_names[group_id])
                )
                yield pa.record_batch({"id": [group_id], "name": [name]})

    tasks = spark.range(0, len(groups), numPartitions=max(len(groups), 1))
    return [
        row.name
        for row in sorted(
            tasks.mapInArrow(compact_groups, "id long, name string").collect()
        )
    ]


def _build_shard_layout(groups: Sequence[Sequence[Row]], n_shards: int) -> np.ndarray:
    """Build the layout matrix for the compacted files, with one column per shard."""
    layout = np.full((_CODE_BYTES + 1, n_shards), _NO_FILE, np.int64)
    for file_id, group in enumerate(groups):
        end = 0
        for shard in group:
            *starts, end = np.cumsum([end, *shard.sizes])
            layout[:, shard.number] = file_id, *starts, shard.code_bytes
    return layout


def write_hash_table(
    partial_totals: DataFrame,
    location: str,
    n_shards: int,
    width: int,
    summarize: Callable[[np.ndarray], np.ndarray],
    shards_per_file: int = SHARDS_PER_FILE,
) -> tuple[ShardedHashTable, np.ndarray]:
    """Aggregate partial totals, round them to integers and write them as a sharded hash table.

    Returns the table and the sum of the per-shard summaries.

    Each task attempt writes its own file and only successful attempts are recorded, so retries and
    speculative execution are safe. A location that is not mounted on the executors is distributed
    with ``addFile``, so its basename must be unique within the application.
    """
    spark = partial_totals.sparkSession
    output_dir = files.qualified(spark, location)
    manifest_schema = "number long, name string, sizes array<long>, code_bytes long, summary array<long>"

    def write_shard(blocks: pa.Table) -> pa.Table:
        columns = _decompress_blocks(blocks["totals"], np.float32).reshape(-1, width).T
        keys, totals = _sum_by_key(
            _decompress_blocks(blocks["keys"], np.uint64), columns, np.float64
        )
        sections, code_bytes = _encode_shard(keys, np.rint(totals, out=totals))
        entry = {
            "number": blocks["shard"][0].as_py(),
            "name": _write_unique_file(staging_dir, sections),
            "sizes": [len(section) for section in sections],
            "code_bytes": code_bytes,
            "summary": summarize(totals),
        }
        return pa.Table.from_pylist([entry])

    with temporary_location(spark) as staging_dir:
        for directory in (staging_dir, output_dir):
            files.create_text(spark, f"{directory}/_STARTED", "")
        with releasing_shuffles(spark):
            manifest = sorted(
                partial_totals.groupBy("shard")
                .applyInArrow(write_shard, manifest_schema)
                .collect()
            )
        group_starts = range(0, len(manifest), shards_per_file)
        groups = [manifest[start : start + shards_per_file] for start in group_starts]
        file_names = _compact_shards(spark, groups, staging_dir, output_dir)
    if not output_dir.startswith("file:"):
        spark.sparkContext.addFile(output_dir, recursive=True)
    summary = sum(
        (np.array(row.summary) for row in manifest), summarize(np.zeros((0, width)))
    )
    return (
        ShardedHashTable(
            output_dir, file_names, _build_shard_layout(groups, n_shards), width
        ),
        summary,
    )
