"""Pack documents into training sequences, splitting only those longer than one sequence.

Full-length pieces need no packing. Shorter pieces are hash-partitioned into shards, and each shard
is packed by bin completion. Sharding adds less than one extra sequence per several thousand.

Every input row is packed, so duplicate rows are packed separately under the same ``doc_id``. Null
or empty text produces one piece containing only the EOS token.
"""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import Columns, map_texts
from riskloom.llm.bin_completion import bin_completion
from riskloom.llm.frames import checkpoint_to_storage
from riskloom.llm.tokens import TOKEN_TYPE, Encoder

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
PIECES_PER_SHARD = 16_384
STEPS_PER_PIECE = 30


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` and split into ``(doc_id, piece, start, length, ids)``.

    Only a document's first piece can be shorter than ``capacity``. ``ids`` holds little-endian
    unsigned 32-bit integers. The tokenizer file is read on the driver and broadcast.
    """
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(Encoder.load(tokenizer_file))
    )

    def tokenize_batch(texts: list[bytes]) -> Columns:
        encoder = Encoder(*encoder_broadcast.value)
        eos = np.array([eos_id], TOKEN_TYPE)
        rows = []
        for text_no, text in enumerate(texts):
            ids = np.append(encoder.encode(text.decode(errors="replace")), eos)
            boundaries = [
                0,
                *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
            ]
            for piece, (start, stop) in enumerate(pairwise(boundaries)):
                rows.append(
                    (text_no, piece, start, stop - start, ids[start:stop].tobytes())
                )
        return dict(zip(["text_no", "piece", "start", "length", "ids"], zip(*rows)))

    return map_texts(
        docs, tokenize_batch, "piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces within a sequence are contiguous. ``steps_per_piece`` limits the search for a better
    packing than best fit; every piece is placed regardless of this limit.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("sequence_id")
        lengths = shard["length"].to_pylist()
        initial_ids = shard["sequence_id"].to_numpy()
        rows_by_length = defaultdict(list)
        for row, length in enumerate(lengths):
            rows_by_length[length].append(row)
        sequence_ids = np.empty_like(initial_ids)
        offsets = np.empty_like(initial_ids)
        for sizes in bin_completion(lengths, capacity, steps_per_piece * len(lengths)):
            rows = [rows_by_length[size].pop() for size in sizes]
            sequence_ids[rows], offsets[rows] = (
                initial_ids[rows[0]],
                np.cumsum(sizes) - sizes,
            )
        columns = {name: shard[name] for name in shard.column_names if name != "_shard"}
        return pa.table(columns | {"sequence_id": sequence_ids, "offset": offsets})

    initial_assignment = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
    }
    unpacked = checkpoint_to_storage(pieces.withColumns(initial_assignment))
    short_pieces = unpacked.filter(F.col("length") < capacity)
    n_shards = short_pieces.count() // shard_pieces + 1
    sharded = short_pieces.withColumn(
        "_shard", F.pmod(F.xxhash64("sequence_id"), F.lit(n_shards))
    )
    shards = sharded.repartition(n_shards, "_shard").groupBy("_shard")
    packed = shards.applyInArrow(pack_shard, unpacked.schema)
    return packed.unionByName(unpacked.filter(F.col("length") >= capacity))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build ``(sequence_id, n_tokens, doc_ids, offsets, ids)`` from packed pieces with token ids."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )
