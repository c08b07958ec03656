"""Pack documents into training sequences using Karmarkar-Karp multiway differencing."""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.encoding import TOKEN_ID_DTYPE, TextEncoder
from cohortspark.llm.expressions import text_or_empty
from cohortspark.llm.tasks import map_rows, broadcast_helper
from cohortspark.operators.skew import heavy_keys

DOCUMENTS_PER_GROUP = 512
# Groups with more pieces than this (e.g. due to duplicate rows) are packed in multiple batches.
PIECES_PER_BATCH = 1024
SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_shared_piece: int | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and assign every token to exactly one sequence.

    Documents are hashed into small groups, so the result does not depend on partitioning or task
    retries. Each full chunk of ``capacity`` tokens gets its own sequence. The remainders in a group
    are split into pieces of at most ``max_shared_piece`` tokens and bin-packed into shared sequences
    by ``partition_balanced_bins``. The default, half the capacity, leaves about 1% of the space in
    shared sequences unused; the full capacity never splits a remainder and leaves about 6%.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids`` (little-endian uint32),
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive) and ``offset`` (contiguous from 0).
    Other columns are ignored. Null or empty text produces only ``end_id``. Every row is packed,
    including those with a null or duplicate id. Grouping depends on the input partition only when
    thousands of rows share an id, where it acts as a salt to avoid skew. Text is never truncated,
    and empty input returns no rows.
    """
    max_piece_length = (
        math.ceil(capacity / 2) if max_shared_piece is None else max_shared_piece
    )
    if not 1 <= max_piece_length <= capacity:
        raise ValueError("A piece must hold at least one id and fit the capacity")
    encoder = broadcast_helper(docs.sparkSession, TextEncoder(tokenizer_path))
    eos_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def pack_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = encoder.value.encode
        for group_id, group_rows in groupby(rows, itemgetter(0)):
            encoded = (
                (doc_id, encode(text).tobytes() + eos_bytes)
                for _, doc_id, text in group_rows
            )
            sequences = _build_sequences(encoded, capacity, max_piece_length)
            for sequence_id, pieces in enumerate(sequences, group_id << SEQUENCE_BITS):
                offset = 0
                for piece in pieces:
                    yield *piece, sequence_id, offset
                    offset += piece.length

    bucketed_df = docs.select(
        _group(docs).alias("group"),
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return map_rows(
        bucketed_df.repartition("group").sortWithinPartitions(
            "group", "doc_id", "text"
        ),
        pack_groups,
        "doc_id long, start long, length long, ids binary, doc_tokens long,"
        " sequence_id long, offset long",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids``, ``n_tokens`` (before padding) and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    padded_ids = F.rpad(
        ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def partition_balanced_bins(
    sizes: Sequence[int], capacity: int
) -> list[tuple[int, ...]]:
    """Partition items with positive ``sizes`` into balanced bins of at most ``capacity``.

    Starts at the lower bound on the bin count and adds one bin at a time until none overflows.
    """
    if not sizes:
        return []
    if max(sizes) > capacity:
        raise ValueError("An item is larger than the capacity")
    for n_bins in count(math.ceil(sum(sizes) / capacity)):
        partition = _karmarkar_karp(sizes, n_bins)
        if partition[-1][0] <= capacity:
            return [items for _, items in partition]


def _group(docs: DataFrame) -> Column:
    doc_id = F.col("doc_id").cast("long")
    hash_cols = [doc_id, text_or_empty()]
    if skewed_ids := heavy_keys(docs, "doc_id"):
        hash_cols.append(
            F.when(doc_id.isNull() | doc_id.isin(skewed_ids), F.spark_partition_id())
        )
    n_groups = max(math.ceil(docs.count() / DOCUMENTS_PER_GROUP), 1)
    return F.pmod(F.xxhash64(*hash_cols), F.lit(n_groups))


def _karmarkar_karp(
    sizes: Sequence[int], n_bins: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Merge the two most imbalanced partial partitions, fullest bin to emptiest, until one remains.

    A partition stores only its non-empty bins, as (load, items) in ascending order of load.
    """
    heap = [(-size, item, [(size, (item,))]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        # Each side's fullest bins pair with the other's empty bins; only the lightest are combined.
        n_overlap = max(len(first) + len(second) - n_bins, 0)
        merged = first[n_overlap:] + second[n_overlap:]
        for (load, items), (other_load, other_items) in zip(
            first[:n_overlap], reversed(second[:n_overlap])
        ):
            merged.append((load + other_load, items + other_items))
        merged.sort(key=itemgetter(0))
        min_load = merged[0][0] if len(merged) == n_bins else 0
        heapq.heappush(heap, (min_load - merged[-1][0], tiebreaker, merged))
    return heap[0][2]


def _build_sequences(
    documents: Iterable[tuple[int | None, bytes]], capacity: int, max_piece_length: int
) -> Iterator[list[Piece]]:
    pending: list[Piece] = []
    for doc_id, ids in documents:
        for piece in _split_into_pieces(doc_id, ids, capacity, max_piece_length):
            if piece.length == capacity:
                yield [piece]
            else:
                pending.append(piece)
        if len(pending) >= PIECES_PER_BATCH:
            yield from _pack_shared_sequences(pending, capacity)
            pending = []
    yield from _pack_shared_sequences(pending, capacity)


def _pack_shared_sequences(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    for piece_indices in partition_balanced_bins(
        [piece.length for piece in pieces], capacity
    ):
        yield [pieces[i] for i in sorted(piece_indices)]


def _split_into_pieces(
    doc_id: int | None, ids: bytes, capacity: int, max_piece_length: int
) -> Iterator[Piece]:
    itemsize = TOKEN_ID_DTYPE.itemsize
    n_tokens = len(ids) // itemsize
    remainder_start = n_tokens - n_tokens % capacity
    boundaries = [
        *range(0, remainder_start, capacity),
        *range(remainder_start, n_tokens, max_piece_length),
        n_tokens,
    ]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield Piece(
            doc_id,
            start,
            stop - start,
            ids[start * itemsize : stop * itemsize],
            n_tokens,
        )
