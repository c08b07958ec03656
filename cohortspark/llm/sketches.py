"""Probabilistic sketches for detecting 64-bit keys that may occur in more than one document.

False positives are possible but false negatives are not, so only candidate keys need exact
grouping. A sketch is sized from the corpus and sharded by key. Each partition builds sparse partial
sketches of its keys, which are shuffled by shard and merged on the executors.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.documents import ROW_KEY, select_keyed_texts, join_result_column
from cohortspark.llm.tasks import batch_rows, map_rows, iter_rows
from cohortspark.runtime import materialize

# One odd multiplier per hash function, used to map a key to a cell.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64
)
# Gives a false positive rate of about 1% with three hash functions.
CELLS_PER_KEY = 12
MAX_SHARD_CELLS = 1 << 25
KEYS_PER_PART = 1 << 18
MAX_BROADCAST_BYTES = 32 << 20

KeyExtractor = Callable[[bytes], np.ndarray]
ScreenedRows = Iterator[tuple[int, int, bytes, np.ndarray]]


@dataclass(frozen=True)
class Sketch(ABC):
    """Sketch layout: ``shards`` shards of ``width`` cells, with each key mapped to one shard."""

    shards: int
    width: int
    part_schema: ClassVar[str]

    @classmethod
    def sized(cls, spark: SparkSession, expected_keys: int) -> "Sketch":
        """Create a sketch sized for ``expected_keys`` at a constant false positive rate."""
        num_cells = max(expected_keys, 1) * CELLS_PER_KEY
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_shards = max(4 * num_partitions, math.ceil(num_cells / MAX_SHARD_CELLS))
        width_alignment = 8 * len(HASH_MULTIPLIERS)
        return cls(
            num_shards,
            width_alignment * math.ceil(num_cells / num_shards / width_alignment),
        )

    @property
    def bitmap_bytes(self) -> int:
        return self.shards * self.width // 8

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's global cell indices, with one row per hash function."""
        hashes = (
            HASH_MULTIPLIERS[:, None] * keys.view(np.uint64) >> np.uint64(32)
        ).view(np.int64)
        return keys % self.shards * self.width + self._place(hashes)

    @abstractmethod
    def part(self, keys: np.ndarray) -> pa.RecordBatch:
        """Build a sparse partial sketch of ``keys``, with one row per non-empty shard."""

    @abstractmethod
    def merge(self, parts: Iterable[pa.RecordBatch]) -> np.ndarray:
        """Merge one shard's partial sketches into a mask of the cells hit more than once."""

    @abstractmethod
    def _place(self, hashes: np.ndarray) -> np.ndarray:
        """Map 32-bit hashes to shard-local cell indices, with one row per hash function."""

    def _per_shard(
        self, shards: np.ndarray, cells: np.ndarray, values: np.ndarray
    ) -> pa.Array:
        offsets = np.append(np.searchsorted(cells, shards * self.width), len(cells))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values.astype(np.int32)
        )


class CountMinSketch(Sketch):
    """One counter row per hash function; a key's minimum counter is an upper bound on its count."""

    part_schema = "shard long, cells array<int>, counts array<int>"

    def part(self, keys: np.ndarray) -> pa.RecordBatch:
        cells, counts = np.unique(self.cells(keys), return_counts=True)
        shards = np.unique(cells // self.width)
        columns = [
            self._per_shard(shards, cells, values)
            for values in (cells % self.width, counts)
        ]
        return pa.record_batch([shards, *columns], ["shard", "cells", "counts"])

    def merge(self, parts: Iterable[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(self.width, np.uint8)
        for batch in parts:
            cells, inverse = np.unique(
                _flatten_to_numpy(batch["cells"]), return_inverse=True
            )
            increments = np.bincount(inverse, _flatten_to_numpy(batch["counts"]))
            counters[cells] = np.minimum(
                counters[cells] + increments, np.iinfo(np.uint8).max
            )
        return counters > 1

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        row_width = self.width // len(hashes)
        return np.arange(len(hashes))[:, None] * row_width + (hashes * row_width >> 32)


class BloomFilterPair(Sketch):
    """Two Bloom filters: one for bits set at least once, and one for bits set at least twice."""

    part_schema = "shard long, once array<int>, twice array<int>"

    def part(self, keys: np.ndarray) -> pa.RecordBatch:
        seen_once, counts = np.unique(self.cells(keys), return_counts=True)
        shards = np.unique(seen_once // self.width)
        filters = (seen_once, seen_once[counts > 1])
        columns = [self._per_shard(shards, bits, bits % self.width) for bits in filters]
        return pa.record_batch([shards, *columns], ["shard", "once", "twice"])

    def merge(self, parts: Iterable[pa.RecordBatch]) -> np.ndarray:
        seen_once, seen_twice = np.zeros((2, self.width), bool)
        for batch in parts:
            bits, counts = np.unique(
                _flatten_to_numpy(batch["once"]), return_counts=True
            )
            seen_twice[bits[seen_once[bits] | (counts > 1)]] = True
            seen_twice[_flatten_to_numpy(batch["twice"])] = True
            seen_once[bits] = True
        return seen_twice

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        return hashes * self.width >> 32


def scan_duplicate_candidates(
    docs: DataFrame,
    sketch: Sketch,
    extract_keys: KeyExtractor,
    process_candidates: Callable[[ScreenedRows], Iterable[tuple]],
    schema: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Sketch the keys of all texts with a non-null id, then process candidates in a second pass.

    Args:
        extract_keys: Returns a text's keys as int64 hashes. Each key is counted once per text.
        process_candidates: Receives ``(doc_id, text_hash, text, candidate key positions)`` for
            every text with at least one candidate key, and yields rows matching ``schema``.
        max_broadcast_bytes: Maximum size of a merged sketch to broadcast. A larger sketch stays
            sharded and the keys are shuffled to it instead, with the same result.
    """
    texts = select_keyed_texts(docs.filter(F.col("doc_id").isNotNull()))
    shards = _build_sketch_shards(texts, sketch, extract_keys)
    if sketch.bitmap_bytes > max_broadcast_bytes:
        candidates = _find_candidates_per_text(texts, sketch, extract_keys, shards)
        # Callers that attach their results with the same join reuse this shuffle of the texts.
        joined, candidates_col = join_result_column(docs, candidates, "suspects")
        candidate_texts = select_keyed_texts(
            joined.filter(F.col(candidates_col).isNotNull()), candidates_col
        )
        return map_rows(
            candidate_texts,
            lambda rows: process_candidates(_locate_candidates(rows, extract_keys)),
            schema,
        )
    bitmap = np.zeros((sketch.shards, sketch.width // 8), np.uint8)
    for shard, shard_bitmap in shards.collect():
        bitmap[shard] = np.frombuffer(shard_bitmap, np.uint8)
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(bitmap.ravel())
    return map_rows(
        texts,
        lambda rows: process_candidates(
            _probe_bitmap(rows, extract_keys, sketch, bitmap_bc.value)
        ),
        schema,
    )


def _build_sketch_shards(
    texts: DataFrame, sketch: Sketch, extract_keys: KeyExtractor
) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffer, buffer_size = [], 0
        for (text,) in iter_rows(batches):
            key_buffer.append(_unique_keys(extract_keys(text)))
            buffer_size += len(key_buffer[-1]) + 1
            if buffer_size >= KEYS_PER_PART:
                yield sketch.part(np.concatenate(key_buffer))
                key_buffer, buffer_size = [], 0
        if key_buffer:
            yield sketch.part(np.concatenate(key_buffer))

    def merge_shard(
        key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_bitmap = np.packbits(sketch.merge(parts), bitorder="little").tobytes()
        yield pa.record_batch({"shard": [key[0].as_py()], "repeated": [shard_bitmap]})

    parts = texts.select("text").mapInArrow(sketch_partition, sketch.part_schema)
    return parts.groupBy("shard").applyInArrow(
        merge_shard, "shard long, repeated binary"
    )


def _find_candidates_per_text(
    texts: DataFrame, sketch: Sketch, extract_keys: KeyExtractor, shards: DataFrame
) -> DataFrame:
    """Collect each text's candidate keys, looking up every distinct key once in its shard."""

    def list_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*row_key, _unique_keys(extract_keys(text)).tolist())
            for *row_key, text in rows
        )

    def probe_shard(shard_keys: pa.Table, shard: pa.Table) -> pa.Table:
        bitmap = np.frombuffer(shard["repeated"][0].as_py(), np.uint8)
        cells = sketch.cells(shard_keys["key"].to_numpy()) % sketch.width
        return shard_keys.select(["key"]).filter(_all_bits_set(bitmap, cells))

    key_lists = materialize(
        map_rows(texts, list_keys, "doc_id long, text_hash long, keys array<long>")
    )
    text_keys = key_lists.select(*ROW_KEY, F.explode("keys").alias("key"))
    distinct_keys = (
        text_keys.select("key")
        .distinct()
        .withColumn("shard", F.pmod("key", F.lit(sketch.shards)))
    )
    cogrouped = distinct_keys.groupBy("shard").cogroup(shards.groupBy("shard"))
    candidate_keys = cogrouped.applyInArrow(probe_shard, "key long")
    matches = text_keys.join(candidate_keys, "key", "left_semi")
    return matches.groupBy(*ROW_KEY).agg(F.collect_set("key").alias("suspects"))


def _probe_bitmap(
    rows: Iterator[tuple],
    extract_keys: KeyExtractor,
    sketch: Sketch,
    bitmap: np.ndarray,
) -> ScreenedRows:
    for batch in batch_rows(rows, max_bytes=1 << 16):
        keys = [extract_keys(text) for *_, text in batch]
        is_candidate = _all_bits_set(bitmap, sketch.cells(np.concatenate(keys)))
        for row, flags in zip(
            batch,
            np.split(is_candidate, np.cumsum([len(text_keys) for text_keys in keys])),
        ):
            if flags.any():
                yield *row, np.flatnonzero(flags)


def _locate_candidates(
    rows: Iterator[tuple], extract_keys: KeyExtractor
) -> ScreenedRows:
    for doc_id, text_hash, text, candidate_keys in rows:
        yield doc_id, text_hash, text, np.flatnonzero(
            np.isin(extract_keys(text), candidate_keys)
        )


def _all_bits_set(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).all(axis=0)


def _unique_keys(keys: np.ndarray) -> np.ndarray:
    """Sort and deduplicate keys without ``np.unique``, whose overhead dominates on small arrays."""
    keys = np.sort(keys)
    return np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])


def _flatten_to_numpy(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy()
