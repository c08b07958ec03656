"""Cross-document line deduplication, prefiltered by a pair of Bloom filters."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohortspark.llm.documents import ROW_KEY, join_result_column
from cohortspark.llm.expressions import let, text_or_empty, expand_struct
from cohortspark.llm.sketches import (
    MAX_BROADCAST_BYTES,
    BloomFilterPair,
    ScreenedRows,
    scan_duplicate_candidates,
)
from cohortspark.runtime import materialize

KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: str = "largest",
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Deduplicate lines found in at least ``min_documents`` documents, keeping them in only one.

    Lines are split on ``\\n`` and compared by a normalized key: the line with ASCII whitespace
    stripped and A-Z lowercased. Lines with keys shorter than ``min_chars`` code points are always
    kept. ``keep`` selects which document retains the line: the ``"smallest"`` or ``"largest"`` doc_id.

    The first pass builds Bloom filters of the keys seen once and seen twice. Only keys in the second
    filter are shuffled, as text, to get exact document counts and select the document to keep them in.

    Returns every input row with ``text`` (the retained lines), ``n_lines`` (before deduplication)
    and ``n_dropped``, overwriting existing columns with those names. Null or empty text counts as
    one empty line. Rows with the same ``doc_id`` count as one document. Rows with a null id keep all
    their lines and are not counted. Text is never truncated, and empty input returns no rows.
    """
    if min_documents < 2 or keep not in KEEP_AGGREGATES:
        raise ValueError(
            f"min_documents must be at least 2, and keep one of {list(KEEP_AGGREGATES)}"
        )
    lines = F.split(text_or_empty(), "\n")
    line_count = docs.agg(F.sum(F.size(lines))).first()[0] or 0
    bloom_filters = BloomFilterPair.sized(docs.sparkSession, line_count)
    candidates_df = scan_duplicate_candidates(
        docs,
        bloom_filters,
        partial(_hash_line_keys, min_chars=min_chars),
        partial(_emit_candidate_keys, min_chars=min_chars),
        "doc_id long, text_hash long, key binary, numbers array<int>",
        max_broadcast_bytes,
    )
    # Materialize or repartition the shared keys so AQE can split a join skewed by a frequent line.
    if bloom_filters.bitmap_bytes <= max_broadcast_bytes:
        candidates_df = materialize(candidates_df)
        shared_keys_df = materialize(
            _find_shared_keys(candidates_df, min_documents, keep)
        )
    else:
        # The candidate scan shuffles the texts; the final join can only reuse that within one plan.
        shared_keys_df = _find_shared_keys(
            candidates_df, min_documents, keep
        ).repartition("key", "keeper")
    joined_df, line_numbers = join_result_column(
        docs, _find_lines_to_drop(candidates_df, shared_keys_df), "numbers"
    )
    drop_indices = F.coalesce(line_numbers, F.array().cast("array<int>"))
    return expand_struct(
        joined_df, let(lines, lambda doc_lines: _remove_lines(doc_lines, drop_indices))
    ).drop(line_numbers)


def _extract_line_keys(text: bytes, min_chars: int) -> list[tuple[int, bytes]]:
    """Return (zero-based line number, key) for each line long enough to deduplicate."""
    keys = enumerate(map(bytes.strip, text.lower().split(b"\n")))
    return [
        (line_number, key)
        for line_number, key in keys
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
    ]


def _hash_line_keys(text: bytes, min_chars: int) -> np.ndarray:
    hashes = [xxh3_64_intdigest(key) for _, key in _extract_line_keys(text, min_chars)]
    return np.array(hashes, np.uint64).view(np.int64)


def _emit_candidate_keys(screened: ScreenedRows, min_chars: int) -> Iterator[tuple]:
    for doc_id, text_hash, text, candidate_indices in screened:
        keys, line_numbers_by_key = _extract_line_keys(text, min_chars), defaultdict(
            list
        )
        for line_number, key in (keys[i] for i in candidate_indices.tolist()):
            line_numbers_by_key[key].append(line_number)
        yield from (
            (doc_id, text_hash, *entry) for entry in line_numbers_by_key.items()
        )


def _find_shared_keys(
    candidates_df: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Return each ``key`` found in enough documents, with the doc_id that retains it as ``keeper``."""
    # Shuffling by key and doc_id spreads a hot key across all tasks for partial aggregation.
    return (
        candidates_df.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(
            F.count("*").alias("documents"),
            KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
    )


def _find_lines_to_drop(
    candidates_df: DataFrame, shared_keys_df: DataFrame
) -> DataFrame:
    """Return the sorted line ``numbers`` to drop from each text."""
    duplicates_df = candidates_df.join(shared_keys_df, "key").filter(
        F.col("doc_id") != F.col("keeper")
    )
    line_numbers = F.sort_array(F.flatten(F.collect_set("numbers")))
    return duplicates_df.groupBy(*ROW_KEY).agg(line_numbers.alias("numbers"))


def _remove_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices)
    return F.struct(
        F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n").alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(drop_indices).cast("long").alias("n_dropped"),
    )
