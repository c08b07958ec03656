"""Exact substring deduplication across documents, with a count-min sketch prefilter."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohortspark.llm.documents import ROW_KEY, join_result_column
from cohortspark.llm.expressions import text_or_empty
from cohortspark.llm.sketches import (
    MAX_BROADCAST_BYTES,
    HASH_MULTIPLIERS,
    CountMinSketch,
    ScreenedRows,
    scan_duplicate_candidates,
)
from cohortspark.llm.tasks import with_computed_columns

DIGEST_BYTES = 16
# Size limit of the per-task window cache, which resolves later duplicates without a shuffle.
MAX_CACHED_WINDOWS = 400_000
# Estimate used only to size the sketch.
BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, *, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    The first pass merges per-partition count-min sketches, which give an upper bound on each
    window's document frequency. The second pass groups only the candidate windows, by the SHA-256
    of their words truncated to 128 bits, so no duplicate is missed. Windows are matched against
    the original input, not the text remaining after removal.

    Returns every input row with ``text`` (the remaining words, joined by single spaces),
    ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word positions, ``stop``
    exclusive), overwriting columns with the same names. Null text is treated as empty. Repeats
    within a document are kept, and rows sharing a ``doc_id`` are not deduplicated against each
    other. Rows with a null id are excluded from matching and keep all their words. Texts are never
    truncated, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    repeated_starts = _find_repeated_starts(docs, window, max_broadcast_bytes)
    joined, starts_col = join_result_column(docs, repeated_starts, "starts")
    return with_computed_columns(
        joined,
        partial(map, partial(_remove_windows, window=window)),
        [text_or_empty().cast("binary"), F.col(starts_col)],
        "text string, n_words long, n_removed long,"
        " removed_spans array<struct<start int, stop int>>",
        drop=[starts_col],
    )


def window_keys(text: bytes, window: int) -> np.ndarray:
    """Return each window's sketch key: its minimizer, the smallest hash of its shorter n-grams.

    Identical windows have identical keys, so counts are never underestimated. Adjacent windows
    usually share a key too, which increases sketch capacity about 18x for 50-word windows.
    """
    words = text.split()
    if len(words) < window:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_size = 1
    while ngram_size < _anchor_length(window):
        left = hashes[:-ngram_size]
        hashes = (left ^ left >> np.uint64(29)) * HASH_MULTIPLIERS[0] + hashes[
            ngram_size:
        ]
        ngram_size *= 2
    ngrams_per_window = window - ngram_size + 1
    num_compared = 1
    while num_compared < ngrams_per_window:
        step = min(num_compared, ngrams_per_window - num_compared)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_compared += step
    return hashes.view(np.int64)


def _anchor_length(window: int) -> int:
    """Return the largest power of two up to half a window, so unrelated texts rarely match."""
    return 1 << max(window.bit_length() - 2, 0)


def _find_repeated_starts(
    docs: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    """For each text, find the ``starts`` of windows that also occur under a smaller doc_id."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    windows_per_key = (window - _anchor_length(window) + 2) / 2
    candidates = scan_duplicate_candidates(
        # Sort so each task sees the earliest occurrence first and retries are deterministic.
        docs.sortWithinPartitions("doc_id", "text"),
        CountMinSketch.sized(
            docs.sparkSession, int(total_bytes / BYTES_PER_WORD / windows_per_key)
        ),
        partial(window_keys, window=window),
        partial(_hash_candidate_windows, window=window),
        "doc_id long, text_hash long,"
        " digest array<binary>, start array<int>, more array<array<int>>",
        max_broadcast_bytes,
    )
    occurrences = candidates.select(
        *ROW_KEY, F.inline(F.arrays_zip("digest", "start", "more"))
    )
    is_known_duplicate = F.col("digest").isNull()
    by_digest = Window.partitionBy(
        "digest", F.when(is_known_duplicate, F.col("doc_id"))
    )
    return (
        occurrences.withColumn("earliest", F.min("doc_id").over(by_digest))
        .filter(is_known_duplicate | (F.col("earliest") < F.col("doc_id")))
        .groupBy(*ROW_KEY)
        .agg(
            F.concat(F.collect_set("start"), F.flatten(F.collect_set("more"))).alias(
                "starts"
            )
        )
    )


def _hash_candidate_windows(screened: ScreenedRows, window: int) -> Iterator[tuple]:
    """Hash candidate windows, flagging those this task has already seen under a smaller doc_id.

    This map-side deduplication means each task shuffles a passage or duplicate row roughly once,
    however frequent it is. Each text yields three parallel lists: its distinct digests, the first
    start of each, and any additional starts. The first entry has a null digest and holds the
    starts of the known duplicates as its additional starts.
    """
    min_doc_ids: dict[bytes, int] = {}
    for _, identical_rows in groupby(screened, itemgetter(0, 1)):
        doc_id, text_hash, text, candidate_starts = next(identical_rows)
        if len(min_doc_ids) > MAX_CACHED_WINDOWS:
            min_doc_ids.clear()
        first_starts = {None: None}
        extra_starts = defaultdict(list)
        for start, digest in zip(
            candidate_starts.tolist(), _hash_windows(text, candidate_starts, window)
        ):
            if min_doc_ids.get(digest, doc_id) < doc_id:
                extra_starts[None].append(start)
            elif first_starts.setdefault(digest, start) == start:
                min_doc_ids[digest] = doc_id
            else:
                extra_starts[digest].append(start)
        digests = list(first_starts)
        yield doc_id, text_hash, digests, list(first_starts.values()), list(
            map(extra_starts.get, digests)
        )


def _hash_windows(text: bytes, starts: np.ndarray, window: int) -> list[bytes]:
    padded_text = b" ".join([b"", *text.split(), b""])
    space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
    byte_ranges = zip(
        space_offsets[starts].tolist(), space_offsets[starts + window].tolist()
    )
    return [
        sha256(padded_text[start:stop]).digest()[:DIGEST_BYTES]
        for start, stop in byte_ranges
    ]


def _remove_windows(text: bytes, starts: list[int] | None, window: int) -> tuple:
    words = text.split()
    if not starts:
        return b" ".join(words).decode(errors="replace"), len(words), 0, []
    start_counts = np.zeros(len(words) + window, np.int32)
    start_counts[np.add(starts, window)] = 1
    start_counts = start_counts.cumsum()
    is_removed = start_counts[window:] > start_counts[:-window]
    span_bounds = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).tolist()
    deduped_text = b" ".join(compress(words, (~is_removed).tolist())).decode(
        errors="replace"
    )
    return (
        deduped_text,
        len(words),
        int(is_removed.sum()),
        list(zip(span_bounds[::2], span_bounds[1::2])),
    )
