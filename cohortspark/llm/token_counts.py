"""Exact token counting with a finite-state transducer, without materializing tokens."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.expressions import text_or_empty
from cohortspark.llm.tasks import broadcast_helper, with_computed_columns
from cohortspark.llm.transducer import START_STATE, CountingTransducer

CHUNK_CHARS = 256
# Transducer state mostly resets at word boundaries, so a short lookback is enough to predict it.
LOOKBACK_CHARS = 24
STATE_BITS = 32


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Count each text's tokens under a SentencePiece BPE model, without adding special tokens.

    The model is loaded on the driver. Returns every input row with ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit``, overwriting columns with the same names. Null text is treated
    as empty and has zero tokens. Rows are counted independently, regardless of id, and texts are
    never truncated. Empty input produces an empty result.
    """
    transducer_bc = broadcast_helper(
        docs.sparkSession, CountingTransducer.from_model(model_path)
    )

    def count_batch(texts: list[str]) -> zip:
        return zip(scan_token_counts(transducer_bc.value, texts).tolist())

    text = text_or_empty()
    with_bytes = docs.withColumn("n_bytes", F.octet_length(text).cast("long"))
    with_counts = with_computed_columns(
        with_bytes, count_batch, [F.make_valid_utf8(text)], "n_tokens long"
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def scan_token_counts(
    transducer: CountingTransducer, texts: Sequence[str], chunk_chars: int = CHUNK_CHARS
) -> np.ndarray:
    """Return the token count of each text.

    Texts are split into chunks, which run speculatively in parallel because their entry states are
    not yet known. Each chunk produces a map from candidate entry states to an exit state and a
    count. A prefix scan then composes each text's maps, doubling the chunks covered at every step.
    """
    transducer.begin_batch()
    chunks = _ChunkedTexts(transducer, texts, chunk_chars)
    entries, exit_states, counts = chunks.state_maps()
    # Each entry points to an entry of the next chunk, or to a sentinel at the end of its text.
    chunk_ids = entries >> STATE_BITS
    sentinel = len(entries)
    successors = np.searchsorted(entries, (chunk_ids + 1) << STATE_BITS | exit_states)
    successors = np.append(
        np.where(chunks.is_last[chunk_ids], sentinel, successors), sentinel
    )
    counts = np.append(counts, 0)
    while (successors != sentinel).any():
        counts = counts + counts[successors]
        successors = successors[successors]
    return counts[
        np.searchsorted(entries, chunks.first_of_text << STATE_BITS | START_STATE)
    ]


class _ChunkedTexts:
    """A batch of texts split into chunks. An entry packs a chunk id and a state into one integer."""

    def __init__(
        self, transducer: CountingTransducer, texts: Sequence[str], chunk_chars: int
    ):
        symbols = [transducer.symbols(text) for text in texts]
        lengths = np.array([len(text) for text in symbols], np.int64)
        chunks_per_text = np.maximum(-(-lengths // chunk_chars), 1)
        text_ids = np.repeat(np.arange(len(texts)), chunks_per_text)
        self.first_of_text = chunks_per_text.cumsum() - chunks_per_text
        self._machine = transducer
        self._code_points = np.frombuffer("".join(symbols).encode("utf-32-le"), "<i4")
        self._before = (
            np.arange(len(text_ids)) - self.first_of_text[text_ids]
        ) * chunk_chars
        self._starts = (lengths.cumsum() - lengths)[text_ids] + self._before
        self._lengths = np.minimum(lengths[text_ids] - self._before, chunk_chars)
        self.is_last = self._before + chunk_chars >= lengths[text_ids]

    def state_maps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted entries, exit states and counts; each exit has an entry in the next chunk."""
        lookback = np.minimum(self._before, LOOKBACK_CHARS)
        predicted_states, _ = self._run(
            self._starts - lookback, lookback, np.full(len(lookback), START_STATE)
        )
        entries = exit_states = counts = np.empty(0, np.int64)
        pending = np.arange(len(predicted_states)) << STATE_BITS | predicted_states
        while len(pending):
            chunk_ids, states = divmod(pending, 1 << STATE_BITS)
            results = pending, *self._run(
                self._starts[chunk_ids], self._lengths[chunk_ids], states
            )
            entries, exit_states, counts = map(
                np.concatenate, zip((entries, exit_states, counts), results)
            )
            next_entries = ((chunk_ids + 1) << STATE_BITS | results[1])[
                ~self.is_last[chunk_ids]
            ]
            missed_entries = np.setdiff1d(next_entries, entries)
            pending = np.setdiff1d(
                _propagate_missed_states(missed_entries, predicted_states), entries
            )
        order = np.argsort(entries)
        return entries[order], exit_states[order], counts[order]

    def _run(
        self, starts: np.ndarray, lengths: np.ndarray, states: np.ndarray
    ) -> tuple:
        """Run all spans in lockstep, sorted longest first so the active spans form a prefix."""
        order = np.argsort(-lengths, kind="stable")
        starts = starts[order]
        states = states[order]
        counts = np.zeros(len(order), np.int64)
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        for offset, num_active in enumerate(active_counts.tolist()):
            code_points = self._code_points[offset:].take(starts[:num_active])
            states[:num_active], deltas = self._machine.step(
                states[:num_active], code_points
            )
            counts[:num_active] += deltas
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]


def _propagate_missed_states(
    missed_entries: np.ndarray, predicted_states: np.ndarray
) -> np.ndarray:
    """Add each missed entry state as a candidate for all chunks with the same predicted state.

    Otherwise, the states in a long run of one character would be discovered one chunk at a time.
    """
    missed_by_prediction = defaultdict(set)
    for chunk_id, state in zip(
        *(array.tolist() for array in divmod(missed_entries, 1 << STATE_BITS))
    ):
        missed_by_prediction[predicted_states[chunk_id]].add(state)
    entries = [
        np.flatnonzero(predicted_states == prediction) << STATE_BITS | state
        for prediction, states in missed_by_prediction.items()
        for state in states
    ]
    return np.concatenate([missed_entries, *entries])
