"""Token counting with a deterministic transducer compiled from a SentencePiece BPE vocabulary.

A token sequence is the BPE encoding of a text if and only if no merge would cross the boundary of
any adjacent pair when that pair is encoded on its own (Berglund and van der Merwe, 2023). This
defines an automaton with one accepting path per text, determinised by subset construction: a state
holds the last token of the text read so far and the partial tokens that could still replace it.
Each transition outputs a token count delta, so the token count of a text is the sum of the deltas
along its path.

A full transition table would need a column for every Unicode character, so transitions are
compiled lazily on first use.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping
from math import inf

import numpy as np
import sentencepiece

SPACE_PIECE = "▁"
START_STATE = 0
CODE_POINT_BITS = 21
TABLE_BITS = 22
CHANGE_BITS = 8
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Above this size, the transition cache is cleared between batches to bound memory usage.
MAX_TRANSITIONS = 1_000_000

# A partial token: the prefix read so far, a bitmask of its candidate tokens, and the number of
# preceding tokens relative to the current count.
Thread = tuple[str, int, int]
State = tuple[str | None, tuple[Thread, ...]]


class Vocabulary:
    """Token adjacency rules. Token sets are represented as bitmasks over the sorted tokens."""

    def __init__(self, ranks: Mapping[str, float]):
        self.tokens = sorted(ranks)
        self._right_edges: dict[str, list[tuple[str, float]]] = {}
        merges, left_edges = [], defaultdict(list)
        for token_id, token in enumerate(self.tokens):
            left_edge, self._right_edges[token] = _boundary_pieces(token, ranks)
            for piece, merge_rank in left_edge:
                left_edges[piece].append((merge_rank, token_id))
            if len(token) > 1:
                merges.append(
                    (left_edge[-2][0], self._right_edges[token][-2][0], ranks[token])
                )
        # Maps (left piece, next character) to each merge's rank and the tokens it rules out.
        self._crossings = defaultdict(list)
        for left, right, rank in merges:
            start, _ = self.starting_with(right)
            blocked_ids = (
                token_id for max_rank, token_id in left_edges[right] if rank <= max_rank
            )
            blocked_mask = sum(1 << (token_id - start) for token_id in blocked_ids)
            self._crossings[left, right[0]].append((rank, start, blocked_mask))

    def starting_with(self, prefix: str) -> tuple[int, int]:
        """Return the half-open range of IDs of the tokens that start with ``prefix``."""
        return bisect_left(self.tokens, prefix), bisect_left(
            self.tokens, prefix + chr(0x10FFFF)
        )

    def followers(self, token: str | None, char: str) -> int:
        """Return a bitmask of the tokens starting with ``char`` that can follow ``token``."""
        start, stop = self.starting_with(char)
        allowed_mask = (1 << (stop - start)) - 1
        for piece, merge_rank in self._right_edges.get(token, ()):
            for rank, offset, blocked_mask in self._crossings.get((piece, char), ()):
                if rank < merge_rank:
                    allowed_mask &= ~(blocked_mask << (offset - start))
        return allowed_mask


class CountingTransducer:
    """Vectorised token-counting transducer that processes a batch of texts at once."""

    def __init__(self, ranks: Mapping[str, float], adds_space: bool = True):
        self._vocabulary = Vocabulary(ranks)
        self._prefix = " " * adds_space
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._transitions: dict[int, int] = {}
        # Allocate the table on the first batch to keep it out of the broadcast.
        self._table_keys = self._table_values = np.empty(0)

    @classmethod
    def from_model(cls, path: str) -> "CountingTransducer":
        """Load a SentencePiece BPE model with byte fallback and no text normalisation.

        Raises:
            ValueError: For any other model, since the token counts would not match.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ranks = {
            model.id_to_piece(piece_id).replace(SPACE_PIECE, " "): -model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        }
        probe = "Aﬁ \t\n  é "
        is_verbatim = (
            model.normalize(probe).replace(SPACE_PIECE, " ").lstrip(" ") == probe
        )
        is_bpe = all(rank.is_integer() for rank in ranks.values())
        if not (is_bpe and is_verbatim and model.is_byte(model.piece_to_id("<0x00>"))):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return cls(ranks, adds_space=model.normalize("a") != "a")

    def symbols(self, text: str) -> str:
        """Convert a text to the transducer's input symbols."""
        return text and self._prefix + text.replace(SPACE_PIECE, " ")

    def begin_batch(self) -> None:
        """Reset the transition cache if it is empty or full. May invalidate all state IDs."""
        if not 0 < len(self._transitions) <= MAX_TRANSITIONS:
            self._states = [(None, ())]
            self._numbers = {self._states[START_STATE]: START_STATE}
            self._transitions = {}
            self._table_keys = np.full(1 << TABLE_BITS, -1, np.int64)
            self._table_values = np.zeros(1 << TABLE_BITS, np.int32)

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the next states and token count deltas in the transition hash table."""
        keys = states.astype(np.int64) << CODE_POINT_BITS | code_points
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - TABLE_BITS)
        ).view(np.int64)
        values = self._table_values.take(slots)
        misses = np.flatnonzero(self._table_keys.take(slots) != keys)
        if len(misses):
            miss_keys = keys[misses]
            values[misses] = [self._transition(key) for key in miss_keys.tolist()]
            miss_slots, idx = np.unique(slots[misses], return_index=True)
            self._table_keys[miss_slots], self._table_values[miss_slots] = (
                miss_keys[idx],
                values[misses[idx]],
            )
        return values >> CHANGE_BITS, values.astype(np.int8)

    def _transition(self, key: int) -> int:
        if (value := self._transitions.get(key)) is None:
            state_id, code_point = divmod(key, 1 << CODE_POINT_BITS)
            state, delta = self._read(self._states[state_id], chr(code_point))
            if (next_id := self._numbers.setdefault(state, len(self._states))) == len(
                self._states
            ):
                self._states.append(state)
            value = self._transitions[key] = next_id << CHANGE_BITS | delta % (
                1 << CHANGE_BITS
            )
        return value

    def _read(self, state: State, char: str) -> tuple[State, int]:
        """Consume one character and return the next state and the token count delta."""
        vocabulary, (last_token, threads) = self._vocabulary, state
        # An out-of-vocabulary character falls back to one token per byte.
        end_token, delta, active = None, len(char.encode()), []
        for prefix, mask, offset in (
            *threads,
            ("", vocabulary.followers(last_token, char), 0),
        ):
            next_prefix = prefix + char
            start, stop = vocabulary.starting_with(next_prefix)
            shift = start - vocabulary.starting_with(prefix or char)[0]
            mask = (mask >> shift) & ((1 << (stop - start)) - 1)
            if mask & 1 and vocabulary.tokens[start] == next_prefix:
                end_token, delta, mask = vocabulary.tokens[start], offset + 1, mask - 1
            if mask:
                active.append((next_prefix, mask, offset))
        return (
            end_token,
            tuple((*thread, offset - delta) for *thread, offset in active),
        ), delta


def _boundary_pieces(token: str, ranks: Mapping[str, float]) -> tuple[list, list]:
    """Return a token's successive leftmost and rightmost pieces, with the rank that merges each."""
    pieces = list(token)
    left = []
    right = []
    prev_rank = -inf
    while len(pieces) > 1:
        pairs = enumerate(zip(pieces, pieces[1:]))
        rank, pos = min(
            (ranks.get(first + second, inf), pos) for pos, (first, second) in pairs
        )
        if not prev_rank <= rank < inf:
            raise ValueError(
                f"The token {token!r} does not form by merges in the order of rank"
            )
        if pos == 0:
            left.append((pieces[0], rank))
        if pos == len(pieces) - 2:
            right.append((pieces[-1], rank))
        pieces[pos : pos + 2], prev_rank = [pieces[pos] + pieces[pos + 1]], rank
    return [*left, (token, inf)], [*right, (token, inf)]
