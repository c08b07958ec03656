"""Track runs of adjacent duplicate pages within a host, across key range boundaries."""

import pickle
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

# Number of distinct pages to compare a page with on each side, in URL order.
MAX_NEIGHBOUR_RUNS = 4


class PageSignature(NamedTuple):
    """Features for comparing pages: heading hash, line hashes and prose characters per line."""

    page_id: int | None
    place: str
    heading: int | None
    lines: Sequence[int]
    prose: Sequence[int]


# A run of duplicates is represented by its first and last page.
DuplicateRun = tuple[PageSignature, PageSignature]
DuplicatePredicate = Callable[[PageSignature, PageSignature], bool]


def extend_runs(
    runs: list[DuplicateRun],
    next_runs: Sequence[DuplicateRun],
    are_copies: DuplicatePredicate,
) -> None:
    """Append ``next_runs`` in place, merging the boundary runs if their adjacent pages are duplicates."""
    if runs and next_runs and are_copies(runs[-1][1], next_runs[0][0]):
        next_runs = [(runs.pop()[0], next_runs[0][1]), *next_runs[1:]]
    runs.extend(next_runs)


def iter_neighbour_runs(
    runs: list[DuplicateRun],
) -> Iterator[tuple[list[DuplicateRun], list[DuplicateRun]]]:
    """Yield each run's preceding and following neighbours, nearest run and nearest endpoint first."""
    return zip(reversed(_lookahead_runs(_reverse_runs(runs))), _lookahead_runs(runs))


def range_edges(
    rows: Iterator[tuple], are_copies: DuplicatePredicate
) -> Iterator[tuple]:
    """Yield the head and tail runs of the first and last host in each key range.

    Only these hosts can span ranges. Expects (key range, host, pickled signature) rows in URL order.
    """
    for key_range, range_rows in groupby(rows, itemgetter(0)):
        first_host, last_host = [], deque(maxlen=1)
        for host, pages in groupby(range_rows, itemgetter(1)):
            runs = []
            for *_, serialized in pages:
                signature = PageSignature(*pickle.loads(serialized))
                extend_runs(runs, [(signature, signature)], are_copies)
            (last_host if first_host else first_host).append(
                (host, _boundary_runs(runs), _boundary_runs(_reverse_runs(runs)))
            )
        for host, head, tail in (*first_host, *last_host):
            yield key_range, host, _serialize_runs(head, tail)


def carry_edges(
    rows: Iterator[tuple], are_copies: DuplicatePredicate
) -> Iterator[tuple]:
    """Yield the runs before and after each key range of a host, including runs that span many ranges.

    Expects the output of ``range_edges``, sorted by host and key range.
    """
    for host, host_rows in groupby(rows, itemgetter(1)):
        key_ranges, heads, tails = zip(
            *(
                (range_id, *deserialize_runs(serialized))
                for range_id, _, serialized in host_rows
            )
        )
        preceding = _propagate_boundary_runs(tails, are_copies)
        following = _propagate_boundary_runs(heads[::-1], are_copies)[::-1]
        for key_range, runs_before, runs_after in zip(key_ranges, preceding, following):
            yield key_range, host, _serialize_runs(
                _reverse_runs(runs_before), runs_after
            )


def deserialize_runs(serialized: bytes) -> list[list[DuplicateRun]]:
    """Deserialize the two run lists in an output row of ``range_edges`` or ``carry_edges``."""
    run_lists = pickle.loads(serialized)
    return [
        [(PageSignature(*first), PageSignature(*last)) for first, last in runs]
        for runs in run_lists
    ]


def _serialize_runs(*run_lists: list[DuplicateRun]) -> bytes:
    return pickle.dumps(
        [[(tuple(first), tuple(last)) for first, last in runs] for runs in run_lists]
    )


def _propagate_boundary_runs(
    boundaries: Sequence[list[DuplicateRun]], are_copies: DuplicatePredicate
) -> list[list[DuplicateRun]]:
    propagated = [[]]
    for boundary in boundaries[:-1]:
        runs = list(boundary)
        extend_runs(runs, propagated[-1], are_copies)
        propagated.append(_boundary_runs(runs))
    return propagated


def _lookahead_runs(runs: list[DuplicateRun]) -> list[list[DuplicateRun]]:
    """For each run, return its last page, the next runs and the first runs after a heading change.

    The last page is included because small edits within a run can add up to a different page. Runs
    after a heading change are included because an article is a duplicate of every page that adds
    comments to it, even though those pages differ from each other and so do not form a run.
    """
    return [
        [
            (runs[i][1],) * 2,
            *(runs[j] for j in _lookahead_indices(i, next_heading_index, len(runs))),
        ]
        for i, next_heading_index in enumerate(_next_heading_indices(runs))
    ]


def _boundary_runs(runs: list[DuplicateRun]) -> list[DuplicateRun]:
    """Return the runs in an earlier page's lookahead, plus the last run, which may be extended."""
    indices = {
        0,
        *_lookahead_indices(0, _next_heading_indices(runs)[0], len(runs)),
        len(runs) - 1,
    }
    return [runs[i] for i in sorted(indices)]


def _lookahead_indices(
    run_index: int, next_heading_index: int, n_runs: int
) -> list[int]:
    indices = {
        *range(run_index + 1, run_index + 1 + MAX_NEIGHBOUR_RUNS),
        *range(next_heading_index, next_heading_index + MAX_NEIGHBOUR_RUNS),
    }
    return sorted(i for i in indices if i < n_runs)


def _next_heading_indices(runs: list[DuplicateRun]) -> list[int]:
    """For each run, return the index of the next run that starts with a different heading."""
    indices = [len(runs)] * len(runs)
    for i in range(len(runs) - 1, 0, -1):
        indices[i - 1] = (
            indices[i] if runs[i - 1][1].heading == runs[i][0].heading else i
        )
    return indices


def _reverse_runs(runs: list[DuplicateRun]) -> list[DuplicateRun]:
    return [(last, first) for first, last in reversed(runs)]
