"""Extract the main text of web pages by diffing each against the nearest URL on the same host."""

import pickle
from array import array
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, dropwhile, groupby
from operator import itemgetter
from os.path import commonprefix
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.expressions import text_or_empty
from cohortspark.llm.html_lines import (
    FURNITURE,
    HEADLINE,
    IN_ARTICLE,
    IN_LINK,
    IN_MAIN,
    INNER_FURNITURE,
    NAMED_AS_CONTENT,
    PageContent,
    parse_content,
)
from cohortspark.llm.key_ranges import key_range_id
from cohortspark.llm.page_runs import (
    MAX_NEIGHBOUR_RUNS,
    PageSignature,
    DuplicateRun,
    carry_edges,
    extend_runs,
    range_edges,
    iter_neighbour_runs,
    deserialize_runs,
)
from cohortspark.llm.tasks import map_rows

# Skips an optional scheme and user info, then captures the host and the path with its query.
URL_PARTS_PATTERN = (
    r"(?s)^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)
# Pages are buffered until the following runs are known; beyond this size they spill to local disk.
WAITING_BYTES = 32 << 20
# Article prose counts as template only if it is in all neighbouring pages, and at least this many.
MIN_SUPPORTING_PAGES = 3
# Maximum length for a line without trailing punctuation to count as a label rather than a sentence.
MAX_LABEL_CHARS = 30
# Minimum number of containers of the same kind for a list to be a possible comment thread.
MIN_THREAD_CONTAINERS = 3
# Boilerplate with the headline and over this many times the other text is treated as a page wrapper.
WRAPPER_RATIO = 10


class Page(NamedTuple):
    url: str | None
    outline: PageSignature
    content: PageContent


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each page's main text by removing lines shared with the nearest page on its host.

    Pages are sorted by host and path. A page's partner is the neighbour with the longest common path
    prefix that is not a duplicate of the same article. Their lines are aligned by longest common
    subsequence, and matching lines are treated as the site template. Markup heuristics then refine
    the result. Prose inside ``<article>`` is kept if only some neighbours quote it. Unshared lines,
    such as rotating ads or user comments, are removed if they are flagged as boilerplate, fall
    outside the page's ``<article>`` or ``<main>``, or look like a banner above the article or a
    comment thread below it. All other prose is kept, regardless of its container. Pages without a
    partner are filtered by markup alone.

    A run of adjacent duplicates counts as one neighbour, regardless of its length. A first pass over
    line hashes finds the run boundaries, so a host can be split across any number of tasks.

    Expects ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row per input
    row: ``page_id``, ``url``, ``text`` (one line per block, character references decoded, whitespace
    collapsed), ``n_chars``, ``partner_id``, ``n_shared_lines`` (removed by the diff) and
    ``n_marked_lines`` (removed by markup heuristics). Null html produces empty text, and a URL
    without a host has no partner. Repeated rows count as duplicates, and ties go to the earlier
    path. Pages are never truncated, but content after an unterminated tag or comment is ignored.
    Empty input returns no rows.
    """
    url = F.make_valid_utf8(text_or_empty("url"))
    host = F.lower(F.regexp_extract(url, URL_PARTS_PATTERN, 1))
    page_id = F.col("page_id").cast("long")
    sort_key = F.concat_ws(
        "\t", host, F.regexp_extract(url, URL_PARTS_PATTERN, 2), page_id
    ).alias("place")
    html = F.make_valid_utf8(text_or_empty("html"))
    key_range = key_range_id(pages.select(sort_key), "place")
    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = pages.select("page_id", "url", "html", sort_key).select(
        key_range,
        host,
        F.xxhash64(html),
        page_id,
        "place",
        F.make_valid_utf8("url"),
        html,
    )
    parsed_df = map_rows(
        keyed_df,
        lambda rows: (
            (*metadata, *parse_content(markup)) for *metadata, markup in rows
        ),
        "key_range int, host string, digest long, page_id long, place string, url string,"
        " title string, lines array<string>, marks binary, boxes array<int>,"
        " kind_of_box array<int>, outer_kind array<int>",
    )
    sorted_df = (
        _collect_boundary_runs(keyed_df, n_partitions)
        .unionByName(parsed_df, allowMissingColumns=True)
        .repartition(n_partitions, "key_range")
        .sortWithinPartitions("key_range", "host", "place", "digest")
        .drop("digest")
    )
    return map_rows(
        sorted_df,
        _extract_range_texts,
        "page_id long, url string, text string, n_chars long, partner_id long,"
        " n_shared_lines int, n_marked_lines int",
    )


def common_subsequence(own: Sequence[Hashable], other: Sequence[Hashable]) -> list[int]:
    """Return the indices in ``own`` of a longest common subsequence (LCS) with ``other``."""
    line_ids = {
        line: line_id for line_id, line in enumerate(set(own).intersection(other))
    }
    indices = [i for i, line in enumerate(own) if line in line_ids]
    own_ids = [line_ids[own[i]] for i in indices]
    other_ids = [line_ids[line] for line in other if line in line_ids]
    if own_ids == other_ids:
        return indices
    prefix_len = len(commonprefix([own_ids, other_ids]))
    suffix_len = len(
        commonprefix([own_ids[prefix_len:][::-1], other_ids[prefix_len:][::-1]])
    )
    trimmed = (
        np.array(ids[prefix_len : len(ids) - suffix_len], np.int32)
        for ids in (own_ids, other_ids)
    )
    aligned = chain(
        range(prefix_len),
        _align(*trimmed, prefix_len),
        range(len(own_ids) - suffix_len, len(own_ids)),
    )
    return [indices[i] for i in aligned]


def _align(first: np.ndarray, second: np.ndarray, offset: int) -> Iterator[int]:
    """Yield LCS indices in ``first`` plus ``offset``, using Hirschberg's linear-space algorithm."""
    if len(first) <= 1 or len(second) == 0 or np.array_equal(first, second):
        yield from (offset + np.flatnonzero(np.isin(first, second))).tolist()
        return
    mid = len(first) // 2
    forward_lengths = _lcs_prefix_lengths(first[:mid], second)
    backward_lengths = _lcs_prefix_lengths(first[: mid - 1 : -1], second[::-1])
    split_index = int(np.argmax(forward_lengths + backward_lengths[::-1]))
    yield from _align(first[:mid], second[:split_index], offset)
    yield from _align(first[mid:], second[split_index:], offset + mid)


def _lcs_prefix_lengths(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``first`` and each prefix of ``second``.

    Uses the bit-vector algorithm of Crochemore et al. (2001): a set bit means that a prefix has the
    same LCS length as the previous one.
    """
    bit_vector = mask = (1 << len(second)) - 1
    for item in first:
        matches = bit_vector & int.from_bytes(
            np.packbits(second == item, bitorder="little"), "little"
        )
        bit_vector = ((bit_vector + matches) | (bit_vector - matches)) & mask
    return np.cumsum(
        [0, *(bit == "0" for bit in reversed(f"{bit_vector:0{len(second)}b}"))]
    )


def _collect_boundary_runs(keyed_df: DataFrame, n_partitions: int) -> DataFrame:
    """Return one row per key range and boundary host, with that host's runs from other ranges."""

    def emit_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key_range, host, digest, page_id, sort_key, _, markup in rows:
            if host:
                signature = _build_signature(page_id, sort_key, parse_content(markup))
                yield key_range, host, sort_key, digest, pickle.dumps(tuple(signature))

    key_schema = "key_range int, host string"
    signatures_df = (
        map_rows(
            keyed_df,
            emit_signatures,
            f"{key_schema}, place string, digest long, outline binary",
        )
        .repartition(n_partitions, "key_range")
        .sortWithinPartitions("key_range", "host", "place", "digest")
        .drop("place", "digest")
    )
    boundaries_df = (
        map_rows(
            signatures_df,
            partial(range_edges, are_copies=_are_mutual_duplicates),
            f"{key_schema}, runs binary",
        )
        .repartition("host")
        .sortWithinPartitions("host", "key_range")
    )
    return map_rows(
        boundaries_df,
        partial(carry_edges, are_copies=_are_mutual_duplicates),
        f"{key_schema}, runs binary",
    )


def _build_signature(
    page_id: int | None, sort_key: str, content: PageContent
) -> PageSignature:
    flagged_lines = list(zip(content.lines, content.marks))
    heading = "\n".join(
        [content.title, *(line for line, flags in flagged_lines if flags & HEADLINE)]
    )
    return PageSignature(
        page_id,
        sort_key,
        xxhash.xxh3_64_intdigest(heading.encode()) if heading else None,
        array("Q", [xxhash.xxh3_64_intdigest(line.encode()) for line in content.lines]),
        array(
            "I",
            [
                0 if flags & (FURNITURE | IN_LINK) else len(line)
                for line, flags in flagged_lines
            ],
        ),
    )


def _extract_range_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, host_rows in groupby(rows, itemgetter(0, 1)):
        for page, neighbours in _with_neighbours(host_rows):
            partner_id, template_indices = _find_template_lines(page, neighbours)
            candidate_indices = [
                i for i in range(len(page.content.lines)) if i not in template_indices
            ]
            article_indices = _select_article_lines(candidate_indices, page.content)
            text = "\n".join(page.content.lines[i] for i in article_indices)
            removed_counts = len(template_indices), len(candidate_indices) - len(
                article_indices
            )
            yield page.outline.page_id, page.url, text, len(
                text
            ), partner_id, *removed_counts


def _with_neighbours(
    rows: Iterable[tuple],
) -> Iterator[tuple[Page, Sequence[list[DuplicateRun]]]]:
    """Yield each page of a single host and key range with the duplicate runs on either side."""
    runs = []
    following_runs = []
    run_sizes = Counter()
    with SpooledTemporaryFile(WAITING_BYTES) as page_buffer:
        for _, host, boundary_runs, page_id, sort_key, url, *fields in rows:
            if boundary_runs:
                # The boundary row has a null sort key, so it sorts first.
                runs, following_runs = deserialize_runs(boundary_runs)
                continue
            signature = _build_signature(page_id, sort_key, PageContent(*fields))
            if not host:
                yield Page(url, signature, PageContent(*fields)), ()
                continue
            extend_runs(runs, [(signature, signature)], _are_mutual_duplicates)
            run_sizes[len(runs) - 1] += 1
            pickle.dump((url, tuple(signature), fields), page_buffer)
        extend_runs(runs, following_runs, _are_mutual_duplicates)
        page_buffer.seek(0)
        for run_index, neighbours in enumerate(iter_neighbour_runs(runs)):
            for _ in range(run_sizes[run_index]):
                url, signature, fields = pickle.load(page_buffer)
                yield Page(
                    url, PageSignature(*signature), PageContent(*fields)
                ), neighbours


def _find_template_lines(
    page: Page, neighbours: Sequence[list[DuplicateRun]]
) -> tuple[int | None, set[int]]:
    """Return the partner's page id and the indices of the shared lines to remove as template."""
    alignments = _align_with_neighbours(page.outline, neighbours)
    partner_id, shared_indices = next(alignments, (None, set()))
    flags = page.content.marks
    quoted_indices = {
        i
        for i in shared_indices
        if flags[i] & (IN_ARTICLE | FURNITURE | IN_LINK) == IN_ARTICLE
    }
    if (
        quoted_indices
        and len(other_matches := [indices for _, indices in alignments]) + 1
        >= MIN_SUPPORTING_PAGES
    ):
        quoted_indices -= set.intersection(*other_matches)
    return partner_id, shared_indices - quoted_indices


def _align_with_neighbours(
    own: PageSignature, neighbours: Sequence[list[DuplicateRun]]
) -> Iterator[tuple[int | None, set[int]]]:
    """Yield the id and shared line indices for each non-duplicate neighbour, nearest path first."""
    nearest_first = sorted(
        (-len(commonprefix([run[0].place, own.place])), distance, side)
        for side, runs in enumerate(neighbours)
        for distance, run in enumerate(runs)
    )
    matches_per_side = Counter()
    for _, distance, side in nearest_first:
        if matches_per_side[side] == MAX_NEIGHBOUR_RUNS:
            continue
        for other in (
            endpoint
            for endpoint in neighbours[side][distance]
            if endpoint.lines != own.lines
        ):
            shared_indices = common_subsequence(own.lines, other.lines)
            if not _is_duplicate_of(own, other, shared_indices):
                matches_per_side[side] += 1
                yield other.page_id, set(shared_indices)
                break


def _is_duplicate_of(
    own: PageSignature, other: PageSignature, shared_indices: Iterable[int]
) -> bool:
    """Check whether ``other`` contains all prose in ``own``, or most of it under the same heading."""
    total_chars = sum(own.prose)
    unshared_chars = total_chars - sum(own.prose[i] for i in shared_indices)
    same_heading = own.heading is not None and own.heading == other.heading
    return unshared_chars == 0 or (2 * unshared_chars < total_chars and same_heading)


def _are_mutual_duplicates(first: PageSignature, second: PageSignature) -> bool:
    """Check whether each page duplicates the other; a set check rejects most pairs before the LCS."""
    return all(
        _is_duplicate_of(own, other, match_lines(own.lines, other.lines))
        for match_lines in (_find_common_lines, common_subsequence)
        for own, other in ((first, second), (second, first))
    )


def _find_common_lines(own: Sequence[int], other: Sequence[int]) -> list[int]:
    other_lines = set(other)
    return [i for i, line in enumerate(own) if line in other_lines]


def _select_article_lines(indices: list[int], content: PageContent) -> list[int]:
    """Select the non-template lines in the article body, plus the headline above it."""
    flags = content.marks
    content_indices = _remove_boilerplate(indices, content)
    body_indices = (
        [i for i in content_indices if flags[i] & IN_ARTICLE]
        or _select_body_text(
            [i for i in content_indices if flags[i] & IN_MAIN], content
        )
        or _select_body_text(content_indices, content)
    )
    if not body_indices or any(flags[i] & HEADLINE for i in body_indices):
        return body_indices
    return [i for i in content_indices if i < body_indices[0] and flags[i] & HEADLINE][
        -1:
    ] + body_indices


def _remove_boilerplate(indices: list[int], content: PageContent) -> list[int]:
    """Drop lines flagged as boilerplate, except for an article wrapper or the article's headline."""
    flags = content.marks
    content_indices = [i for i in indices if not flags[i] & FURNITURE]
    outer_boilerplate = [
        i for i in indices if flags[i] & (FURNITURE | INNER_FURNITURE) == FURNITURE
    ]
    headline_indices = [i for i in outer_boilerplate if flags[i] & HEADLINE]
    if not headline_indices or any(flags[i] & HEADLINE for i in content_indices):
        return content_indices
    if _count_chars(content, outer_boilerplate) > WRAPPER_RATIO * _count_chars(
        content, content_indices
    ):
        return sorted(content_indices + outer_boilerplate)
    return sorted(
        content_indices
        + [i for i in headline_indices if content.title.startswith(content.lines[i])]
    )


def _select_body_text(indices: list[int], content: PageContent) -> list[int]:
    """Select prose lines and the links between them, excluding banners and comment threads."""
    line_kinds = [content.kind_of_box[container] for container in content.boxes]
    prose_indices = [i for i in indices if not _is_link(content.marks[i])]
    headline_index = next(
        (i for i in prose_indices if content.marks[i] & HEADLINE), None
    )
    if headline_index is not None:
        article_kinds = _with_descendant_kinds({line_kinds[headline_index]}, content)
        comment_indices = _find_comment_thread(
            [i for i in indices if i > headline_index],
            article_kinds,
            line_kinds,
            content,
        )

        def is_banner(index: int) -> bool:
            line = content.lines[index]
            is_named_content = content.marks[index] & NAMED_AS_CONTENT
            is_label = len(line) <= MAX_LABEL_CHARS and line[-1].isalnum()
            return (
                is_label
                and not is_named_content
                and line_kinds[index] not in article_kinds
            )

        prose_indices = [
            i for i in dropwhile(is_banner, prose_indices) if i not in comment_indices
        ]
    body_kinds = _with_descendant_kinds({line_kinds[i] for i in prose_indices}, content)
    return [
        i
        for i in indices
        if line_kinds[i] in body_kinds and prose_indices[0] <= i <= prose_indices[-1]
    ]


def _find_comment_thread(
    below_headline: list[int],
    article_kinds: set[int],
    line_kinds: list[int],
    content: PageContent,
) -> set[int]:
    """Return the indices of lines below the headline that form an unlabelled comment thread.

    All of these must hold: the headline's container has prose and ends with a link, all later prose
    is a single list of same-kind containers under a separate parent, and none of that prose is
    flagged as content or as a headline.
    """
    flags = content.marks
    article_indices = [i for i in below_headline if line_kinds[i] in article_kinds]
    if all(_is_link(flags[i]) for i in article_indices) or not _is_link(
        flags[article_indices[-1]]
    ):
        return set()
    trailing_indices = [
        i for i in below_headline if i > article_indices[-1] and not _is_link(flags[i])
    ]
    if not trailing_indices or any(
        flags[i] & (NAMED_AS_CONTENT | HEADLINE) for i in trailing_indices
    ):
        return set()
    article_ancestors = set(_iter_ancestor_kinds(min(article_kinds), content))
    thread_ancestors = [
        kind
        for kind in _iter_ancestor_kinds(line_kinds[trailing_indices[0]], content)
        if kind not in article_ancestors
    ]
    container_counts = Counter(content.kind_of_box)
    repeated_kinds = {
        kind
        for kind in thread_ancestors[:-1]
        if container_counts[kind] >= MIN_THREAD_CONTAINERS
    }
    comment_kinds = _with_descendant_kinds(repeated_kinds, content)
    is_list = len({content.boxes[i] for i in trailing_indices}) >= MIN_THREAD_CONTAINERS
    return (
        set(trailing_indices)
        if is_list and all(line_kinds[i] in comment_kinds for i in trailing_indices)
        else set()
    )


def _is_link(flags: int) -> bool:
    return flags & (IN_LINK | HEADLINE) == IN_LINK


def _iter_ancestor_kinds(kind: int, content: PageContent) -> Iterator[int]:
    """Yield a container kind and its ancestors, excluding the page root."""
    while kind:
        yield kind
        kind = content.outer_kind[kind]


def _with_descendant_kinds(kinds: set[int], content: PageContent) -> set[int]:
    expanded_kinds = set(kinds)
    for child, parent in enumerate(content.outer_kind):
        if parent in expanded_kinds:
            expanded_kinds.add(child)
    return expanded_kinds


def _count_chars(content: PageContent, indices: Iterable[int]) -> int:
    return sum(len(content.lines[i]) for i in indices)
