import random

import numpy as np
import pytest
import xxhash

from cohortspark.llm import jobs
from cohortspark.llm.components import connected_components
from cohortspark.llm.simhash import (
    group_fingerprints,
    deduplicate_by_group,
    find_near_duplicate_groups,
)
from cohortspark.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    documents,
    prose,
    read_stored_rows,
    with_extra_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - 2, min(len(words), 1)))
    shingles = [" ".join(words[i : i + 3]) for i in starts]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Label each component with its smallest id, using a flood fill that compares all pairs."""
    labels = {}
    for root in sorted(fingerprints):
        frontier = [] if root in labels else [root]
        while frontier:
            labels[current := frontier.pop()] = root
            for other, bits in fingerprints.items():
                if (
                    other not in labels
                    and (bits ^ fingerprints[current]).bit_count() <= max_distance
                ):
                    labels[other] = root
                    frontier.append(other)
    return labels


def to_signed_int64(bits):
    return int(np.uint64(bits).view(np.int64))


def test_job_matches_brute_force(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    labels = reference_connected_components(fingerprints, 2)
    assert any(label != doc_id for doc_id, label in labels.items())
    expected = [
        (doc_id, f"{bits:016x}", labels[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert sorted_rows(jobs.simhash_dedup(spark, small_dir).collect()) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "max_task_links"), [(0, 10**5), (2, 0), (3, 10**5)]
)
def test_dense_clusters_and_chains_match_reference_components(
    spark, distance, max_task_links
):
    rng = random.Random(distance)

    def flip_bits(bits, count, width=64):
        return bits ^ sum(1 << position for position in rng.sample(range(width), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(80):
        chain.append(flip_bits(chain[-1], rng.choice([1, 2, 2, 2, 3, 4])))
    values = chain + [flip_bits(centre, rng.randrange(7), width=36) for _ in range(900)]
    fingerprints = dict(zip(rng.sample(range(-5_000, 5_000), len(values)), values))
    rows = [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()]
    df = create_local_dataframe(spark, rows, "doc_id long, fingerprint long")
    grouped = group_fingerprints(df, distance, max_task_links).select(
        "doc_id", "component_id"
    )
    assert dict(grouped.collect()) == reference_connected_components(
        fingerprints, distance
    )


def test_star_contraction_resolves_long_path_and_hub(spark):
    path = random.Random(0).sample(range(64), 64)
    pairs = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 200))]
    edges = create_local_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, root long"
    )
    expected = dict.fromkeys(range(1, 64), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )
    assert sorted_rows(
        connected_components(edges, max_task_links=0).collect()
    ) == sorted_rows(expected.items())


def test_id_with_multiple_fingerprints_merges_their_groups(spark):
    first, second, third, isolated = (0xFF << shift for shift in (0, 8, 16, 24))
    rows = [(1, first), (2, second), (3, third), (4, isolated), (6, third | 1)]
    rows += [
        (5, first),
        (5, second),
        (5, second),
        (3, second),
        (None, isolated),
        (None, first),
    ]
    grouped = group_fingerprints(
        create_local_dataframe(spark, rows, "doc_id long, fingerprint long"), 2
    )
    components = {4: 4, None: None}
    assert sorted_rows(grouped.collect()) == sorted_rows(
        (*row, components.get(row[0], 1)) for row in rows
    )


def test_handles_edge_case_rows_and_very_long_text(spark):
    long_text = prose(1, 40_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    rows += [(20, long_text), (21, f"{long_text.upper()} end")]
    docs = with_extra_columns(
        documents(spark, rows), "fingerprint", "component_id", "node", "root"
    )
    groups = find_near_duplicate_groups(docs)
    components = {1: 0, 2: 0, 21: 20}
    assert sorted_rows(groups.collect()) == sorted_rows(
        (
            doc_id,
            to_signed_int64(reference_fingerprint(text)),
            components.get(doc_id, doc_id),
        )
        for doc_id, text in rows
    )
    deduplicated = deduplicate_by_group(docs, groups).select("doc_id").collect()
    assert sorted_rows(deduplicated) == sorted_rows(
        (doc_id,) for doc_id, _ in rows if doc_id not in components
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
