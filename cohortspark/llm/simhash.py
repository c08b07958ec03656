"""Near-duplicate detection using SimHash with pigeonhole blocking (Manku et al., 2007)."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import or_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortspark.llm.components import (
    LINK_SCHEMA,
    MAX_TASK_LINKS,
    connected_components,
    stars,
)
from cohortspark.llm.expressions import array_literal, text_or_empty
from cohortspark.llm.tasks import map_rows
from cohortspark.runtime import materialize

ALL_BITS = (1 << 64) - 1
# Buckets with more fingerprints than this are split recursively before pairwise comparison.
MAX_PAIRWISE_SIZE = 24
HASHES_PER_SUM = 1 << 15

BucketMember = tuple[int, int]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    seed: int = 42,
    *,
    max_task_links: int = MAX_TASK_LINKS,
) -> DataFrame:
    """Group documents connected by fingerprints within Hamming distance ``max_distance``.

    Fingerprints are split into ``3 * max_distance`` blocks, so a near-duplicate pair matches on at
    least two thirds of them. Distinct fingerprints are bucketed by every such block combination,
    then verified by Hamming distance. Exact duplicates collapse to one fingerprint, oversized
    buckets are split recursively by the same principle, and each bucket emits at most one link per
    member.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (64 bits as a long) and
    ``component_id`` (the smallest doc_id in its connected component). Other columns are ignored.
    Null or wordless text has fingerprint zero and is linked like any other. Rows sharing a
    ``doc_id`` are treated as one document, linked through each of its texts. Rows with a null id
    create no links and have a null component. Texts are never truncated, and empty input produces
    an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 4:
        raise ValueError("shingle_words must be positive, and max_distance from 0 to 4")

    def fingerprint_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, simhash(text, shingle_words, seed)) for doc_id, text in rows)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary"))
    fingerprints = materialize(
        map_rows(texts, fingerprint_rows, "doc_id long, fingerprint long")
    )
    return group_fingerprints(fingerprints, max_distance, max_task_links)


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is the smallest in their group, plus rows with a null id."""
    duplicate_ids = groups.filter(F.col("component_id") < F.col("doc_id")).select(
        "doc_id"
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` and ``fingerprint``."""
    docs_with_id = fingerprints.filter(F.col("doc_id").isNotNull())
    nodes = materialize(
        docs_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    links = _build_near_duplicate_links(nodes, max_distance).unionByName(
        _build_same_id_links(docs_with_id, nodes)
    )
    roots = connected_components(links, max_task_links)
    labels = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("root")
    )
    # Materialize this side so AQE can split the join when a frequent text causes skew.
    labelled = fingerprints.join(materialize(labels), "fingerprint", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("root"))
    return labelled.select("doc_id", "fingerprint", component_id.alias("component_id"))


def simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the bitwise majority of the text's XXH64 shingle hashes as a signed integer.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_SUM):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_SUM].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _build_near_duplicate_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build links connecting all nodes whose fingerprints are within ``max_distance``.

    Fingerprints in a bucket are distinct and share two thirds of their bits, so bucket size is
    bounded for any corpus. At distance 2 the bound is 2**22, and unrelated texts collide with
    probability 2**-42.
    """
    blocks = _split_bits(ALL_BITS, max(3 * max_distance, 1))
    masks = [
        ALL_BITS ^ sum(excluded) for excluded in combinations(blocks, max_distance)
    ]
    signed_masks = array_literal(
        np.array(masks, np.uint64).view(np.int64).tolist(), "long"
    )
    buckets = (
        nodes.select("*", F.posexplode(signed_masks).alias("choice", "mask"))
        .withColumn("blocks", F.col("fingerprint").bitwiseAND(F.col("mask")))
        .repartition("choice", "blocks")
        .groupBy("choice", "blocks")
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
        .filter(F.size("members") > 1)
    )

    def link_buckets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for fingerprints, node_ids in rows:
            members = [
                (bits & ALL_BITS, node) for bits, node in zip(fingerprints, node_ids)
            ]
            yield from stars(_find_close_pairs(members, max_distance))

    return map_rows(
        buckets.select("members.fingerprint", "members.node"), link_buckets, LINK_SCHEMA
    )


def _build_same_id_links(docs_with_id: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each doc_id that has multiple fingerprints to their representative nodes."""
    has_multiple_fingerprints = (F.min("fingerprint") < F.max("fingerprint")).alias(
        "varies"
    )
    # Materialize this side so AQE can split the join when a frequent id causes skew.
    multi_fingerprint_ids = materialize(
        docs_with_id.groupBy("doc_id").agg(has_multiple_fingerprints).filter("varies")
    )
    return (
        docs_with_id.join(multi_fingerprint_ids, "doc_id", "left_semi")
        .join(nodes, "fingerprint")
        .filter(F.col("node") < F.col("doc_id"))
        .select(F.col("doc_id").alias("node"), F.col("node").alias("root"))
    )


def _find_close_pairs(
    members: list[BucketMember], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield node pairs within ``max_distance``, splitting large buckets on their varying bits."""
    if len(members) <= max(MAX_PAIRWISE_SIZE, 1 << max_distance):
        for (bits, node), (other_bits, other_node) in combinations(members, 2):
            if (bits ^ other_bits).bit_count() <= max_distance:
                yield node, other_node
        return
    varying_bits = reduce(or_, (bits ^ members[0][0] for bits, _ in members))
    for block in _split_bits(varying_bits, max_distance + 1):
        buckets = defaultdict(list)
        for member in members:
            buckets[member[0] & block].append(member)
        for bucket in buckets.values():
            yield from _find_close_pairs(bucket, max_distance)


def _split_bits(mask: int, num_blocks: int) -> list[int]:
    bits = [1 << position for position in range(64) if mask >> position & 1]
    return [sum(bits[offset::num_blocks]) for offset in range(num_blocks)]
