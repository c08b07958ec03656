import numpy as np
import pytest

from cohortspark.llm.sketches import (
    BloomFilterPair,
    CountMinSketch,
    scan_duplicate_candidates,
)
from tests.llm.corpora import documents


@pytest.mark.parametrize("kind", [CountMinSketch, BloomFilterPair])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_flags_all_duplicates_with_few_false_positives(
    spark, kind, max_broadcast_bytes
):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, (200, 50))
    keys[100:, :5] = keys[:100, :5]
    keys[:, 6] = keys[:, 7]
    docs = documents(
        spark, ((i, " ".join(map(str, doc_keys))) for i, doc_keys in enumerate(keys)), 4
    )
    candidates = scan_duplicate_candidates(
        docs,
        kind.sized(spark, keys.size),
        lambda text: np.array(list(map(int, text.split())), np.int64),
        lambda rows: (
            (doc_id, int(i)) for doc_id, _, _, positions in rows for i in positions
        ),
        "doc_id long, position int",
        max_broadcast_bytes,
    ).collect()
    assert sum(row.position < 5 for row in candidates) == 200 * 5
    assert sum(row.position >= 5 for row in candidates) < 0.02 * keys.size


def test_sketch_scales_by_adding_shards(spark):
    large = CountMinSketch.sized(spark, 10**10)
    larger = CountMinSketch.sized(spark, 10**12)
    assert larger.shards == pytest.approx(100 * large.shards, rel=0.01)
    assert larger.width == pytest.approx(large.width, rel=0.01)
