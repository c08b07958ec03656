import json
import sys
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortspark.llm import jobs
from cohortspark.llm.encoding import TextEncoder
from cohortspark.llm.packing import (
    assemble_sequences,
    partition_balanced_bins,
    pack_documents,
)
from cohortspark.llm.tasks import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    documents,
    prose,
    read_stored_rows,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(path):
    return TextEncoder(path)


@pytest.fixture(scope="module")
def ids_of(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def get_sequence_lengths(chunks):
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_largest_differencing_matches_worked_example():
    def compute_bin_loads(capacity):
        return [
            sum(sizes[item] for item in bin_items)
            for bin_items in partition_balanced_bins(sizes, capacity)
        ]

    sizes = [8, 7, 6, 5, 4]
    # Largest differencing leaves an imbalance of 2, versus 4 for greedy and 0 for the optimum.
    assert compute_bin_loads(16) == [14, 16]
    assert compute_bin_loads(15) == [8, 11, 11]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_assigns_each_item_to_one_bin_within_capacity(sizes):
    bins = partition_balanced_bins(sizes, 20)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in bin_items) <= 20 for bin_items in bins)


@settings(deadline=None, max_examples=400)
@given(text=st.text() | st.text(" \n\t\r\x1c\x85 ᠎ 'stl1²é."))
def test_encoder_matches_reference_tokenizer(encoder, ids_of, text):
    assert encoder.encode(text).tolist() == ids_of(text)


def test_encoder_matches_reference_across_unicode_planes(encoder, ids_of):
    for code_point in (*range(0, 0xD800, 5), *range(0xE000, sys.maxunicode, 211)):
        text = f"a{chr(code_point)}'s 1{chr(code_point)}'t  {chr(code_point)}"
        assert encoder.encode(text).tolist() == ids_of(text), hex(code_point)


def test_encoder_matches_reference_with_whitespace_merges(path, tmp_path):
    # Add synthetic BPE merges for spaces and tabs, like those in source code vocabularies.
    spec = json.loads(Tokenizer.from_file(path).to_str())
    model = spec["model"]
    for pair in (["Ġ", "Ġ"], ["Ċ", "Ġ"], ["Ġ", "ĉ"], ["ĠĠ", "Ġ"]):
        model["vocab"]["".join(pair)] = len(model["vocab"])
        model["merges"].append(pair)
    reference_tokenizer = Tokenizer.from_str(json.dumps(spec))
    custom_path = str(tmp_path / "tokenizer.json")
    reference_tokenizer.save(custom_path)
    encoder = TextEncoder(custom_path)
    for text in map("".join, product(" \n\t\x1c\u3000a", repeat=5)):
        assert (
            encoder.encode(text).tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_encodes_over_a_million_consecutive_spaces(encoder, ids_of):
    num_spaces = 1_100_000
    assert encoder.encode(" " * num_spaces + " end").tolist() == ids_of(
        " "
    ) * num_spaces + ids_of(" end")


def test_other_tokenizer_types_fall_back_to_tokenizers_library():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Mixed CASE  and spaces"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert TextEncoder(path).encode(text).tolist() == expected


def test_edge_case_documents_round_trip_through_packing(spark, path, ids_of):
    rows = [*enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]), (None, prose(2, 30))]
    docs_df = with_extra_columns(
        documents(spark, rows), "group", "ids", "offset", "length"
    )
    packed_df = pack_documents(docs_df, path, capacity=48, end_id=7)
    chunks = packed_df.collect()
    assert max(get_sequence_lengths(chunks)) == 48
    sequences, reconstructed = {}, defaultdict(list)
    for row in assemble_sequences(packed_df, 48, pad_id=9).collect():
        token_ids = sequences[row.sequence_id] = np.frombuffer(row.ids, "<u4").tolist()
        padding = 0 if row.n_tokens.bit_count() == 1 else 48 - row.n_tokens
        assert token_ids[row.n_tokens :] == [9] * padding
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(reconstructed[chunk.doc_id])
        reconstructed[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert reconstructed == {doc_id: [*ids_of(text), 7] for doc_id, text in rows}


def test_packs_all_duplicate_rows_regardless_of_partitioning(spark, path, ids_of):
    rows = [(1, "same words")] * 2_500 + [
        (doc_id, prose(doc_id, 9)) for doc_id in range(2, 200)
    ]
    single_partition_chunks, multi_partition_chunks = (
        pack_documents(documents(spark, rows, n), path).collect() for n in (1, 7)
    )
    assert sorted_rows(single_partition_chunks) == sorted_rows(multi_partition_chunks)
    assert sum(get_sequence_lengths(single_partition_chunks)) == sum(
        len(ids_of(text)) + 1 for _, text in rows
    )


@pytest.mark.parametrize("hot_id", ["0", "NULL"])
def test_skewed_key_is_distributed_across_partitions(spark, path, configure, hot_id):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(30_000, numPartitions=40).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id", "'word' AS text"
    )
    chunks = (
        pack_documents(docs_df, path)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sum(get_sequence_lengths(chunks)) == 2 * 30_000
    assert max(Counter(chunk.task for chunk in chunks).values()) < 30_000 / 4


def test_empty_input_returns_no_rows(spark, path):
    assert (
        assemble_sequences(pack_documents(documents(spark, []), path)).collect() == []
    )


def test_job_packs_each_token_once_with_low_padding(spark, medium_dir, ids_of):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    token_ids_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in rows
    }
    chunks = jobs.sequence_packing(spark, medium_dir).sort("start").collect()
    packed_counts = defaultdict(int)
    for chunk in chunks:
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 1024 and sum(lengths) > 0.985 * 1024 * len(lengths)
