import tracemalloc
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from meterloom.llm.corpus import estimate_num_partitions
from meterloom.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from meterloom.llm.queries import PACKING_VOCABULARY, STORE_VOCABULARY
from meterloom.llm.tokenization import DocumentEncoder, get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents, text
from tests.support import to_sorted_rows

EDGE_CASE_CHARS = [*" \n\t\r\x1c\x85\xa0 \u3000.,'"]
EDGE_CASE_CHARS += [
    "'s",
    "a",
    "Σ",
    "é",
    "\u0301",
    "7",
    "中",
    "😀",
    "the",
    "<|endoftext|>",
]


@cache
def library_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, content: str | None, end_id: int) -> list[int]:
    return [
        *library_tokenizer(name).encode(content or "", add_special_tokens=False).ids,
        end_id,
    ]


@cache
def encoder(name: str) -> DocumentEncoder:
    return DocumentEncoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), 0, cached_words=50
    )


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, STORE_VOCABULARY])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map("".join),
        min_size=1,
        max_size=3,
    )
)
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).word_by_word
    encoded = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder(name).encode(pa.array(texts))
    ]
    assert encoded == [reference_token_ids(name, content, 0) for content in texts]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    full_text_encoder = DocumentEncoder(tokenizer.to_str(), 0)
    (ids,) = full_text_encoder.encode(pa.array(["one.\ntwo"]))
    assert not full_text_encoder.word_by_word and np.frombuffer(
        ids, "<u4"
    ).tolist() == [*tokenizer.encode("one.\ntwo").ids, 0]


def test_word_cache_has_low_memory_overhead():
    caching_encoder = DocumentEncoder(
        Path(get_tokenizer_path(PACKING_VOCABULARY)).read_text(encoding="utf-8"), 0
    )
    num_words = 30_000
    first_text, overlapping_text = (
        " ".join(f"w{k}" for k in range(start, start + num_words))
        for start in (0, num_words // 2)
    )
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        caching_encoder.encode(pa.array([first_text]))
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        python_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 60 * num_words
    )
    (ids,) = caching_encoder.encode(pa.array([overlapping_text]))
    assert np.frombuffer(ids, "<u4").tolist() == reference_token_ids(
        PACKING_VOCABULARY, overlapping_text, 0
    )


def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity():
    # By token count the 2 would be packed with the 6; by squared length the sequence holding 4 and 3 costs less.
    chunks = pack_balanced([6, 4, 3, 2], 10, AttentionCost(linear=0, quadratic=1))
    assert [(chunk.length, chunk.sequence) for chunk in chunks] == [
        (6, 0),
        (4, 1),
        (3, 1),
        (2, 1),
    ]


@given(st.lists(st.integers(1, 40), max_size=30), st.integers(1, 16))
def test_balanced_packing_assigns_each_token_once_using_fewest_sequences(
    lengths, capacity
):
    tokens = []
    offsets_by_sequence = defaultdict(list)
    for document, start, length, sequence, offset in pack_balanced(
        lengths, capacity, AttentionCost()
    ):
        tokens += [(document, start + k) for k in range(length)]
        offsets_by_sequence[sequence] += range(offset, offset + length)
    assert sorted(tokens) == [
        (document, k) for document, length in enumerate(lengths) for k in range(length)
    ]
    assert all(
        sorted(offsets) == list(range(min(len(offsets), capacity)))
        for offsets in offsets_by_sequence.values()
    )
    assert len(offsets_by_sequence) == -(-sum(lengths) // capacity)


def test_packed_sequences_contain_exactly_the_document_token_ids(spark):
    rows = [(doc_id, text(doc_id, doc_id * 3)) for doc_id in range(40)] + EDGE_CASE_ROWS
    docs = make_documents(spark, rows)
    tokenizer_path = get_tokenizer_path(PACKING_VOCABULARY)
    chunks_df = pack_documents(docs, tokenizer_path, 0, capacity=64, pool_bytes=50_000)
    table = chunks_df.toArrow()

    actual = [
        (doc_id, start + k, token)
        for doc_id, start, ids in to_sorted_rows(table, "doc_id", "start", "ids")
        for k, token in enumerate(np.frombuffer(ids, "<u4").tolist())
    ]
    expected_ids = [
        (doc_id, reference_token_ids(PACKING_VOCABULARY, content, 0))
        for doc_id, content in rows
        if doc_id is not None
    ]
    assert sorted(actual) == sorted(
        (doc_id, k, token)
        for doc_id, ids in expected_ids
        for k, token in enumerate(ids)
    )

    sequences = dict(
        to_sorted_rows(
            assemble_sequences(spark.createDataFrame(table), 9, 64),
            "sequence_id",
            "ids",
        )
    )
    assert {len(ids) for ids in sequences.values()} == {256} and len(
        actual
    ) > 0.99 * 64 * len(sequences)
    assignments = to_sorted_rows(table, "sequence_id", "offset", "ids")
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for sequence_id, offset, ids in assignments
    )
    assert to_sorted_rows(
        pack_documents(
            docs.repartition(2), tokenizer_path, 0, capacity=64, pool_bytes=50_000
        )
    ) == to_sorted_rows(table)


def test_heavily_duplicated_row_does_not_skew_pools(spark):
    duplicate_text = text(0, 12)
    docs = make_documents(
        spark,
        [(0, duplicate_text)] * 1_003
        + [(doc_id, text(doc_id, 12)) for doc_id in range(1, 500)],
    )
    chunks_df = pack_documents(
        docs, get_tokenizer_path(PACKING_VOCABULARY), 0, capacity=64, pool_bytes=20_000
    )
    num_pools = estimate_num_partitions(docs, 20_000)
    tokens_per_pool = Counter()
    tokens_per_doc = Counter()
    for doc_id, sequence_id, length in to_sorted_rows(
        chunks_df, "doc_id", "sequence_id", "length"
    ):
        tokens_per_pool[sequence_id % num_pools] += length
        tokens_per_doc[doc_id] += length
    assert len(tokens_per_doc) == 500 and tokens_per_doc[0] == 1_003 * len(
        reference_token_ids(PACKING_VOCABULARY, duplicate_text, 0)
    )
    assert (
        num_pools >= 10
        and max(tokens_per_pool.values()) < 2 * tokens_per_pool.total() / num_pools
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        make_documents(spark, []), get_tokenizer_path(PACKING_VOCABULARY), 0
    ).isEmpty()
