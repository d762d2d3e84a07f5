import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm.bloom import BloomFilter
from meterloom.llm.corpus import exclude_ids
from meterloom.llm.tasks import WordCache, iter_complete_groups
from meterloom.llm.words import (
    hash_normalized_tokens,
    hash_shingles,
    hash_whitespace_tokens,
)
from tests.llm.support import make_documents
from tests.support import frame, to_sorted_rows

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x00", "\xa0", "a", "A", "É", "é", "b" * 7, "c" * 33]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=4
)


@given(TEXTS)
@settings(deadline=None)
def test_token_hashes_match_iff_tokens_match(texts):
    hashed = hash_whitespace_tokens(pa.array(texts))
    tokens = [
        re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts
    ]
    assert hashed.lengths.tolist() == [len(text_tokens) for text_tokens in tokens]
    pairs = set(zip(sum(tokens, []), hashed.values.tolist()))
    assert (
        len(pairs)
        == len({token for token, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_normalized_tokens_ignore_case_and_punctuation():
    hashed = hash_normalized_tokens(
        pa.array(["“Élan” — it’s\xa0(GOOD)!", "élan it s good"])
    )
    assert hashed.of(0).tolist() == hashed.of(1).tolist()


def test_shingles_do_not_cross_document_boundaries():
    hashed = hash_shingles(
        hash_whitespace_tokens(pa.array(["a b c d", "", "a b", "b c d", "a b"])), 3
    )
    assert hashed.lengths.tolist() == [2, 1, 1, 1, 1]
    assert (
        hashed.of(0)[1] == hashed.of(3)[0]
        and hashed.of(2) == hashed.of(4)
        and len(set(hashed.values)) == 4
    )


def test_groups_are_never_split_between_tables():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1], [], [2], [2, 3, 4], [4])
    ]
    assert [
        table["key"].to_pylist() for table in iter_complete_groups(batches, "key")
    ] == [[1, 1, 1], [2, 2, 3], [4, 4]]


def test_full_word_cache_keeps_oldest_entries():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words) or [word.upper() for word in words],
        capacity=2,
    )
    assert cache(["a", "b", "c"]) == ["A", "B", "C"] and cache(["c", "b", "a"]) == [
        "C",
        "B",
        "A",
    ]
    assert misses == ["a", "b", "c", "c"]


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    hashes_df = spark.range(0, 20_000, 1, 2).selectExpr("id", "xxhash64(id) AS hash")
    values = hashes_df.toArrow()["hash"].to_numpy()
    sparse, saturated = (
        BloomFilter(hashes_df.filter("id < 10000"), "hash", n_words)
        for n_words in (1 << 20, 16)
    )
    assert (
        sparse.may_hold(values[:10_000]).all()
        and saturated.may_hold(values[:10_000]).all()
    )
    assert np.mean(sparse.may_hold(values[10_000:])) < 0.01


def test_exclude_ids_with_and_without_broadcast(spark):
    docs_df = make_documents(
        spark, [(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "c")]
    )
    for broadcast_limit in (0, 10):
        filtered_df = exclude_ids(
            docs_df,
            frame(spark, "doc_id bigint", [(1,), (1,), (None,)]),
            broadcast_limit,
        )
        assert filtered_df.columns == docs_df.columns and to_sorted_rows(
            filtered_df, "doc_id"
        ) == [(2,), (2,), (3,)]
