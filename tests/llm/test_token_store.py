from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm.perfect_hash import PerfectHash
from meterloom.llm.queries import STORE_VOCABULARY
from meterloom.llm.token_store import TokenStore, read_stored_keys, write_token_store
from meterloom.llm.tokenization import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents, text
from tests.llm.test_packing import reference_token_ids
from tests.support import frame, to_sorted_rows


@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=200))
@settings(deadline=None)
def test_perfect_hash_is_minimal_and_collision_free(key_set):
    keys = np.array(list(key_set), np.int64)
    deserialized = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(deserialized.slots(keys)) == list(range(len(keys)))


def test_perfect_hash_is_compact_and_rejects_duplicate_keys():
    assert len(PerfectHash.build(np.arange(100_000)).to_bytes()) * 8 < 3.5 * 100_000
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([1, 1]))


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_documents_are_stored_in_key_order_and_retrievable_by_key(
    spark, tmp_path, end_id, id_type
):
    rows = [(n * 7, text(n, n)) for n in range(60, 0, -1)] + EDGE_CASE_ROWS
    expected = {
        key: reference_token_ids(STORE_VOCABULARY, content, end_id)
        for key, content in sorted(rows[:-1])
    }
    docs = make_documents(spark, [*rows, (904, "z, a later text under the same id")])
    store_dir = str(tmp_path / "a store")
    write_token_store(
        docs,
        store_dir,
        get_tokenizer_path(STORE_VOCABULARY),
        end_id,
        shards=3,
        keys_per_index_part=2,
    )

    payload = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "a store").glob("ids-*.bin"))
    )
    assert np.frombuffer(payload, id_type).tolist() == [
        token for ids in expected.values() for token in ids
    ]

    store = TokenStore(store_dir)
    assert all(store.get(key).tolist() == ids for key, ids in expected.items())
    assert all(store.get(key) is None for key in range(1000, 1500))

    lookup_keys_df = read_stored_keys(spark, store_dir).union(
        frame(spark, "doc_id bigint", [(7,), (8,), (None,)])
    )
    starts = accumulate(map(len, expected.values()), initial=0)
    expected_rows = [
        (key, start, np.array(ids, "<u4").tobytes())
        for (key, ids), start in zip(expected.items(), starts)
    ]
    assert (
        sorted(to_sorted_rows(store.read(lookup_keys_df), "doc_id", "start", "ids"))
        == expected_rows
    )


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    args = (
        make_documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(STORE_VOCABULARY),
        2,
    )
    store = write_token_store(*args)
    assert (
        store.get(1) is None
        and store.read(read_stored_keys(spark, str(tmp_path))).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_store(*args)
