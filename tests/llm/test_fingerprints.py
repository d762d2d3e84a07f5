from hashlib import shake_128

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.llm.fingerprints import (
    compare_edits,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    update_fingerprint,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents, text
from tests.support import assert_rows_equal


def reference_fingerprint(content: str | None) -> bytes:
    lanes = np.zeros(512, np.int64)
    for paragraph in filter(None, (content or "").encode().splitlines()):
        digest = shake_128(paragraph).digest(312)
        bits = f"{int.from_bytes(digest[256:]):0448b}"
        lanes += [
            *np.frombuffer(digest[:256], "<u4").tolist(),
            *(1 if bit == "1" else -1 for bit in bits),
        ]
    return (lanes % 2**32).astype("<u4").tobytes()


def make_paragraphs(*seeds: int) -> str:
    return "\n".join(text(seed, 8) for seed in seeds)


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    rows = [
        (1, make_paragraphs(1, 2, 3)),
        (2, make_paragraphs(*range(2_500))),
        *EDGE_CASE_ROWS,
    ]
    expected = [(doc_id, reference_fingerprint(content)) for doc_id, content in rows]
    assert_rows_equal(fingerprint_documents(make_documents(spark, rows)), expected)
    assert fingerprint_documents(make_documents(spark, [])).isEmpty()


def test_fingerprint_ignores_order_and_empty_lines_but_not_duplicates():
    assert (
        reference_fingerprint("a\nb\nc")
        == reference_fingerprint("c\r\n\na\nb\n")
        != reference_fingerprint("a\na\nb\nc")
    )


def test_incremental_update_matches_full_recompute(spark):
    before = fingerprint(F.lit(make_paragraphs(1, 2, 2, 3)))
    after = fingerprint(F.lit(make_paragraphs(4, 2, 1)))
    null_fingerprint = F.lit(None).cast("binary")
    checks = [
        update_fingerprint(
            before, F.lit(make_paragraphs(3, 2)), F.lit(make_paragraphs(4))
        )
        == after,
        update_fingerprint(
            null_fingerprint, F.lit(None), F.lit(make_paragraphs(1, 2, 4))
        )
        == after,
        fingerprint_similarity(null_fingerprint, fingerprint(F.lit(""))) == 1,
        fingerprint_similarity(null_fingerprint, after) == 0,
    ]
    assert all(spark.range(1, numPartitions=1).select(*checks).first())


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    edited_text = make_paragraphs(*range(20))
    docs = make_documents(
        spark,
        [
            (shift, make_paragraphs(*range(shift, shift + 20)))
            for shift in (0, 5, 10, 20)
        ]
        + [(21, None)],
    )
    comparisons = compare_edits(
        docs, F.lit(edited_text), F.lit(None), "doc_id"
    ).collect()
    for row in comparisons:
        assert row.edited_fingerprint == reference_fingerprint(edited_text)
        assert row.near_edited == pytest.approx(max(1 - row.doc_id / 20, 0), abs=0.12)
        assert row.near_other == (row.doc_id == 21)
    assert len(comparisons) == 5
