import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterloom.llm.jaccard_join import jaccard_join
from meterloom.llm.minhash import (
    JaccardConfig,
    prune_candidate_pairs,
    compute_posteriors,
    compute_signatures,
)
from meterloom.llm.words import hash_shingles, hash_whitespace_tokens
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_words, text
from tests.support import assert_rows_equal


def brute_force_jaccard_join(
    texts: dict[int, str | None], threshold: float
) -> list[tuple]:
    def to_shingle_set(content: str | None) -> set:
        words = (content or "").encode().lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingles = {doc_id: to_shingle_set(content) for doc_id, content in texts.items()}
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        num_shared = len(shingles[a] & shingles[b])
        if num_shared / (len(shingles[a]) + len(shingles[b]) - num_shared) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [(doc_id, min(components[doc_id]), degrees[doc_id]) for doc_id in shingles]


def make_near_duplicates() -> list[str]:
    """Build a large cluster near the threshold, a transitive chain, exact duplicates, and partially overlapping texts."""
    rng = random.Random(3)
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 300)
    texts = []
    for variant in range(70):
        changed_positions = set(rng.sample(range(150), rng.randrange(4)))
        texts.append(
            " ".join(
                f"x{variant}" if i in changed_positions else word
                for i, word in enumerate(base_words)
            )
        )
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [text(3, 30)] * 40 + [text(3, 30).replace("a", "A").replace(" ", "\n ")]
    texts += [f"{text(4, 60)} {text(seed, 12)}" for seed in range(10, 40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "block_texts"), [(0.8, 1000), (0.8, 8), (0.6, 20)]
)
def test_components_and_degrees_match_brute_force(
    spark, set_conf, threshold, block_texts
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    rows = [
        *enumerate(make_near_duplicates()),
        *EDGE_CASE_ROWS,
        (905, text(903, 29_000)),
    ]
    result = jaccard_join(
        make_documents(spark, rows), JaccardConfig(threshold=threshold), block_texts
    )
    assert_rows_equal(
        result,
        brute_force_jaccard_join(
            {doc_id: content for doc_id, content in rows if doc_id is not None},
            threshold,
        ),
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, staged_tables):
    base_words = generate_words(5, 120)
    num_docs = 6_000
    texts = [
        " ".join([*base_words[: n % 120], f"x{n}", *base_words[n % 120 + 1 :]])
        for n in range(num_docs)
    ]
    assert_rows_equal(
        jaccard_join(make_documents(spark, enumerate(texts))),
        [(n, 0, num_docs - 1) for n in range(num_docs)],
    )
    (candidates,) = (
        pq.read_table(path) for path in staged_tables if "hopeful-seats" in path
    )
    assert candidates.num_rows == 0


def test_posterior_matches_numerical_integration():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for num_matches, posterior in enumerate(compute_posteriors(32, 0.8)):
        likelihood = similarity**num_matches * (1 - similarity) ** (32 - num_matches)
        assert posterior == pytest.approx(
            likelihood[similarity >= 0.8].sum() / likelihood.sum(), rel=1e-5
        )


@pytest.mark.parametrize(("own_words", "survivors"), [(10, 300), (60, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    own_words, survivors
):
    # Each pair shares 80 shingles out of a union of 100 or 200.
    word_lists = [generate_words(seed, 84 + 2 * own_words) for seed in range(300)]
    texts = [
        " ".join(part)
        for words in word_lists
        for part in (words[own_words:], words[:-own_words])
    ]
    signatures = compute_signatures(
        hash_shingles(hash_whitespace_tokens(pa.array(texts)), 5), 160
    )
    assert (
        len(
            prune_candidate_pairs(
                signatures, np.arange(0, 600, 2), np.arange(1, 600, 2), JaccardConfig()
            )
        )
        == survivors
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents(spark, [])).isEmpty()
