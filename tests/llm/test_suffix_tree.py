import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from meterloom.llm.bundles import pack_bundles, unpack_bundles
from meterloom.llm.queries import language_model_scores
from meterloom.llm.suffix_tree import SuffixTreeConfig, train_suffix_tree
from meterloom.llm.tree_scoring import _WeightIndex, score_documents
from tests.llm.support import EDGE_CASE_ROWS, make_documents, text
from tests.support import assert_rows_equal

RULES = SuffixTreeConfig(min_divergence=3.0)


def tokens(content: str | None) -> list:
    return ["start", *(content or "").encode().lower().split(), "end"]


class ReferenceSuffixTree:
    """Dictionary-based reference model that scores each token using the longest retained suffix of its context."""

    def __init__(self, texts: list):
        self.following = defaultdict(Counter)
        for sequence in map(tokens, texts):
            for position in range(1, len(sequence)):
                for depth in range(min(position, RULES.max_depth) + 1):
                    self.following[tuple(sequence[position - depth : position])][
                        sequence[position]
                    ] += 1
        self.smoothed_total = self.following[()].total() + 0.5 * (
            len(self.following[()]) + 1
        )
        diverging_contexts = [
            context for context in self.following if context and self.diverges(context)
        ]
        self.retained = {
            (),
            *(
                context[start:]
                for context in diverging_contexts
                for start in range(len(context))
            ),
        }

    def own(self, context: tuple) -> dict:
        counts = self.following[context]
        return {
            word: (n - RULES.discount) / counts.total()
            for word, n in counts.items()
            if n >= RULES.min_count
        }

    def back_off(self, context: tuple) -> float:
        discounted_probs = self.own(context)
        return (1 - sum(discounted_probs.values())) / (
            1 - sum(self.probability(context[1:], word) for word in discounted_probs)
        )

    def probability(self, context: tuple, word) -> float:
        if not context:
            return (self.following[()][word] + 0.5) / self.smoothed_total
        return self.own(context).get(word) or self.back_off(context) * self.probability(
            context[1:], word
        )

    def diverges(self, context: tuple) -> bool:
        discounted_probs = self.own(context)
        divergence = sum(
            p * math.log(p / self.probability(context[1:], word))
            for word, p in discounted_probs.items()
        )
        divergence += (1 - sum(discounted_probs.values())) * math.log(
            self.back_off(context)
        )
        return self.following[
            context
        ].total() * divergence >= RULES.min_divergence + len(discounted_probs)

    def row(self, doc_id: int | None, content: str | None) -> tuple:
        sequence = tokens(content)
        base_score = 0.0
        score = 0.0
        for position, word in list(enumerate(sequence))[1:]:
            suffixes = (
                tuple(sequence[start:position])
                for start in range(max(position - RULES.max_depth, 0), position + 1)
            )
            score += math.log10(
                self.probability(
                    next(filter(self.retained.__contains__, suffixes)), word
                )
            )
            base_score += math.log10(self.probability((), word))
        return (
            doc_id,
            len(sequence) - 1,
            sum(word in self.following[()] for word in sequence),
            base_score,
            score,
        )


def make_patterned_text(seed: int) -> str:
    """Generate random letters mixed with phrases whose last word depends on the previous one, two or three words."""
    phrases = [*"abcdef", "g h", "p m X", "q m y", "r m m u", "s m m v", f"rare{seed}"]
    return " ".join(random.Random(seed).choices(phrases, k=25))


def test_scores_match_reference_for_any_broadcast_limit(spark):
    train_rows = [
        (seed, make_patterned_text(seed)) for seed in range(40)
    ] + EDGE_CASE_ROWS
    eval_rows = [*train_rows[35:], (50, make_patterned_text(50)), (51, text(51, 30))]
    reference = ReferenceSuffixTree([content for _, content in train_rows])
    assert {len(context) for context in reference.retained} == {0, 1, 2, 3} and (
        b"a",
        b"b",
    ) not in reference.retained
    vocabulary = [*reference.following[()], "an unknown word"]
    assert sum(
        reference.probability((b"r", b"m", b"m"), word) for word in vocabulary
    ) == pytest.approx(1)

    tree = train_suffix_tree(make_documents(spark, train_rows), RULES)
    assert tree.train_tokens == reference.following[()].total()
    expected = [reference.row(*row) for row in eval_rows]
    for broadcast_ngrams in (0, 30, 1_000_000):
        assert_rows_equal(
            score_documents(make_documents(spark, eval_rows), tree, broadcast_ngrams),
            expected,
        )


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = language_model_scores(spark, data_dir).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0


def test_tree_trained_on_empty_corpus_returns_zero_scores(spark):
    tree = train_suffix_tree(make_documents(spark, []), SuffixTreeConfig(max_depth=1))
    assert_rows_equal(
        score_documents(make_documents(spark, [(1, "a b")]), tree),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert score_documents(make_documents(spark, []), tree).isEmpty()


def test_pack_bundles_does_not_copy_into_arrow_memory_pool():
    records = np.random.default_rng(1).integers(1 << 62, size=(2, 100_000))
    arrow_bytes_before = pa.total_allocated_bytes()
    bundles = pack_bundles(records, np.arange(100_000) // 30_000)
    assert pa.total_allocated_bytes() - arrow_bytes_before < 1_000
    assert (unpack_bundles(pa.table(bundles), 2) == records).all()


@pytest.mark.parametrize("n_known", [0, 1, 4, 3_000])
def test_weight_index_finds_exactly_the_indexed_ngrams(n_known):
    ngrams = np.append(
        [0, -1, 2, 1],
        np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, 5_000),
    )
    weight_index = _WeightIndex(ngrams[:n_known], np.arange(n_known), np.zeros(n_known))
    positions = weight_index.find(ngrams)
    assert weight_index.root[positions[:n_known]].tolist() == list(range(n_known))
    assert (positions[:n_known] >= 0).all() and (positions[n_known:] == -1).all()
