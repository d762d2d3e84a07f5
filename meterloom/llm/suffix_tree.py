"""Variable-order language model based on a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each node is a context, and its parent is that context without its oldest word. The root is a unigram model
with add-half smoothing. Every other node assigns each frequent successor its discounted relative frequency
and distributes the remaining probability mass over all other words in proportion to the parent distribution.
A node is retained if it, or one of its descendants, diverges sufficiently from its parent. Each token is
scored using the longest retained suffix of the preceding text.

The tree is stored as a single table of n-grams with additive weights. Descending to a node adds the log of
its back-off factor. If the token is a frequent successor of that node, a second weight replaces the parent's
estimate with the node's. The sum along a token's path is therefore its log probability at the deepest node,
so scoring is a join regardless of the size of the tree.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.corpus import null_to_empty, stage_and_clean_up
from meterloom.llm.ngrams import START, estimate_num_buckets, count_ngrams
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.staging import stage


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for building and pruning the tree.

    Contexts have up to ``max_depth`` words. A successor is frequent if it occurs at least ``min_count`` times,
    and ``discount`` is subtracted from its count. A node passes the divergence test if its occurrence count
    times its Kullback-Leibler divergence from its parent, in nats, is at least ``min_divergence`` plus
    ``divergence_per_successor`` for each frequent successor.
    """

    max_depth: int = 3
    min_count: int = 4
    discount: float = 0.9
    min_divergence: float = 5.0
    divergence_per_successor: float = 1.0


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree model.

    ``weights`` has one row per ``gram``, with its ``count``, root-level weight (``root``) and total weight
    from non-root nodes (``below``).
    """

    weights: DataFrame
    max_depth: int
    train_tokens: int
    vocabulary: int

    @property
    def unknown_word_score(self) -> float:
        return math.log10(0.5 / _smoothed_total(self.train_tokens, self.vocabulary))


def train_suffix_tree(
    docs_df: DataFrame, rules: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Train a suffix tree on the full ``text`` of every row.

    Each text is tokenized into words, with ASCII letters lowercased, followed by an end token.

    A null or empty text contributes only the end token, and duplicate rows are counted each time. Training
    on empty input produces a tree with an empty vocabulary that scores every text as 0.
    """
    if rules.max_depth < 1 or not 0 < rules.discount < rules.min_count:
        raise ValueError(
            "max_depth must be positive, and discount between 0 and min_count."
        )
    spark = docs_df.sparkSession
    texts = docs_df.select(null_to_empty("text").alias("text"))
    buckets = estimate_num_buckets(texts)
    unigrams = count_ngrams(texts, buckets)
    words_df = unigrams.filter(F.col("gram") != START)
    train_tokens, vocab_size = words_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    root_probs_df = words_df.withColumn(
        "p", (F.col("count") + 0.5) / _smoothed_total(train_tokens, vocab_size)
    )

    def build_edges() -> DataFrame:
        """Return each frequent successor with its probability at its node (``p``) and at the parent node (``q``)."""
        probs_df = stage_and_clean_up(
            spark,
            partial(_compute_successor_probabilities, texts, buckets, unigrams, rules),
            "tree-estimates",
        )
        parent_probs_df = _union_by_name(
            [
                df.selectExpr("gram AS shorter", "p AS q")
                for df in (root_probs_df, probs_df)
            ]
        )
        return join_skewed(probs_df, parent_probs_df, ["shorter"]).drop("shorter")

    def build_weights() -> DataFrame:
        edges_df = stage_and_clean_up(spark, build_edges, "tree-edges")
        return _compute_weights(words_df, _prune_nodes(edges_df, rules), edges_df)

    return SuffixTree(
        stage_and_clean_up(spark, build_weights, "suffix-tree"),
        rules.max_depth,
        train_tokens,
        vocab_size,
    )


def _compute_successor_probabilities(
    texts: DataFrame, buckets: int, unigrams: DataFrame, rules: SuffixTreeConfig
) -> DataFrame:
    """Return frequent n-grams with their context count (``occurrences``) and discounted probability (``p``)."""
    ngram_dfs = [unigrams]
    for length in range(2, rules.max_depth + 2):
        ngram_dfs.append(
            count_ngrams(texts, buckets, length, rules.min_count, ngram_dfs[-1])
        )
    contexts_df = _union_by_name(ngram_dfs[:-1]).filter(
        F.col("count") >= rules.min_count
    )
    context_counts_df = contexts_df.selectExpr(
        "gram AS context", "count AS occurrences"
    )
    successors_df = join_skewed(
        _union_by_name(ngram_dfs[1:]), context_counts_df, ["context"]
    )
    return successors_df.withColumn(
        "p", (F.col("count") - rules.discount) / F.col("occurrences")
    )


def _compute_weights(
    words_df: DataFrame, nodes_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    term_dfs = [
        words_df.selectExpr(
            "gram", "count", "log10(2 * count + 1) AS root", "0D AS below"
        ),
        nodes_df.selectExpr(
            "context AS gram", "occurrences AS count", "0D AS root", "back_off AS below"
        ),
        join_skewed(
            edges_df, nodes_df.select("context", "back_off"), ["context"]
        ).selectExpr("gram", "count", "0D AS root", "log10(p / q) - back_off AS below"),
    ]
    return (
        _union_by_name(term_dfs)
        .groupBy("gram")
        .agg(
            F.max("count").alias("count"),
            F.sum("root").alias("root"),
            F.sum("below").alias("below"),
        )
    )


def _smoothed_total(train_tokens: int, vocab_size: int) -> float:
    """Return the token count after adding 0.5 for each vocabulary word and for one out-of-vocabulary token."""
    return train_tokens + 0.5 * (vocab_size + 1)


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _prune_nodes(edges_df: DataFrame, rules: SuffixTreeConfig) -> DataFrame:
    """Return the contexts that pass the divergence test, along with all their suffixes."""
    back_off = (1 - F.sum("p")) / (1 - F.sum("q"))
    divergence = F.sum(F.col("p") * F.ln(F.col("p") / F.col("q"))) + (
        1 - F.sum("p")
    ) * F.ln(back_off)
    threshold = rules.min_divergence + rules.divergence_per_successor * F.count("*")
    candidates_df = edges_df.groupBy("context", "parent", "occurrences").agg(
        F.log10(back_off).alias("back_off"),
        (F.col("occurrences") * divergence >= threshold).alias("diverges"),
    )
    candidates_df = stage(candidates_df, "tree-candidates")
    level_dfs = [candidates_df.filter("diverges")]
    for _ in range(rules.max_depth - 2):
        level_dfs.append(
            candidates_df.join(
                level_dfs[-1].selectExpr("parent AS context").distinct(), "context"
            )
        )
    retained_df = (
        _union_by_name(level_dfs)
        .select(F.explode(F.array("context", "parent")).alias("context"))
        .distinct()
    )
    return stage(
        candidates_df.join(retained_df, "context").select(
            "context", "occurrences", "back_off"
        ),
        "tree-nodes",
    )
