"""Detect benchmark items in a corpus, even if their sentences were reordered or interleaved with other text.

A seed is an n-gram of ``min_match`` words, the shortest possible tile. Documents and items are joined on
their seeds, and each candidate pair is aligned by greedy string tiling. A pair matches if its tiles cover
enough of the item. Case and punctuation are ignored. Document texts are read once and never shuffled, and
the benchmark may be of any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.bloom import BloomFilter
from meterloom.llm.corpus import select_texts_with_id, null_to_empty, exclude_ids
from meterloom.llm.tasks import iter_runs, iter_text_slices
from meterloom.llm.tiling import find_greedy_tiles
from meterloom.llm.words import hash_normalized_tokens, hash_sliding_windows
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.staging import stage

MIN_MATCH = 4
MIN_COVERAGE = 0.5

_LONG_LIST_TYPE = pa.list_(pa.int64())
_TILE_LIST_TYPE = pa.list_(
    pa.struct({"item_word": pa.int64(), "doc_word": pa.int64(), "length": pa.int64()})
)
_GAP_TOKEN = 0


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each ``doc_id`` and ``item_id`` pair whose tiles cover at least ``min_coverage`` of the item's words.

    The result also includes the ``coverage`` and the ``tiles``, each with a word offset in both texts and a length.

    Texts with fewer than ``min_match`` words, including null and empty ones, never match. Documents with a
    null id are dropped, but an item's id may be null. Duplicate rows in either table count once, and the
    result is empty if either table is empty.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    keyed_items = benchmark.select(
        "item_id", null_to_empty("text").alias("text")
    ).withColumn("item", F.xxhash64("text"))
    items = stage(
        _build_item_seeds(keyed_items.select("item", "text").distinct(), min_match),
        "benchmark-items",
    )
    seed_filter = BloomFilter(items.select(F.explode("seeds").alias("seed")), "seed")
    excerpts = stage(
        _extract_candidate_excerpts(
            select_texts_with_id(docs), seed_filter, min_match
        ).dropDuplicates(["doc"]),
        "excerpts",
    )

    doc_seeds = excerpts.select("doc", F.explode("seeds").alias("seed"))
    probe_seeds = _select_probe_seeds(items, doc_seeds, min_match, min_coverage)
    candidates = (
        join_skewed(doc_seeds, probe_seeds, ["seed"]).select("doc", "item").distinct()
    )
    pairs = join_skewed(
        candidates.join(excerpts.drop("seeds"), "doc"), items.drop("seeds"), ["item"]
    )
    covered_words = F.aggregate(
        "tiles.length", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    tiled_pairs = _tile(pairs, min_match).withColumn(
        "coverage", covered_words / F.col("n_words")
    )
    overlaps = join_skewed(
        tiled_pairs.filter(F.col("coverage") >= min_coverage),
        keyed_items.drop("text").distinct(),
        ["item"],
    )
    return overlaps.select("doc_id", "item_id", "coverage", "tiles")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one row per distinct ``doc_id`` with a ``contaminated`` flag and the number of matches, ``n_items``.

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by smallest id.
    They are null and 0 if no item matches.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, min_match, min_coverage)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias(
                "item_id"
            ),
            F.max("coverage").alias("coverage"),
        )
    )
    docs_with_stats = (
        select_texts_with_id(docs)
        .select("doc_id")
        .distinct()
        .join(overlap_stats, "doc_id", "left")
    )
    return docs_with_stats.fillna(0, ["n_items", "coverage"]).select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or has a benchmark overlap, and return the rest unchanged."""
    return exclude_ids(docs, find_overlaps(docs, benchmark, min_match, min_coverage))


def _build_item_seeds(items: DataFrame, min_match: int) -> DataFrame:
    def compute_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            word_hashes = list(
                map(hash_normalized_tokens(batch["text"]).of, range(len(batch)))
            )
            yield pa.record_batch(
                {
                    "item": batch["item"],
                    "item_words": pa.array(
                        [hashes.view(np.int64) for hashes in word_hashes],
                        _LONG_LIST_TYPE,
                    ),
                    "seeds": pa.array(
                        [
                            hash_sliding_windows(hashes, min_match).view(np.int64)
                            for hashes in word_hashes
                        ],
                        _LONG_LIST_TYPE,
                    ),
                }
            )

    return items.mapInArrow(
        compute_seeds, "item long, item_words array<long>, seeds array<long>"
    ).filter(F.size("seeds") > 0)


def _extract_candidate_excerpts(
    texts: DataFrame, seed_filter: BloomFilter, min_match: int
) -> DataFrame:
    """Extract each document's seeds that pass the Bloom filter and the words they cover. No tile can lie elsewhere."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            word_hashes = hash_normalized_tokens(batch["text"])
            seeds = hash_sliding_windows(word_hashes.values, min_match).view(np.int64)
            hits = np.flatnonzero(seed_filter.may_hold(seeds))
            row_indices = np.searchsorted(word_hashes.offsets, hits, side="right") - 1
            within_doc = hits + min_match <= word_hashes.offsets[row_indices + 1]
            hits = hits[within_doc]
            row_indices = row_indices[within_doc]

            columns = {"seeds": [], "doc_words": [], "positions": []}
            for start, end in iter_runs(row_indices):
                covered_indices = np.unique(
                    hits[start:end, None] + np.arange(min_match)
                )
                gaps = np.flatnonzero(np.diff(covered_indices) > 1) + 1
                columns["seeds"].append(np.unique(seeds[hits[start:end]]))
                columns["doc_words"].append(
                    np.insert(
                        word_hashes.values[covered_indices].view(np.int64),
                        gaps,
                        _GAP_TOKEN,
                    )
                )
                columns["positions"].append(
                    np.insert(
                        covered_indices - word_hashes.offsets[row_indices[start]],
                        gaps,
                        -1,
                    )
                )
            ids = batch.select(["doc_id", "doc"]).take(np.unique(row_indices))
            list_arrays = [
                pa.array(column, _LONG_LIST_TYPE) for column in columns.values()
            ]
            yield pa.record_batch(
                [*ids.columns, *list_arrays], [*ids.column_names, *columns]
            )

    schema = "doc_id long, doc long, seeds array<long>, doc_words array<long>, positions array<long>"
    return texts.withColumn("doc", F.xxhash64("doc_id", "text")).mapInArrow(
        extract_excerpts, schema
    )


def _select_probe_seeds(
    items: DataFrame, doc_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select each item's rarer seeds, at least one of which a document must contain to reach ``min_coverage``.

    This is prefix filtering: the most frequent seeds are dropped as long as they cannot reach the coverage on
    their own. A phrase common to many items and documents therefore does not cause a join explosion, and no
    overlap is missed.
    """
    doc_frequencies = doc_seeds.groupBy("seed").agg(F.count("*").alias("docs"))
    item_seeds = items.select("item", F.posexplode("seeds").alias("position", "seed"))
    sorted_seeds = F.sort_array(
        F.collect_list(
            F.struct("position", "seed", F.coalesce("docs", F.lit(0)).alias("docs"))
        )
    )
    max_frequency_per_word = f"""transform(sequence(1, size(seeds) + {min_match - 1}),
        word -> array_max(slice(seeds, greatest(word - {min_match - 1}, 1), least(word, {min_match})).docs))"""
    required_words = (
        f"greatest(int(floor({min_coverage}D * (size(seeds) + {min_match - 1}))), 1)"
    )
    return (
        join_skewed(item_seeds, doc_frequencies, ["seed"], "left")
        .groupBy("item")
        .agg(sorted_seeds.alias("seeds"))
        .withColumn(
            "bound",
            F.expr(
                f"element_at(sort_array({max_frequency_per_word}, false), {required_words})"
            ),
        )
        .select("item", "bound", F.inline("seeds"))
        .filter(F.col("docs").between(1, F.col("bound")))
        .select("item", "seed")
        .distinct()
    )


def _tile(pairs: DataFrame, min_match: int) -> DataFrame:
    def compute_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tilings = []
            for item_words, doc_words, positions in zip(
                batch["item_words"], batch["doc_words"], batch["positions"]
            ):
                tiles = find_greedy_tiles(
                    item_words.values.to_numpy().tolist(),
                    doc_words.values.to_numpy().tolist(),
                    min_match,
                )
                tilings.append(
                    [
                        (item_start, positions[excerpt_start].as_py(), length)
                        for item_start, excerpt_start, length in sorted(tiles)
                    ]
                )
            yield batch.select(["doc_id", "item", "n_words"]).append_column(
                "tiles", pa.array(tilings, _TILE_LIST_TYPE)
            )

    schema = "doc_id long, item long, n_words int, tiles array<struct<item_word: long, doc_word: long, length: long>>"
    return pairs.withColumn("n_words", F.size("item_words")).mapInArrow(
        compute_tiles, schema
    )
