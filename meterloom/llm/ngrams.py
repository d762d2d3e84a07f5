"""Compute exact counts of all words and frequent n-grams in a corpus.

An n-gram can be frequent only if its (n-1)-gram prefix and suffix both are, so each length takes one scan
that prunes nearly all other n-grams. Tasks pre-aggregate their own slices and shuffle the counts in
compressed bundles, bucketed by the hash of the full n-gram. A common word or phrase therefore produces one
entry per slice and never becomes a hot key.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.bloom import BloomFilter
from meterloom.llm.bundles import BUNDLE_SCHEMA, BY_NUMBER, pack_bundles, unpack_bundles
from meterloom.llm.corpus import estimate_num_partitions, stage_and_clean_up
from meterloom.llm.tasks import release_memory, find_run_starts, iter_text_slices
from meterloom.llm.words import HASH_BASE, RaggedArray, mix64, hash_whitespace_tokens
from meterloom.session import get_shuffle_partitions

# Arbitrary sentinel hashes that mark the start and end of every text.
START = 0x243F6A8885A308D3
END = 0x13198A2E03707344

_BUCKET_TEXT_BYTES = 6 << 20
_NGRAMS_PER_BATCH = 800_000
_NGRAM_SCHEMA = "gram long, context long, shorter long, parent long, count long"


def tokenize_with_boundaries(texts: pa.Array) -> RaggedArray:
    """Tokenize each text into word hashes, enclosed by ``START`` and ``END``."""
    words = hash_whitespace_tokens(texts)
    boundary_tokens = np.tile(np.array([START, END], np.uint64), len(texts))
    values = np.insert(words.values, np.repeat(words.offsets, 2)[1:-1], boundary_tokens)
    return RaggedArray(values, words.offsets + 2 * np.arange(len(texts) + 1))


def extend(grams: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram with one token appended."""
    return mix64(grams * HASH_BASE + tokens)


def estimate_num_buckets(texts: DataFrame) -> int:
    """Estimate the number of hash buckets needed for each bucket's n-grams to fit in one task."""
    return max(
        estimate_num_partitions(texts, _BUCKET_TEXT_BYTES),
        get_shuffle_partitions(texts.sparkSession),
    )


def assign_buckets(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition unsigned hashes into buckets, so n-grams sorted by hash are also sorted by bucket."""
    return ((grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int64
    )


def count_ngrams(
    texts: DataFrame,
    buckets: int,
    length: int = 1,
    min_count: int = 1,
    lower_order_counts: DataFrame | None = None,
) -> DataFrame:
    """Count and stage the n-grams of ``length`` tokens that occur at least ``min_count`` times.

    ``lower_order_counts`` holds the (n-1)-gram counts and is required when ``length`` is greater than 1.

    Each row has ``gram``, its ``count``, and the hashes of the n-gram without its last token (``context``),
    without its first (``shorter``) and without both (``parent``). An empty token sequence hashes to 0.
    """

    def compute_counts() -> DataFrame:
        frequent = (
            BloomFilter(lower_order_counts.filter(F.col("count") >= min_count), "gram")
            if length > 1
            else None
        )
        bundles = texts.mapInArrow(
            partial(_bundle_ngrams, length, frequent, buckets), BUNDLE_SCHEMA
        )
        return _add_up(bundles, length, min_count)

    return stage_and_clean_up(texts.sparkSession, compute_counts, f"ngrams-{length}")


def _bundle_ngrams(
    length: int,
    frequent: BloomFilter | None,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def flush(chunks: list[np.ndarray]) -> pa.RecordBatch:
        ngrams = np.concatenate(chunks, axis=1)
        chunks.clear()
        release_memory()
        grams, unique_indices, counts = _aggregate_counts(ngrams)
        return pack_bundles(
            np.vstack([ngrams.take(unique_indices, axis=1), counts]),
            assign_buckets(grams, buckets),
            BY_NUMBER,
        )

    pending: list[np.ndarray] = []
    for rows in iter_text_slices(batches):
        pending.append(
            _generate_candidates(
                tokenize_with_boundaries(rows["text"]), length, frequent
            )
        )
        if sum(chunk.shape[1] for chunk in pending) >= _NGRAMS_PER_BATCH:
            yield flush(pending)
    if pending:
        yield flush(pending)
    release_memory()


def _generate_candidates(
    tokens: RaggedArray, length: int, frequent: BloomFilter | None
) -> np.ndarray:
    """Return one column of ``length`` tokens for each occurrence of a potentially frequent n-gram."""
    if frequent is None:
        return tokens.values[None, :]
    maybe_frequent = frequent.may_hold(
        reduce(extend, [np.roll(tokens.values, -shift) for shift in range(length - 1)])
    )
    starts = np.flatnonzero(maybe_frequent[:-1] & maybe_frequent[1:])
    starts = starts[starts + length <= tokens.offsets[tokens.owners[starts] + 1]]
    return tokens.values[starts + np.arange(length)[:, None]]


def _aggregate_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, a representative index and the total count of each distinct ``ngrams`` column, sorted by hash."""
    grams = reduce(extend, ngrams)
    order = np.argsort(grams)
    grams = grams[order]
    starts = find_run_starts(grams)
    totals = (
        np.diff(starts, append=len(grams))
        if counts is None
        else np.add.reduceat(counts[order], starts)
    )
    return grams[starts], order[starts], totals.astype(np.uint64)


def _add_up(bundles: DataFrame, length: int, min_count: int) -> DataFrame:
    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        entries = unpack_bundles(bucket, length + 1, BY_NUMBER).view(np.uint64)
        _, unique_indices, counts = _aggregate_counts(entries[:-1], entries[-1])
        is_frequent = counts >= min_count
        ngrams = entries[:-1, unique_indices[is_frequent]]
        empty_hashes = np.zeros(is_frequent.sum(), np.uint64)
        views = {
            "gram": ngrams,
            "context": ngrams[:-1],
            "shorter": ngrams[1:],
            "parent": ngrams[1:-1],
        }
        hashes = {
            name: reduce(extend, view) if len(view) else empty_hashes
            for name, view in views.items()
        }
        return pa.table(
            {
                name: column.view(np.int64)
                for name, column in {**hashes, "count": counts[is_frequent]}.items()
            }
        )

    return bundles.groupBy("bucket").applyInArrow(aggregate_bucket, _NGRAM_SCHEMA)
