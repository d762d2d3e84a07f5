"""Distributed document scoring with a suffix tree of any size.

For each token, the tree is traversed for as long as the n-gram ending at that token is known. The most frequent
n-grams are broadcast and looked up map-side, which avoids hot keys. The rest are shuffled in compressed bundles
to the bucket that holds their weights, and the partial sums are returned in bundles too. Texts are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterloom.llm.bloom import BloomFilter
from meterloom.llm.bundles import BUNDLE_SCHEMA, pack_bundles, unpack_bundles
from meterloom.llm.corpus import null_to_empty, stage_and_clean_up
from meterloom.llm.ngrams import (
    assign_buckets,
    estimate_num_buckets,
    extend,
    tokenize_with_boundaries,
)
from meterloom.llm.suffix_tree import SuffixTree
from meterloom.llm.tasks import release_memory, iter_text_slices
from meterloom.llm.words import RaggedArray

MAX_BROADCAST_NGRAMS = 1_000_000

_RECORDS_PER_TASK = 1_000_000
_BYTES_PER_LOOKUP = 8
_ROW_BITS_PER_TASK, _ROW_BITS_PER_BLOCK = 33, 11
_WEIGHT_FIELDS = ("gram", "root", "below")
_SUM_FIELDS = ("known", "root", "below")
# The traversal emits two kinds of rows: one per document, and one per bundle of rare n-gram lookups.
_TRAVERSAL_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("row", "doc_id", "n_tokens", "bucket"), pa.int64()),
        **dict.fromkeys(_SUM_FIELDS, pa.float64()),
        "bundle": pa.binary(),
    }
)


def score_documents(
    docs: DataFrame, tree: SuffixTree, broadcast_ngrams: int = MAX_BROADCAST_NGRAMS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``base_score`` is the log10 probability under the root alone, and ``score`` under the full tree. Neither
    depends on ``broadcast_ngrams``, the maximum number of n-grams to broadcast.

    Every row is scored, including duplicates and null ids. A null or empty text has only the end-of-text token.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    is_common = F.col("count") >= _find_min_broadcast_count(
        tree.weights, broadcast_ngrams
    )
    rare = tree.weights.where(~is_common).drop("count")
    n_rare = rare.count()
    buckets = max(estimate_num_buckets(texts), n_rare // _RECORDS_PER_TASK)

    def traverse() -> DataFrame:
        common_weights = tree.weights.where(is_common).drop("count").toArrow()
        common = spark.sparkContext.broadcast(
            _WeightIndex(*(common_weights[name].to_numpy() for name in _WEIGHT_FIELDS))
        )
        traverse_partition = partial(
            _traverse_batches,
            common,
            BloomFilter(rare, "gram"),
            tree.max_depth,
            buckets,
        )
        return texts.mapInArrow(
            traverse_partition, from_arrow_schema(_TRAVERSAL_SCHEMA)
        )

    # Tasks assign their own row ids, which is safe because the ids are materialized once and never recomputed.
    traversal = stage_and_clean_up(spark, traverse, "tree-walks")
    rare_sums = _sum_rare_weights(
        traversal.where("bucket IS NOT NULL").select("bucket", "bundle"),
        rare,
        n_rare,
        buckets,
    )
    partial_sums = traversal.where("bucket IS NULL").unionByName(
        rare_sums, allowMissingColumns=True
    )
    totals = partial_sums.groupBy("row").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "n_tokens")),
        *(F.sum(name).alias(name) for name in _SUM_FIELDS),
    )
    base_score = F.col("n_tokens") * tree.unknown_word_score + F.col("root")
    return totals.select(
        "doc_id",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("below")).alias("score"),
    )


def _sum_rare_weights(
    lookups: DataFrame, rare: DataFrame, n_rare: int, buckets: int
) -> DataFrame:
    """Aggregate ``_SUM_FIELDS`` over the rare n-grams of each ``row``, coalescing small buckets."""

    def bundle_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [column.to_numpy().view(np.uint64) for column in batch.columns]
            yield _bundle_by_bucket(np.stack(fields), buckets, buckets_per_task)

    n_lookups = (
        lookups.agg(F.sum(F.octet_length("bundle"))).first()[0] or 0
    ) // _BYTES_PER_LOOKUP
    n_tasks = max(
        max(n_lookups, n_rare) // _RECORDS_PER_TASK,
        lookups.sparkSession.sparkContext.defaultParallelism,
    )
    buckets_per_task = max(buckets // n_tasks, 1)
    queries = lookups.selectExpr(
        f"bucket DIV {buckets_per_task} AS bucket", "bundle", "true AS asks"
    )
    weights = (
        rare.select(*_WEIGHT_FIELDS)
        .mapInArrow(bundle_weights, BUNDLE_SCHEMA)
        .withColumn("asks", F.lit(False))
    )
    # A cogroup is equivalent, but would start separate Python workers while the traversal's still hold their memory.
    partial_sums = (
        queries.union(weights)
        .groupBy("bucket")
        .applyInArrow(_look_up_bucket_weights, BUNDLE_SCHEMA)
    )
    return partial_sums.groupBy("bucket").applyInArrow(
        _add_up, "row long, known double, root double, below double"
    )


def _find_min_broadcast_count(weights: DataFrame, limit: int) -> int:
    """Return a count threshold that at most ``limit`` n-grams reach, using a histogram of at most a few hundred bins."""
    bins = weights.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.max("count"), F.count("*")
    )
    for _, max_count, n_ngrams in sorted(bins.collect(), reverse=True):
        if (limit := limit - n_ngrams) < 0:
            return max_count + 1
    return 0


class _WeightIndex:
    """Weights sorted by n-gram hash. Hashes are uniform, so their high bits locate an entry to within a few positions."""

    def __init__(self, grams: np.ndarray, root: np.ndarray, below: np.ndarray):
        order = np.argsort(grams.view(np.uint64))
        self.grams = grams.view(np.uint64)[order]
        self.root = root[order]
        self.below = below[order]
        bits = max(len(grams).bit_length(), 1)
        self._shift = np.uint64(64 - bits)
        starts = np.searchsorted(
            self.grams, np.arange(1 << bits, dtype=np.uint64) << self._shift
        )
        self._starts = starts.astype(np.int32)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram, or -1 if it is not found."""
        grams, indices = grams.view(np.uint64), np.full(len(grams), -1)
        pending = np.arange(len(grams))
        positions = self._starts[(grams >> self._shift).view(np.int64)]
        while len(pending) and len(self.grams):
            candidates = self.grams.take(positions, mode="clip")
            found = np.flatnonzero(candidates == grams)
            indices[pending[found]] = positions[found]
            remaining = np.flatnonzero(
                (candidates < grams) & (positions < len(self.grams) - 1)
            )
            pending = pending[remaining]
            grams = grams[remaining]
            positions = positions[remaining] + 1
        return indices


def _accumulate_weights(
    sums: np.ndarray, text_indices: np.ndarray, grams: np.ndarray, weights: _WeightIndex
) -> np.ndarray:
    """Add each n-gram's weights to its text's column of ``sums`` in place, and return a mask of the n-grams found."""
    weight_indices = weights.find(grams)
    found = weight_indices >= 0
    text_indices, weight_indices = text_indices[found], weight_indices[found]
    root = weights.root[weight_indices]
    below = weights.below[weight_indices]
    sums += [
        np.bincount(text_indices, values, sums.shape[1])
        for values in (root > 0, root, below)
    ]
    return found


def _traverse_tree(
    tokens: RaggedArray, common: _WeightIndex, rare: BloomFilter, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ``_SUM_FIELDS`` over its common n-grams, and the candidate rare n-grams with their text indices."""
    text_indices = tokens.owners
    grams = tokens.values
    positions = np.arange(len(tokens.values))
    sums = np.zeros((len(_SUM_FIELDS), len(tokens.lengths)))
    lookups = []
    for depth in range(max_depth + 1):
        if depth:
            grams = extend(np.roll(grams, 1), tokens.values)
            positions = positions[
                positions - depth >= tokens.offsets[text_indices[positions]]
            ]
        is_active = _accumulate_weights(
            sums, text_indices[positions], grams[positions], common
        )
        candidates = np.flatnonzero(~is_active)
        candidates = candidates[rare.may_hold(grams[positions[candidates]])]
        lookups.append(
            np.stack(
                [
                    grams[positions[candidates]],
                    text_indices[positions[candidates]].view(np.uint64),
                ]
            )
        )
        is_active[candidates] = True
        positions = positions[is_active]
    return sums, np.concatenate(lookups, axis=1)


def _traverse_batches(
    common: Broadcast[_WeightIndex],
    rare: BloomFilter,
    max_depth: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        lookups = np.concatenate(pending, axis=1)
        pending.clear()
        release_memory()
        bundles = _bundle_by_bucket(lookups, buckets)
        return _build_traversal_batch(
            bucket=bundles["bucket"], bundle=bundles["bundle"]
        )

    release_memory()
    row_offset = TaskContext.get().partitionId() << _ROW_BITS_PER_TASK
    pending = []
    for batch in iter_text_slices(batches):
        tokens = tokenize_with_boundaries(batch["text"])
        sums, lookups = _traverse_tree(tokens, common.value, rare, max_depth)
        row_ids = row_offset + np.arange(len(batch))
        yield _build_traversal_batch(
            row=row_ids,
            doc_id=batch["doc_id"],
            n_tokens=tokens.lengths - 1,
            **dict(zip(_SUM_FIELDS, sums)),
        )
        lookups[1] += np.uint64(row_offset)
        row_offset += len(batch)
        pending.append(lookups)
        if sum(chunk.shape[1] for chunk in pending) >= _RECORDS_PER_TASK:
            yield flush()
    if pending:
        yield flush()
    release_memory()


def _build_traversal_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    (size,) = set(map(len, columns.values()))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(size, field.type))
            for field in _TRAVERSAL_SCHEMA
        ],
        _TRAVERSAL_SCHEMA,
    )


def _bundle_by_bucket(
    records: np.ndarray, buckets: int, buckets_per_task: int = 1
) -> pa.RecordBatch:
    """Pack records into bundles, bucketed by the n-gram in their first field. Sorts ``records`` in place."""
    order = np.argsort(records[0])
    for field in records:
        field[:] = field[order]
    return pack_bundles(
        records, assign_buckets(records[0], buckets) // buckets_per_task
    )


def _look_up_bucket_weights(bundles: pa.Table) -> pa.Table:
    """Return one bucket's partial sums for each row, bundled by blocks of row ids."""
    grams, row_ids = unpack_bundles(bundles.filter(pc.field("asks")), 2)
    known_grams, root, below = unpack_bundles(bundles.filter(~pc.field("asks")), 3)
    row_indices, distinct_rows = pd.factorize(row_ids, sort=True)
    sums = np.zeros((len(_SUM_FIELDS), len(distinct_rows)))
    _accumulate_weights(
        sums,
        row_indices,
        grams,
        _WeightIndex(known_grams, root.view(float), below.view(float)),
    )
    return pa.table(
        pack_bundles(
            np.vstack([distinct_rows, sums.view(np.int64)]),
            distinct_rows >> _ROW_BITS_PER_BLOCK,
        )
    )


def _add_up(answers: pa.Table) -> pa.Table:
    row_ids, *partial_sums = unpack_bundles(answers, 1 + len(_SUM_FIELDS))
    row_indices, distinct_rows = pd.factorize(row_ids)
    return pa.table(
        [
            distinct_rows,
            *(np.bincount(row_indices, values.view(float)) for values in partial_sums),
        ],
        ["row", *_SUM_FIELDS],
    )
