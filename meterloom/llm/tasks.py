"""Utilities for keeping memory usage bounded in Spark's Python workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20

_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 10_000

Value = TypeVar("Value")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Return a getter that calls ``factory`` once per Python worker and caches the value across tasks.

    ``factory`` is broadcast together with everything it references, so its closure must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Value:
        if "value" not in broadcast.value:
            broadcast.value["value"] = cloudpickle.loads(broadcast.value["build"])()
            del broadcast.value["build"]
            release_memory()
        return broadcast.value["value"]

    return get_or_create


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    # The system pool is the C allocator, which also backs NumPy arrays and large Python objects.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class WordCache:
    """Memoizes a batch function over distinct words, caching results for up to ``capacity`` short words.

    Entries are stored in Arrow arrays. Python objects would use several times the memory, and much of it
    could not be released when the worker is reused for another job.
    """

    def __init__(
        self,
        compute_fn: Callable[[list], list],
        capacity: int,
        result_type: pa.DataType = pa.large_string(),
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)

    def __call__(self, words: pa.Array | list) -> pa.Array | list:
        """Return the result for each of the distinct ``words``, as an array or list to match the input."""
        if isinstance(words, list):
            return self(pa.array(words)).to_pylist()
        keys = words.cast(pa.large_binary())
        input_indices = pc.index_in(self._words, value_set=keys)
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        results = [self._results.filter(input_indices.is_valid())]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            uncached_words = words.take(
                miss_indices[start : start + _WORDS_PER_CALL]
            ).to_numpy(zero_copy_only=False)
            results.append(
                pa.array(self._compute(uncached_words.tolist()), self._results.type)
            )
        results = pa.concat_arrays(results)
        self._remember(keys.take(miss_indices), results[len(hit_indices) :])

        order = np.empty(len(words), np.int64)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(words))
        return results.take(order)

    def _remember(self, words: pa.Array, results: pa.Array) -> None:
        # No eviction: frequent words appear early, so words first seen after the cache fills are the least useful.
        short_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        if len(indices_to_cache := short_indices[: self._capacity - len(self._words)]):
            self._words = pa.concat_arrays([self._words, words.take(indices_to_cache)])
            self._results = pa.concat_arrays(
                [self._results, results.take(indices_to_cache)]
            )


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each with total weight at most ``limit`` excluding its last item."""
    return iter_runs((np.cumsum(weights) - weights) // limit)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` indices of each run of equal values."""
    return pairwise([*find_run_starts(values).tolist(), len(values)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices containing about ``slice_bytes`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        for start, end in split_by_weight(sizes, slice_bytes):
            yield batch.slice(start, end - start)
    release_memory()


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key_col`` so that no key spans multiple output tables.

    The number of rows per key must be bounded, since they are buffered in memory.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_key_start = int(find_run_starts(batch[key_col].to_numpy())[-1])
        if last_key_start or buffered and buffered[-1][key_col][0] != batch[key_col][0]:
            yield pa.Table.from_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)
