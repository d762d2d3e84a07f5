"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a directory with the following layout. All numbers are little-endian.

``ids-N.bin``      concatenated token ids of each document, in ascending ``doc_id`` order across shards
``index-N.bin``    for keys that hash to partition N: the byte length of a minimal perfect hash, the hash
                   itself, and one ``_SLOT_DTYPE`` record per key. Its fingerprint detects unknown keys.
``keys/``          the stored ``doc_id`` values as Parquet, used for listing but not for lookups
``manifest.json``  the id dtype, the starting token offset of each shard and the number of index partitions

Tasks write to a unique temporary file and then rename it, so task retries are safe. The manifest is written
last, and a directory without one is not a valid store.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.corpus import (
    estimate_num_partitions,
    select_texts_with_id,
    merge_duplicate_ids,
)
from meterloom.llm.perfect_hash import PerfectHash
from meterloom.llm.tasks import (
    SLICE_BYTES,
    iter_runs,
    split_by_weight,
    iter_text_slices,
)
from meterloom.llm.tokenization import get_smallest_id_type, broadcast_encoder
from meterloom.llm.words import mix64
from meterloom.session import get_shuffle_partitions
from meterloom.toolkit.folders import (
    exists,
    to_absolute_uri,
    escape_glob,
    resolve_arrow_path,
)
from meterloom.toolkit.staging import stage

SHARD_TEXT_BYTES = 1 << 30
KEYS_PER_INDEX_PART = 100_000

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_HEADER_BYTES = 8
_SPARK_HASH_SEED = 42


def write_token_store(
    docs_df: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    keys_per_index_part: int = KEYS_PER_INDEX_PART,
) -> "TokenStore":
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new store keyed by ``doc_id``.

    Defaults to one shard per shuffle partition, or one per ``SHARD_TEXT_BYTES`` of text if that gives more.

    A null or empty text is stored as just ``end_id``, and rows with a null id are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest text. Empty input produces an empty store.
    """
    spark = docs_df.sparkSession
    if exists(spark, f"{store_dir}/keys"):
        raise FileExistsError(f"{store_dir} already holds a token store.")
    texts_df = merge_duplicate_ids(
        select_texts_with_id(docs_df),
        lambda grouped: grouped.agg(F.min("text").alias("text")),
    )
    uri = to_absolute_uri(spark, store_dir)
    id_type = get_smallest_id_type(tokenizer_path, end_id)
    shards = shards or max(
        get_shuffle_partitions(spark),
        estimate_num_partitions(texts_df, SHARD_TEXT_BYTES),
    )

    locations_df = stage(
        _write_ids(texts_df, uri, shards, tokenizer_path, end_id, id_type),
        "token-places",
    )
    shard_stats = (
        locations_df.groupBy("shard")
        .agg(F.count("*").alias("docs"), F.sum("n_tokens").alias("ids"))
        .collect()
    )
    num_parts = sum(row.docs for row in shard_stats) // keys_per_index_part + 1
    _write_index(locations_df, uri, num_parts).write.parquet(f"{store_dir}/keys")

    tokens_per_shard = {row.shard: row.ids for row in shard_stats}
    shard_starts = list(
        accumulate(
            (tokens_per_shard.get(shard, 0) for shard in range(shards)), initial=0
        )
    )
    with _open_atomic_output(uri, "manifest.json") as manifest:
        manifest.write(
            json.dumps(
                {
                    "id_type": id_type,
                    "shard_starts": shard_starts,
                    "index_parts": num_parts,
                }
            ).encode()
        )
    return TokenStore(uri)


def read_stored_keys(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document in the store."""
    return spark.read.schema("doc_id long").parquet(f"{escape_glob(store_dir)}/keys")


class TokenStore:
    """Reader for the store at an absolute path or URI. Supports point lookups without Spark and bulk reads with it."""

    def __init__(self, uri: str):
        self.uri = uri
        with _open(uri, "manifest.json") as file:
            manifest = json.loads(file.read())
        self.id_type = np.dtype(manifest["id_type"])
        self._shard_starts = np.array(manifest["shard_starts"], np.int64)
        self._index_parts = manifest["index_parts"]
        self._hashes: dict[int, tuple[PerfectHash, int]] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return the document's token ids, or None if it is not stored.

        Once the perfect hash for its index partition is cached, a lookup takes two small reads.
        """
        key = np.array([doc_id], "<i8")
        part = (
            xxhash.xxh64_intdigest(key.tobytes(), _SPARK_HASH_SEED) >> 1
        ) % self._index_parts
        for _, shard, offset, n_tokens in self._find(part, key)[1].tolist():
            with _open(self.uri, _ids_file(shard)) as file:
                return self._read_ids(file, offset, n_tokens)
        return None

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Return one row per distinct ``doc_id`` in ``keys_df``, skipping unknown and null keys.

        The columns are ``doc_id``, ``shard``, ``offset``, ``n_tokens``, ``start`` (the total token count of
        all preceding documents) and ``ids`` (packed little-endian 32-bit integers).
        """

        def lookup_locations(
            group_key: tuple[pa.Scalar, ...], table: pa.Table
        ) -> pa.Table:
            doc_ids, slots = self._find(
                group_key[0].as_py(), table["doc_id"].to_numpy()
            )
            return pa.table(
                {
                    "doc_id": doc_ids,
                    **{name: slots[name].copy() for name in _SLOT_DTYPE.names[1:]},
                }
            )

        distinct_df = keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        locations_df = (
            _with_index_part(distinct_df, self._index_parts)
            .groupBy("part")
            .applyInArrow(lookup_locations, _LOCATION_SCHEMA)
        )
        # These rows are small but trigger heavy I/O, so set the partition count explicitly instead of by data size.
        sorted_df = locations_df.repartition(
            get_shuffle_partitions(keys_df.sparkSession), "shard"
        ).sortWithinPartitions("shard", "offset")
        return sorted_df.mapInArrow(
            self._fetch, f"{_LOCATION_SCHEMA}, start long, ids binary"
        )

    def _find(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in one index partition and return the matching keys and their slots."""
        filesystem, store_dir = resolve_arrow_path(self.uri)
        if (
            part not in self._hashes
            and not filesystem.get_file_info(f"{store_dir}/{_index_file(part)}").is_file
        ):
            return keys[:0], np.zeros(0, _SLOT_DTYPE)
        with _open(self.uri, _index_file(part)) as file:
            if part not in self._hashes:
                hash_length = int.from_bytes(file.read(_HEADER_BYTES), "little")
                self._hashes[part] = (
                    PerfectHash.from_bytes(file.read(hash_length)),
                    _HEADER_BYTES + hash_length,
                )
            perfect_hash, slots_offset = self._hashes[part]
            slot_indices = perfect_hash.slots(keys)
            keys, slot_indices = (
                keys[slot_indices >= 0],
                slot_indices[slot_indices >= 0],
            )
            start, end = (
                (int(slot_indices.min()), int(slot_indices.max()) + 1)
                if len(keys)
                else (0, 0)
            )
            slot_bytes = file.read_at(
                (end - start) * _SLOT_DTYPE.itemsize,
                slots_offset + start * _SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(slot_bytes, _SLOT_DTYPE)[slot_indices - start]
        is_stored = slots["fingerprint"] == _fingerprint_keys(keys)
        return keys[is_stored], slots[is_stored]

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start:end]
            for batch in batches
            for start, end in iter_runs(batch["shard"].to_numpy())
        )
        for shard, shard_slices in groupby(
            slices, lambda locations: locations["shard"][0].as_py()
        ):
            with _open(self.uri, _ids_file(shard)) as file:
                for locations in shard_slices:
                    offsets, lengths = (
                        locations["offset"].to_numpy(),
                        locations["n_tokens"].to_numpy(),
                    )
                    locations = locations.append_column(
                        "start", pa.array(offsets + self._shard_starts[shard])
                    )
                    for start, end in split_by_weight(lengths, SLICE_BYTES):
                        spans = zip(
                            offsets[start:end].tolist(), lengths[start:end].tolist()
                        )
                        ids = [
                            self._read_ids(file, *span).astype("<u4").tobytes()
                            for span in spans
                        ]
                        yield locations[start:end].append_column(
                            "ids", pa.array(ids, pa.binary())
                        )

    def _read_ids(self, file: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        bytes_per_id = self.id_type.itemsize
        return np.frombuffer(
            file.read_at(n_tokens * bytes_per_id, offset * bytes_per_id),
            self.id_type,
            count=n_tokens,
        )


def _write_ids(
    texts_df: DataFrame,
    uri: str,
    shards: int,
    tokenizer_path: str,
    end_id: int,
    id_type: str,
) -> DataFrame:
    """Return the location of each document. The shards are written as a side effect of evaluating the result."""
    get_encoder = broadcast_encoder(
        texts_df.sparkSession, tokenizer_path, end_id, id_type
    )
    bytes_per_id = np.dtype(id_type).itemsize
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "shard": pa.int32(),
            "offset": pa.int64(),
            "n_tokens": pa.int64(),
        }
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        with _open_atomic_output(uri, _ids_file(shard)) as file:
            for batch in iter_text_slices(batches, 4 * SLICE_BYTES):
                locations = []
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"])
                ):
                    n_tokens = file.write(ids) // bytes_per_id
                    locations.append(
                        {
                            "doc_id": doc_id,
                            "shard": shard,
                            "offset": offset,
                            "n_tokens": n_tokens,
                        }
                    )
                    offset += n_tokens
                yield pa.RecordBatch.from_pylist(locations, schema)

    sorted_df = texts_df.repartitionByRange(shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    return sorted_df.mapInArrow(write_shard, _LOCATION_SCHEMA)


def _write_index(locations_df: DataFrame, uri: str, num_parts: int) -> DataFrame:
    """Return the indexed keys. The index partitions are written as a side effect of evaluating the result."""

    def write_part(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys = table["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        slot_indices = perfect_hash.slots(keys)
        slots = np.zeros(len(keys), _SLOT_DTYPE)
        header = perfect_hash.to_bytes()
        slots["fingerprint"][slot_indices] = _fingerprint_keys(keys)
        for name in _SLOT_DTYPE.names[1:]:
            slots[name][slot_indices] = table[name].to_numpy()
        with _open_atomic_output(uri, _index_file(group_key[0].as_py())) as file:
            file.write(
                len(header).to_bytes(_HEADER_BYTES, "little") + header + slots.tobytes()
            )
        return table.select(["doc_id"])

    return (
        _with_index_part(locations_df, num_parts)
        .groupBy("part")
        .applyInArrow(write_part, "doc_id long")
    )


def _with_index_part(df: DataFrame, num_parts: int) -> DataFrame:
    return df.withColumn(
        "part", F.shiftrightunsigned(F.xxhash64("doc_id"), 1) % num_parts
    )


def _fingerprint_keys(keys: np.ndarray) -> np.ndarray:
    return mix64(~keys.view(np.uint64))


def _ids_file(shard: int) -> str:
    return f"ids-{shard:06d}.bin"


def _index_file(part: int) -> str:
    return f"index-{part:06d}.bin"


def _open(uri: str, name: str) -> pa.NativeFile:
    filesystem, store_dir = resolve_arrow_path(uri)
    return filesystem.open_input_file(f"{store_dir}/{name}")


@contextmanager
def _open_atomic_output(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file and rename it to ``name`` once the write succeeds."""
    filesystem, store_dir = resolve_arrow_path(uri)
    filesystem.create_dir(store_dir)
    temp_path = f"{store_dir}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, f"{store_dir}/{name}")
