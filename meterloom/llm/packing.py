"""Pack documents into fixed-length training sequences with balanced compute cost.

With attention masked between documents, a sequence with one long piece costs more than one with many short
pieces, and the most expensive sequence in a training step becomes a straggler that stalls all other devices.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.corpus import (
    estimate_num_partitions,
    deduplicate_with_counts,
    select_texts_with_id,
    estimate_row_bytes,
)
from meterloom.llm.tokenization import broadcast_encoder

POOL_BYTES = 4 << 20

_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of n tokens. A layer of width d takes 24*d^2*n + 4*d*n^2 FLOPs; the default is d = 768."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def __call__(self, num_tokens: int) -> float:
        return float(
            self.linear * num_tokens + self.quadratic * num_tokens * num_tokens
        )


class Placement(NamedTuple):
    """Assignment of a document's tokens ``start`` to ``start + length`` to ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    cost_model: AttentionCost = AttentionCost(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``, the
    piece's ``cost``, and its ``ids`` as little-endian 32-bit integers.

    Documents are hash-partitioned into pools of about ``pool_bytes``, which shuffles the texts once. Each
    pool is tokenized, then packed by ``pack_balanced``, and needs less than one sequence of padding. The
    result does not depend on how the input is partitioned.

    Null or empty text is encoded as just ``end_id``. Rows with a null ID are dropped. Duplicate rows are
    packed once per occurrence, across as many pools as needed. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    num_pools = estimate_num_partitions(select_texts_with_id(docs), pool_bytes)
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        encoded = zip(
            pool["doc_id"].to_pylist(),
            get_encoder().encode(pool["text"]),
            pool["repeats"].to_pylist(),
        )
        pool_docs = sorted(
            (doc_id, ids) for doc_id, ids, repeats in encoded for _ in range(repeats)
        )
        lengths = [len(ids) // _ID_BYTES for _, ids in pool_docs]
        pool_id, pieces = key[0].as_py(), []
        for doc_idx, start, length, sequence, offset in pack_balanced(
            lengths, capacity, cost_model
        ):
            doc_id, ids = pool_docs[doc_idx]
            pieces.append(
                {
                    "doc_id": doc_id,
                    "start": start,
                    "length": length,
                    "doc_tokens": lengths[doc_idx],
                    "sequence_id": sequence * num_pools + pool_id,
                    "offset": offset,
                    "cost": cost_model(length),
                    "ids": ids[start * _ID_BYTES : (start + length) * _ID_BYTES],
                }
            )
        return pa.Table.from_pylist(
            sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))
        )

    return (
        _assign_pools(deduplicate_with_counts(docs), num_pools, pool_bytes)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def _assign_pools(texts: DataFrame, num_pools: int, pool_bytes: int) -> DataFrame:
    """Assign each row a ``pool``, splitting its ``repeats`` across consecutive pools in chunks of at most pool size."""
    max_repeats = F.greatest(F.floor(pool_bytes / estimate_row_bytes()), F.lit(1))
    remaining_repeats = F.posexplode(
        F.sequence("repeats", F.lit(1), -max_repeats)
    ).alias("step", "left")
    return texts.select("doc_id", "text", remaining_repeats).select(
        "doc_id",
        "text",
        F.least("left", max_repeats).alias("repeats"),
        (
            (F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_pools)) + F.col("step"))
            % num_pools
        ).alias("pool"),
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost_model: AttentionCost
) -> Iterator[Placement]:
    """Pack documents into the minimum number of sequences, greedily balancing their cost.

    Long documents first fill whole sequences. The remaining pieces are assigned, longest first, to the
    lowest-cost sequence with enough space. A piece that fits nowhere is split to fill the emptiest sequence.
    """
    num_full_sequences, pending = 0, []
    for doc_idx, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            yield Placement(doc_idx, start, capacity, num_full_sequences, 0)
            num_full_sequences += 1
        if remainder := length % capacity:
            pending.append((-remainder, doc_idx, length - remainder))
    heapify(pending)

    # Piece lengths never increase, so a sequence with enough space stays eligible until it is selected.
    eligible_by_cost = [
        (0.0, sequence, 0)
        for sequence in range(num_full_sequences, -(-sum(lengths) // capacity))
    ]
    others_by_usage = []
    while pending:
        neg_length, doc_idx, start = heappop(pending)
        length = -neg_length
        while others_by_usage and others_by_usage[0][0] + length <= capacity:
            used_tokens, total_cost, sequence = heappop(others_by_usage)
            heappush(eligible_by_cost, (total_cost, sequence, used_tokens))
        if eligible_by_cost:
            total_cost, sequence, used_tokens = heappop(eligible_by_cost)
        else:
            used_tokens, total_cost, sequence = heappop(others_by_usage)
        placed_tokens = min(length, capacity - used_tokens)
        yield Placement(doc_idx, start, placed_tokens, sequence, used_tokens)
        heappush(
            others_by_usage,
            (
                used_tokens + placed_tokens,
                total_cost + cost_model(placed_tokens),
                sequence,
            ),
        )
        if placed_tokens < length:
            heappush(pending, (placed_tokens - length, doc_idx, start + placed_tokens))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``capacity``, attention mask ``lengths``, and ``cost``."""
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"])
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("cost").alias("cost"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, F.lit(capacity * _ID_BYTES), padding).alias("ids"),
            F.col("parts.length").alias("lengths"),
            "cost",
        )
    )
