"""Detect cliques of mutually similar near-duplicates without pairwise comparisons.

Take any set of shingles as the core. If two texts are missing a and a' of its c shingles and have b and b'
extra ones, their Jaccard similarity is at least (c - a - a') / (c + b + b'). This bound reaches a threshold t
if each text satisfies a + t * b <= (1 - t) * c / 2, so all texts this close to the same core form a clique.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.toolkit.joins import join_skewed

_CORE_SAMPLE_SIZE = 15


def mark_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Replace each ``node``'s sorted ``shingles`` with ``in_clique``: whether it is close to its group's core.

    Groups are keyed by ``crowd``. The core is the set of shingles shared by a majority of a small sample of the
    group. A poor core makes the clique smaller, but never causes false positives.
    """

    def compute_core(group_key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        values, counts = np.unique(
            np.concatenate(decode_shingle_arrays(sample["shingles"])),
            return_counts=True,
        )
        return pa.table(
            {
                "crowd": [group_key[0]],
                "core": [values[2 * counts > len(sample)].tobytes()],
            }
        )

    def is_close_to_core(shingles: np.ndarray, core: np.ndarray) -> bool:
        num_shared = len(np.intersect1d(shingles, core, assume_unique=True))
        return (
            len(core) - num_shared + threshold * (len(shingles) - num_shared)
            < (1 - threshold) * len(core) / 2 - 1e-6
        )

    def flag_clique_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            in_clique = list(
                map(
                    is_close_to_core,
                    decode_shingle_arrays(batch["shingles"]),
                    decode_shingle_arrays(batch["core"]),
                )
            )
            yield batch.drop_columns(["shingles", "core"]).append_column(
                "in_clique", pa.array(in_clique, pa.bool_())
            )

    sample_rank = F.row_number().over(
        Window.partitionBy("crowd").orderBy(F.xxhash64("node"))
    )
    sampled_members = members.withColumn("draw", sample_rank).filter(
        F.col("draw") <= _CORE_SAMPLE_SIZE
    )
    with_cores = join_skewed(
        members,
        sampled_members.groupBy("crowd").applyInArrow(
            compute_core, "crowd long, core binary"
        ),
        ["crowd"],
    )
    return with_cores.mapInArrow(
        flag_clique_members,
        with_cores.drop("shingles", "core").schema.add("in_clique", "boolean"),
    )


def build_clique_edges(members: DataFrame) -> DataFrame:
    """Link each clique ``node`` to its clique's minimum node, ``other``. ``links`` sums the other members' copies."""
    clique_members = members.filter("in_clique")
    cliques = clique_members.groupBy("crowd").agg(
        F.min("node").alias("other"), F.sum("copies").alias("all_copies")
    )
    return join_skewed(clique_members, cliques, ["crowd"]).selectExpr(
        "node", "other", "all_copies - copies AS links"
    )


def decode_shingle_arrays(shingle_sets: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return a zero-copy view of the hashes in each binary value."""
    return [np.frombuffer(value.as_buffer(), np.uint64) for value in shingle_sets]
