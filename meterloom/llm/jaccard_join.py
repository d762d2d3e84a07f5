"""Self-join a corpus on the Jaccard similarity of word shingles.

Exact duplicates are collapsed first. Texts that match in a band of their MinHash signatures share an LSH
bucket. Large buckets are split into blocks, and each pair of blocks forms a tile of bounded size. Within a
tile, candidate pairs are pruned by a Bayesian test on their signatures and the rest are verified exactly.
Each pair is assigned to the first band it matches in, so it is counted once.

Pairs are never shuffled: a tile emits only each text's link count and a spanning forest.

A large group of near-duplicates would create an oversized bucket in every band. Such a group is detected as
a cluster (the ``crowd`` column) and compared once, in a dedicated bucket. Within it, comparisons between
texts that provably form a clique are skipped. Only the remaining texts, whose links must be counted
individually, require quadratic work.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.bloom import BloomFilter
from meterloom.llm.cliques import (
    build_clique_edges,
    mark_cliques,
    decode_shingle_arrays,
)
from meterloom.llm.corpus import (
    select_texts_with_id,
    merge_duplicate_ids,
    null_to_empty,
    stage_and_clean_up,
    exclude_ids,
)
from meterloom.llm.minhash import (
    SIGNATURE_TYPE,
    JaccardConfig,
    prune_candidate_pairs,
    compute_signatures,
)
from meterloom.llm.tasks import (
    iter_runs,
    split_by_weight,
    iter_text_slices,
    iter_complete_groups,
)
from meterloom.llm.words import HASH_BASE, mix64, hash_shingles, hash_whitespace_tokens
from meterloom.session import get_shuffle_partitions
from meterloom.toolkit.graphs import connected_components
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.ordering import first_by
from meterloom.toolkit.staging import stage

MAX_BLOCK_TEXTS = 1000
MAX_BLOCK_SHINGLES = 500_000

_SIGNATURE_SCHEMA = "doc_id long, row long, content binary, size long, signature binary"
_EDGE_SCHEMA = "node long, other long, links long"
_PAIRS_PER_BATCH = 1 << 17
_MAX_MATRIX_CELLS = 1 << 22
_SPARSE_PAIRS_PER_TEXT = 3


def jaccard_join(
    docs: DataFrame,
    rules: JaccardConfig = JaccardConfig(),
    max_block_texts: int = MAX_BLOCK_TEXTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` and ``n_links``, the number of other similar documents.

    A class is a connected component of the similarity graph, identified by its minimum ``doc_id``. Texts are
    split on whitespace, and ASCII letters are lowercased. Every link is verified exactly; see
    ``JaccardConfig`` for the false negative probability.

    A text shorter than one shingle links only to exact duplicates. Null, empty and blank texts are treated
    as equal. Rows with a null ID are dropped. Rows that share an ID are deduplicated, using the text hash
    as the tiebreaker. Empty input returns no rows.
    """
    texts = select_texts_with_id(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    signatures = texts.mapInArrow(
        partial(_compute_signature_batches, rules), _SIGNATURE_SCHEMA
    )
    doc_signatures = stage(
        first_by(signatures, ["doc_id"], ["row"], "content", "size", "signature"),
        "signatures",
    )
    distinct_texts = doc_signatures.groupBy("content").agg(
        F.min(
            F.struct(F.col("doc_id").alias("node"), "row", "size", "signature")
        ).alias("first"),
        F.count("*").alias("copies"),
    )
    nodes = stage(
        distinct_texts.select("content", "copies", "first.*"), "distinct-texts"
    )

    bucket_members = stage(
        _find_shared_buckets(nodes, rules, max_block_texts), "shared-buckets"
    )
    clusters = _cluster_large_buckets(bucket_members, nodes, texts, rules)

    # Prune on signatures first, so shingles are shuffled only for the few texts and tiles that need verification.
    tile_rows = _assign_tiles(bucket_members, clusters, nodes)
    candidates = stage(
        _repartition_by_tile(tile_rows).mapInArrow(
            partial(_filter_candidates, rules), tile_rows.schema
        ),
        "hopeful-seats",
    )
    verified_edges = _repartition_by_tile(
        _with_shingles(candidates, texts, rules)
    ).mapInArrow(partial(_verify_candidates, rules), _EDGE_SCHEMA)
    edges = stage(verified_edges.unionByName(build_clique_edges(clusters)), "links")

    classes = (
        nodes.select("content", "copies", "node")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "content",
            "coalesce(root, node) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    return join_skewed(
        doc_signatures.select("doc_id", "content"), classes, ["content"]
    ).select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, rules: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep one unmodified row per class, the one with the minimum ``doc_id``. Rows with a null ID are dropped."""
    representatives = exclude_ids(
        docs, jaccard_join(docs, rules).filter("doc_id != class_id")
    )
    row_hash = F.xxhash64(F.col("doc_id").cast("long"), null_to_empty("text"))
    first_row = F.min_by(F.struct("*"), F.struct(row_hash, F.to_json(F.struct("*"))))
    return merge_duplicate_ids(
        representatives,
        lambda grouped: grouped.agg(first_row.alias("first")).select("first.*"),
    )


def _compute_signature_batches(
    rules: JaccardConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in iter_text_slices(batches):
        hashes = hash_shingles(
            hash_whitespace_tokens(rows["text"]), rules.shingle_words
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "row": rows["row"],
                "content": [
                    xxhash.xxh3_128_digest(hashes.of(i).tobytes())
                    for i in range(len(rows))
                ],
                "size": hashes.lengths,
                "signature": [
                    signature.tobytes()
                    for signature in compute_signatures(hashes, rules.hashes)
                ],
            }
        )


def _find_shared_buckets(
    nodes: DataFrame, rules: JaccardConfig, max_block_texts: int
) -> DataFrame:
    """Return one row per text and shared bucket. ``leader`` is the minimum node of a bucket larger than one block."""
    band_bytes = rules.band_width * SIGNATURE_TYPE.itemsize
    bands = [
        F.substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(rules.bands)
    ]
    buckets = [F.xxhash64(F.lit(band), values) for band, values in enumerate(bands)]
    load = F.least(
        F.greatest("size", F.lit(MAX_BLOCK_SHINGLES // max_block_texts)),
        F.lit(MAX_BLOCK_SHINGLES),
    )
    bucket_members = nodes.select(
        "node",
        load.alias("load"),
        F.posexplode(F.array(*buckets)).alias("band", "bucket"),
    )
    leader = F.when(F.sum("load") > MAX_BLOCK_SHINGLES, F.min("node"))
    shared_buckets = (
        bucket_members.groupBy("bucket")
        .agg(F.count("*").alias("texts"), leader.alias("leader"))
        .filter("texts > 1")
    )
    return join_skewed(bucket_members, shared_buckets.drop("texts"), ["bucket"])


def _cluster_large_buckets(
    bucket_members: DataFrame, nodes: DataFrame, texts: DataFrame, rules: JaccardConfig
) -> DataFrame:
    """Cluster the texts of large buckets by their minimum leader (``crowd``) and flag those that are ``in_clique``."""
    assignments = (
        bucket_members.filter("leader IS NOT NULL")
        .groupBy("node", "load")
        .agg(F.min("leader").alias("crowd"))
    )
    members = stage(
        assignments.join(nodes.select("node", "row", "copies"), "node"), "crowds"
    )
    if members.isEmpty():
        return members.withColumn("in_clique", F.lit(False))

    def detect_cliques() -> DataFrame:
        return mark_cliques(
            stage(_with_shingles(members, texts, rules), "crowd-shingles"),
            rules.threshold,
        )

    return stage_and_clean_up(texts.sparkSession, detect_cliques, "cliques")


def _assign_tiles(
    bucket_members: DataFrame, clusters: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return one row per text and tile. ``side`` is 0 when a block is paired with itself, otherwise -1 or 1.

    Texts with the same ``team`` are not compared with each other. In a band bucket, ``team`` identifies a
    cluster; in a cluster's dedicated bucket, it identifies the clique. The largest such group in a bucket
    gets separate blocks, which are paired only with the blocks of the remaining texts.
    """
    band_members = bucket_members.drop("leader").join(
        clusters.selectExpr("node", "crowd AS team"), "node", "left"
    )
    cluster_members = clusters.selectExpr(
        "node",
        "load",
        "0 AS band",
        "xxhash64(crowd) AS bucket",
        "IF(in_clique, crowd, NULL) AS team",
    )
    members = band_members.unionByName(cluster_members)
    group_loads = members.groupBy("bucket", "team").agg(F.sum("load").alias("load"))
    largest_group = F.max(F.when(F.isnotnull("team"), F.struct("load", "team")))
    largest_group_load = F.coalesce(largest_group["load"], F.lit(0))
    block_counts = group_loads.groupBy("bucket").agg(
        largest_group["team"].alias("largest_team"),
        F.ceil(largest_group_load / MAX_BLOCK_SHINGLES).alias("team_blocks"),
        F.ceil((F.sum("load") - largest_group_load) / MAX_BLOCK_SHINGLES).alias(
            "blocks"
        ),
    )
    block_expr = "IF(team = largest_team, blocks + pmod(xxhash64(node), team_blocks), pmod(xxhash64(node), blocks))"
    paired_blocks_expr = (
        "sequence(0, IF(team = largest_team, blocks, blocks + team_blocks) - 1)"
    )
    return (
        join_skewed(members, block_counts.filter("blocks > 0"), ["bucket"])
        .join(nodes.select("node", "row", "copies", "signature"), "node")
        .selectExpr(
            "*", f"{block_expr} AS own", f"explode({paired_blocks_expr}) AS other"
        )
        .withColumn(
            "tile",
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")),
        )
        .withColumn("team", F.coalesce("team", "row"))
        .selectExpr(
            "tile",
            "int(sign(own - other)) AS side",
            "band",
            "team",
            "node",
            "row",
            "copies",
            "signature",
        )
    )


def _repartition_by_tile(tile_rows: DataFrame) -> DataFrame:
    """Repartition and sort by tile. The partition count is explicit because even small inputs can be CPU-heavy."""
    partitioned = tile_rows.repartition(
        get_shuffle_partitions(tile_rows.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions("tile", "side", "node")


def _with_shingles(
    nodes: DataFrame, texts: DataFrame, rules: JaccardConfig
) -> DataFrame:
    """Add each node's sorted, distinct ``shingles``. A Bloom filter drops other texts before the shuffle."""
    row_filter = BloomFilter(nodes, "row")

    def compute_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_text_slices(
            batch.filter(row_filter.may_hold(batch["row"].to_numpy()))
            for batch in batches
        ):
            hashes = hash_shingles(
                hash_whitespace_tokens(rows["text"]), rules.shingle_words
            )
            shingle_sets = [
                np.unique(hashes.of(i), return_counts=True)[0].tobytes()
                for i in range(len(rows))
            ]
            yield pa.record_batch(
                {"node": rows["doc_id"], "row": rows["row"], "shingles": shingle_sets}
            )

    shingle_sets = texts.mapInArrow(
        compute_shingle_sets, "node long, row long, shingles binary"
    ).dropDuplicates(["node", "row"])
    return nodes.join(shingle_sets, ["node", "row"])


def _generate_candidate_pairs(
    tile_rows: pa.Table, rules: JaccardConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the row index pairs that are assigned to their tile and pass the Bayesian test."""
    signatures = np.frombuffer(
        b"".join(tile_rows["signature"].to_pylist()), SIGNATURE_TYPE
    ).reshape(len(tile_rows), -1)
    band_keys = np.zeros((rules.bands, len(tile_rows)), np.uint64)
    for column in range(rules.band_width):
        band_keys = mix64(
            band_keys * HASH_BASE
            + signatures[
                :, column : rules.bands * rules.band_width : rules.band_width
            ].T
        )

    tile, side, band, group = (
        tile_rows[name].to_numpy() for name in ("tile", "side", "band", "team")
    )
    sort_key = 4 * np.searchsorted(tile, tile) + side
    first_partner = np.where(
        side == 0,
        np.arange(len(tile_rows)) + 1,
        np.searchsorted(sort_key, sort_key, side="right"),
    )
    pair_counts = np.searchsorted(tile, tile, side="right") - first_partner
    for start, end in split_by_weight(pair_counts, _PAIRS_PER_BATCH):
        counts = pair_counts[start:end]
        left = np.repeat(np.arange(start, end), counts)
        right = np.arange(len(left)) + np.repeat(
            first_partner[start:end] - (np.cumsum(counts) - counts), counts
        )
        is_cross_group = group[left] != group[right]
        left = left[is_cross_group]
        right = right[is_cross_group]
        for earlier_band, keys in enumerate(band_keys[: band[start:end].max()]):
            no_earlier_match = (keys[left] != keys[right]) | (
                band[left] <= earlier_band
            )
            left = left[no_earlier_match]
            right = right[no_earlier_match]
        candidate_indices = prune_candidate_pairs(signatures, left, right, rules)
        yield left[candidate_indices], right[candidate_indices]


def _filter_candidates(
    rules: JaccardConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile_rows in iter_complete_groups(batches, "tile"):
        is_candidate = np.zeros(len(tile_rows), bool)
        for left, right in _generate_candidate_pairs(tile_rows, rules):
            is_candidate[left] = is_candidate[right] = True
        yield from tile_rows.filter(is_candidate).to_batches()


def _verify_candidates(
    rules: JaccardConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile_rows in iter_complete_groups(batches, "tile"):
        tile, node, copies = (
            tile_rows[name].to_numpy() for name in ("tile", "node", "copies")
        )
        shingle_sets = decode_shingle_arrays(tile_rows["shingles"])
        set_sizes = np.array([len(shingles) for shingles in shingle_sets])
        link_counts = np.zeros(len(tile_rows), np.int64)
        roots = np.arange(len(tile_rows))
        for left, right in _generate_candidate_pairs(tile_rows, rules):
            intersection_sizes = np.zeros(len(left))
            for start, end in iter_runs(tile[left]):
                intersection_sizes[start:end] = _count_shared_shingles(
                    shingle_sets, left[start:end], right[start:end]
                )
            is_similar = (
                intersection_sizes
                / (set_sizes[left] + set_sizes[right] - intersection_sizes)
                >= rules.threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _merged(roots, left, right)
        yield pa.record_batch(
            {"node": node, "other": node[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _count_shared_shingles(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, computed pairwise for few pairs and by matrix multiplication otherwise."""
    unique_left, left_inverse = np.unique(left, return_inverse=True)
    text_indices = np.union1d(unique_left, right)
    if len(left) <= _SPARSE_PAIRS_PER_TEXT * len(text_indices):
        return np.array(
            [
                len(
                    np.intersect1d(shingle_sets[a], shingle_sets[b], assume_unique=True)
                )
                for a, b in zip(left, right)
            ]
        )

    shingles = np.concatenate([shingle_sets[i] for i in text_indices])
    order = np.argsort(shingles)
    rows = np.repeat(
        np.arange(len(text_indices)), [len(shingle_sets[i]) for i in text_indices]
    )[order]
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = rows[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    chunk_width = max(_MAX_MATRIX_CELLS // len(text_indices), 1)
    products = np.zeros((len(unique_left), len(text_indices)))
    for start, end in iter_runs(columns // chunk_width):
        incidence = np.zeros(
            (len(text_indices), columns[end - 1] % chunk_width + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] % chunk_width] = 1
        products += incidence[np.searchsorted(text_indices, unique_left)] @ incidence.T
    return products[left_inverse, np.searchsorted(text_indices, right)]


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add the ``left``-``right`` edges to the union-find ``roots`` and return each row's minimum connected row."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
