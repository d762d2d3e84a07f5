"""Incrementally updatable text fingerprints that are independent of paragraph order.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these modulo 2**32 (an
additive multiset hash, after Bellare and Micciancio, 1997). Inserting a paragraph adds its vector and
deleting one subtracts it, so an update needs neither the rest of the text nor its order.

The first ``UNIFORM_LANES`` lanes of a vector are uniformly random and make accidental collisions
negligible. The others are 1 or -1, so the cosine similarity of two fingerprints over those lanes estimates
that of the two paragraph count vectors, to within about 0.05.

A paragraph is a non-empty line. A null text, an empty text and a null fingerprint are all treated as having
no paragraphs, which gives an all-zero fingerprint.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import shake_128
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from meterloom.functions import ColumnOrName, as_column
from meterloom.llm.corpus import null_to_empty
from meterloom.llm.tasks import find_run_starts

UNIFORM_LANES, SIGN_LANES = 64, 448

_LANE_DTYPE = np.dtype("<u4")
_NUM_LANES = UNIFORM_LANES + SIGN_LANES
_UNIFORM_BYTES = UNIFORM_LANES * _LANE_DTYPE.itemsize
_PARAGRAPHS_PER_BATCH = 2048
_ROWS_PER_BATCH = 256


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the 2,048-byte fingerprint of a text."""
    return F.arrow_udf(
        lambda texts: _encode_vectors(_fingerprint_texts(_to_utf8_bytes(texts))),
        BinaryType(),
    )(null_to_empty(text))


def update_fingerprint(
    previous: ColumnOrName, deleted: ColumnOrName, inserted: ColumnOrName
) -> Column:
    """Update the fingerprint ``previous`` by removing the paragraphs of ``deleted`` and adding those of ``inserted``."""

    def update(
        fingerprints: pa.Array, deleted_texts: pa.Array, inserted_texts: pa.Array
    ) -> pa.Array:
        return _encode_vectors(
            _apply_edits(
                _decode_vectors(fingerprints),
                _to_utf8_bytes(deleted_texts),
                _to_utf8_bytes(inserted_texts),
            )
        )

    return F.arrow_udf(update, BinaryType())(
        _null_to_zeros(previous), null_to_empty(deleted), null_to_empty(inserted)
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate cosine similarity, from about 0 for fingerprints with no common paragraph to 1 for equal ones."""
    cosine_udf = F.arrow_udf(
        lambda a, b: pa.array(
            _cosine_similarity(_decode_vectors(a), _decode_vectors(b))
        ),
        DoubleType(),
    )
    return cosine_udf(_null_to_zeros(left), _null_to_zeros(right))


def fingerprint_digest(fingerprint_col: ColumnOrName) -> Column:
    """Hash a fingerprint to 64 hex digits for use as a grouping or join key. The digest cannot be updated."""
    return F.sha2(fingerprint_col, 256)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids, without a shuffle."""
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def compare_edits(
    df: DataFrame,
    edited: ColumnOrName,
    other: ColumnOrName,
    *passthrough_cols: ColumnOrName,
) -> DataFrame:
    """Compute the similarity of each row's ``text`` to its ``edited`` version and to an ``other`` text.

    The output has ``passthrough_cols``, then ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_other``. The edited fingerprint is derived from the original by applying only the changed paragraphs.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(_ROWS_PER_BATCH):
                texts = _to_utf8_bytes(chunk["text"])
                vectors, other_vectors = np.split(
                    _fingerprint_texts(texts + _to_utf8_bytes(chunk["other"])), 2
                )
                edited_vectors = _apply_edits(
                    vectors, texts, _to_utf8_bytes(chunk["edited"])
                )
                columns = [
                    _encode_vectors(vectors),
                    _encode_vectors(edited_vectors),
                    _cosine_similarity(vectors, edited_vectors),
                    _cosine_similarity(vectors, other_vectors),
                ]
                yield pa.record_batch([chunk["carried"], *columns], schema.names)

    text_cols = {"text": "text", "edited": edited, "other": other}
    inputs = df.select(
        F.struct(*passthrough_cols).alias("carried"),
        *(null_to_empty(text_cols[name]).alias(name) for name in text_cols),
    )
    schema = (
        inputs.select("carried")
        .schema.add("fingerprint", "binary")
        .add("edited_fingerprint", "binary")
    )
    schema = schema.add("near_edited", "double").add("near_other", "double")
    return inputs.mapInArrow(compare_batches, schema).select(
        "carried.*", *schema.names[1:]
    )


def _split_paragraphs(text: bytes) -> Iterator[bytes]:
    return filter(None, text.splitlines())


def _sum_paragraph_hashes(multisets: list[Iterable[bytes]]) -> np.ndarray:
    """Return one row per multiset of paragraphs, holding the sum of their hash vectors."""
    sums = np.zeros((len(multisets), _NUM_LANES), _LANE_DTYPE)
    indexed_paragraphs = (
        (row, paragraph)
        for row, paragraphs in enumerate(multisets)
        for paragraph in paragraphs
    )
    while batch := list(islice(indexed_paragraphs, _PARAGRAPHS_PER_BATCH)):
        hashes = b"".join(
            [
                shake_128(paragraph).digest(_UNIFORM_BYTES + SIGN_LANES // 8)
                for _, paragraph in batch
            ]
        )
        uniform, signs = np.split(
            np.frombuffer(hashes, np.uint8).reshape(len(batch), -1),
            [_UNIFORM_BYTES],
            axis=1,
        )
        vectors = np.hstack(
            [
                uniform.view(_LANE_DTYPE),
                np.unpackbits(signs, axis=1) * np.uint32(2) - np.uint32(1),
            ]
        )
        row_indices = np.array([row for row, _ in batch])
        starts = find_run_starts(row_indices)
        for row, row_vectors in zip(row_indices[starts], np.split(vectors, starts[1:])):
            sums[row] += row_vectors.sum(axis=0, dtype=_LANE_DTYPE)
    return sums


def _fingerprint_texts(texts: list[bytes]) -> np.ndarray:
    index_by_text = {text: index for index, text in enumerate(dict.fromkeys(texts))}
    return _sum_paragraph_hashes(list(map(_split_paragraphs, index_by_text)))[
        [index_by_text[text] for text in texts]
    ]


def _apply_edits(
    vectors: np.ndarray, old_texts: list[bytes], new_texts: list[bytes]
) -> np.ndarray:
    paragraph_counts = [
        (Counter(_split_paragraphs(old)), Counter(_split_paragraphs(new)))
        for old, new in zip(old_texts, new_texts)
    ]
    deleted = _sum_paragraph_hashes(
        [(old - new).elements() for old, new in paragraph_counts]
    )
    return (
        vectors
        - deleted
        + _sum_paragraph_hashes(
            [(new - old).elements() for old, new in paragraph_counts]
        )
    )


def _cosine_similarity(
    left_vectors: np.ndarray, right_vectors: np.ndarray
) -> np.ndarray:
    left, right = (
        vectors[:, UNIFORM_LANES:].view("<i4").astype(float)
        for vectors in (left_vectors, right_vectors)
    )
    norm_products = np.maximum(
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1), 1
    )
    return np.where(
        (left_vectors == right_vectors).all(axis=1),
        1.0,
        np.clip((left * right).sum(axis=1) / norm_products, 0, 1),
    )


def _to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _null_to_zeros(fingerprint_col: ColumnOrName) -> Column:
    return F.coalesce(
        as_column(fingerprint_col), F.lit(bytes(_NUM_LANES * _LANE_DTYPE.itemsize))
    )


def _encode_vectors(vectors: np.ndarray) -> pa.Array:
    return pa.array([vector.tobytes() for vector in vectors], pa.binary())


def _decode_vectors(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(fingerprints.to_pylist()), _LANE_DTYPE).reshape(
        len(fingerprints), _NUM_LANES
    )
