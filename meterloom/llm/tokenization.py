"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from meterloom.llm.tasks import WordCache, cache_per_worker, release_memory

WORD_CACHE_SIZE = 700_000

_TEXTS_PER_CALL = 2_000
_SPACING_PROBE = "It's one of the  best.\nNew York, U.S.A.\n\n  (1 000 km);\tok \u0301é\xa0 ΟΔΟΣ 中 文 \r\n"


def _build_byte_mask(byte_values: bytes) -> bytes:
    return bytes(code in byte_values for code in range(256))


_SPACE_MASK = _build_byte_mask(b" \t\r\n")
_PUNCTUATION_MASK = _build_byte_mask(b".,")
_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_MASK = _build_byte_mask(b"\x80\x81\x9a\xc2")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {filename}, or name it in TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)


class DocumentEncoder:
    """Encodes each text as its token ids followed by ``end_id``, packed as bytes of the NumPy dtype ``id_type``.

    Special tokens are neither added nor recognized, so input text cannot inject an end-of-document token.

    Most tokenizers never merge a word with the whitespace, period or comma that follows it. For those, the
    ids of up to ``cached_words`` words are cached, which is many times faster and produces the same ids.
    If a tokenizer fails this check on a probe string, whole texts are encoded instead.
    """

    def __init__(
        self,
        tokenizer_json: str,
        end_id: int,
        id_type: str = "<u4",
        cached_words: int = WORD_CACHE_SIZE,
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._id_type = np.dtype(id_type)
        self._end = np.array([end_id], id_type).tobytes()
        self._encode_known = WordCache(
            self._encode_whole, cached_words, pa.large_binary()
        )
        self.word_by_word = self._encode_words(
            pa.array([_SPACING_PROBE])
        ) == self._encode_whole([_SPACING_PROBE])

    def encode(self, texts: pa.Array) -> list[bytes]:
        encoded = (
            self._encode_words(texts)
            if self.word_by_word
            else self._encode_whole(texts.to_pylist())
        )
        release_memory()
        return [ids + self._end for ids in encoded]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encoded = []
        for offset in range(0, len(texts), _TEXTS_PER_CALL):
            batch = self._tokenizer.encode_batch_fast(
                texts[offset : offset + _TEXTS_PER_CALL], add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in batch]
            ids = np.fromiter(chain.from_iterable(id_lists), self._id_type).tobytes()
            bounds = np.cumsum([0, *map(len, id_lists)]) * self._id_type.itemsize
            encoded += [ids[start:end] for start, end in pairwise(bounds.tolist())]
        return encoded

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        words, first_word_indices = _split_into_words(texts)
        dict_array = words.dictionary_encode()
        _, offsets, ids = (
            self._encode_known(dict_array.dictionary).take(dict_array.indices).buffers()
        )
        bounds = np.frombuffer(offsets, np.int64)[first_word_indices]
        return [ids[start:end].to_pybytes() for start, end in pairwise(bounds.tolist())]


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int, id_type: str = "<u4"
) -> Callable[[], DocumentEncoder]:
    """Return a getter for a per-worker encoder. The tokenizer file is read only on the driver."""
    return cache_per_worker(
        spark,
        partial(
            DocumentEncoder, Path(path).read_text(encoding="utf-8"), end_id, id_type
        ),
    )


def get_smallest_id_type(path: str, end_id: int) -> str:
    """Return the uint16 dtype string if every token id fits in it, otherwise the uint32 one."""
    max_id = max(end_id, *Tokenizer.from_file(path).get_vocab().values())
    return "<u2" if max_id < 1 << 16 else "<u4"


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the flat word array and each text's offsets into it."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(encoded)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    is_space, is_punctuation, is_letter, in_multibyte_space = (
        np.frombuffer(data.translate(mask), bool)
        for mask in (
            _SPACE_MASK,
            _PUNCTUATION_MASK,
            _LETTER_MASK,
            _MULTIBYTE_SPACE_MASK,
        )
    )
    can_end_word = np.frombuffer(data, np.uint8) > ord(" ")
    can_end_word[1:] &= ~in_multibyte_space[:-1]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        can_end_word[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)
