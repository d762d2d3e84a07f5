"""Vectorized tokenization and 64-bit hashing of words and word n-grams.

Operators treat equal hashes as equal words. Any two distinct words collide with probability 2**-64.
"""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_WHITE_SPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_WHITESPACE_TRANSLATION = bytes.maketrans(
    _UPPER + _WHITE_SPACE, _LOWER + b" " * len(_WHITE_SPACE)
)
_PUNCTUATION_TRANSLATION = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
)
# UTF-8 encodings of the Latin-1, general and CJK punctuation and space blocks, one pattern per leading byte.
_MULTIBYTE_PUNCTUATION_PATTERNS = [
    re.compile(pattern)
    for pattern in (rb"\xc2[\x80-\xbf]", rb"\xe2[\x80\x81].", rb"\xe3\x80.")
]
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 40


class RaggedArray(NamedTuple):
    """One variable-length list of hashes per text: text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def of(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace, lowercase ASCII letters and hash each token."""
    return _hash_words(
        texts.cast(pa.large_binary()).to_pylist(), _WHITESPACE_TRANSLATION
    )


def hash_normalized_tokens(texts: pa.Array) -> RaggedArray:
    """Hash tokens after lowercasing and removing punctuation, so that matching ignores formatting."""
    return _hash_words(normalize_texts(texts))


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return the texts as lowercase UTF-8, with punctuation and whitespace replaced by spaces."""
    encoded = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    for pattern in _MULTIBYTE_PUNCTUATION_PATTERNS:
        encoded = [pattern.sub(b" ", text) for text in encoded]
    return [text.translate(_PUNCTUATION_TRANSLATION) for text in encoded]


def hash_sliding_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hash every window of ``size`` consecutive values. The result is indexed by window start."""
    n_windows = max(len(values) - size + 1, 0)
    hashes = values[:n_windows].copy()
    for offset in range(1, size):
        hashes *= HASH_BASE
        hashes += values[offset : offset + n_windows]
    return mix64(hashes)


def hash_shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each text's shingles of ``size`` words, in order. A shorter or empty text is padded to one shingle."""
    pad_lengths = np.maximum(size - words.lengths, 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    ends = np.cumsum(words.lengths + pad_lengths)
    is_valid_start = np.ones(len(padded), bool)
    is_valid_start[(ends[:, None] - np.arange(1, size)).ravel()] = False
    hashes = hash_sliding_windows(padded, size)
    return RaggedArray(
        hashes[is_valid_start[: len(hashes)]],
        np.append(0, np.cumsum(words.lengths + pad_lengths - size + 1)),
    )


def _hash_words(
    texts: list[bytes], translation_table: bytes | None = None
) -> RaggedArray:
    """Hash all words in vectorized eight-byte chunks. The few very long words are hashed individually."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    hashes = mix64(
        lengths.view(np.uint64) * HASH_BASE
        ^ (uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return RaggedArray(
        hashes,
        np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)])),
    )
