"""Compression-based toxicity classification with two zstandard dictionaries.

One dictionary is trained on non-toxic ("ordinary") text and the other on words distinctive of toxic text.
Each window of words has two compressed sizes: one using only the ordinary dictionary, and one where any word
may switch to the toxic dictionary for a penalty of a few bytes. A document is toxic if switching saves enough
bytes in any window. The switch penalty and the savings threshold are calibrated on held-out documents.

Words are compressed individually, and a window's size is their sum. Toxic text is mostly ordinary words, so
if a window were compressed as a whole, noise from their chance matches would mask a single toxic word.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import ColumnOrName
from meterloom.llm.corpus import select_texts_with_id, null_to_empty
from meterloom.llm.tasks import (
    SLICE_BYTES,
    WordCache,
    cache_per_worker,
    find_run_starts,
    split_by_weight,
    iter_text_slices,
)
from meterloom.llm.words import (
    RaggedArray,
    normalize_texts,
    hash_shingles,
    hash_whitespace_tokens,
)
from meterloom.toolkit.staging import stage

WINDOW_WORDS = 100
DICTIONARY_BYTES = 1 << 17

_COMPRESSION_LEVEL = 7
_BEFORE_WORD, _AFTER_WORD = b"<( ", b" )>"
# zstandard does not search for matches near the end of its input, and leaves very short input uncompressed.
_PADDING = b"~" * 32
_SWITCH_PENALTIES = range(1, 7)
_CALIBRATION_SHARE = 4
_WORD_CACHE_SIZE = 700_000
_NUM_COMMON_WORDS = 20_000
_STEM_BYTES = 4
_SKETCH_SHINGLES = 8
# Minimum frequency ratio (toxic to non-toxic) and log-likelihood ratio for a word to count as distinctive.
_MIN_RATE_RATIO, _MIN_EVIDENCE = 20, 9.0


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the size of the labelled training sample.

    Documents are sampled by hash and never truncated. A document larger than an eighth of its class's byte
    budget is excluded from the sample, but is still scored normally.
    """

    toxic_bytes: int = 6 << 20
    ordinary_bytes: int = 18 << 20
    docs_per_class: int = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, the switch penalty in bytes, and the savings threshold that maps to a score of 0.5."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    switch_price: int = 1
    threshold: float = 0.5
    window_words: int = WINDOW_WORDS


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train on a sample, capped by ``limits``, of the documents that ``labels`` marks with ``toxic`` 0 or 1.

    Labels with a null id or value are ignored, and a document with conflicting labels is treated as toxic.
    If either class has no examples, the model is empty and scores every text 0.
    """
    texts = select_texts_with_id(docs).withColumn("draw", F.xxhash64("doc_id", "text"))
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
    labelled = stage(
        sizes.join(doc_labels, "doc_id").select("toxic", "draw", "bytes").distinct(),
        "labelled-sizes",
    )

    class_samples = []
    for toxic, budget in ((True, limits.toxic_bytes), (False, limits.ordinary_bytes)):
        eligible = labelled.filter(
            (F.col("toxic") == toxic) & (F.col("bytes") <= budget // 8)
        )
        candidates = eligible.orderBy("draw").limit(limits.docs_per_class).toArrow()
        class_samples.append(
            candidates.filter(np.cumsum(candidates["bytes"].to_numpy()) <= budget)
        )
    sample_keys = docs.sparkSession.createDataFrame(
        pa.concat_tables(class_samples), labelled.schema
    )
    sample = (
        texts.join(F.broadcast(sample_keys), "draw")
        .select("draw", "toxic", "text")
        .distinct()
        .toArrow()
    )
    classes = (
        sample.filter(pc.field("toxic") == toxic).sort_by("draw")
        for toxic in (True, False)
    )
    return fit(*(examples["text"].combine_chunks() for examples in classes))


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text: ColumnOrName = "text"
) -> Column:
    """Return a score from 0 to 1 for the whole text, where 0.5 or above is toxic. Null and empty texts score 0."""
    get_scorer = cache_per_worker(spark, partial(ToxicityScorer, model))

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(get_scorer().scores(texts))

    return toxicity(null_to_empty(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (0 or 1) for every row, including duplicates and null ids."""
    scored = docs.select(
        "doc_id", toxicity_score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, unchanged and without a shuffle."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < 0.5)


class ToxicityScorer:
    """Scores texts with a ``ToxicityModel``."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._toxic = _build_compressor(model.toxic_dictionary)
        self._ordinary = _build_compressor(model.ordinary_dictionary)
        self._known_advantages = WordCache(
            self.advantages, _WORD_CACHE_SIZE, pa.int32()
        )

    def advantages(self, words: list[bytes]) -> list[int]:
        """Return the bytes saved on each word by compressing with the toxic dictionary instead of the ordinary one."""
        if not self._model.toxic_dictionary:
            return [0] * len(words)
        padded = (_add_delimiters(word) + _PADDING for word in words)
        return [
            len(self._ordinary.compress(word)) - len(self._toxic.compress(word))
            for word in padded
        ]

    def advantages_in(self, words: "_Words") -> RaggedArray:
        vocab_advantages = self._known_advantages(words.vocabulary).to_numpy()
        return RaggedArray(vocab_advantages[words.texts.values], words.texts.offsets)

    def scores(self, texts: pa.Array) -> np.ndarray:
        penalty = self._model.switch_price
        window_words = self._model.window_words
        batches = map(self.advantages_in, _split_words(texts, 4 * SLICE_BYTES))
        savings = np.concatenate(
            [
                [],
                *(
                    compute_max_savings(batch, penalty, window_words)
                    for batch in batches
                ),
            ]
        )
        return savings / (savings + self._model.threshold)


def compute_max_savings(
    advantages: RaggedArray, switch_price: int, window_words: int
) -> np.ndarray:
    """Return, for each text, the maximum bytes saved by switching dictionaries within any one window."""
    switch_positions = np.flatnonzero(advantages.values > switch_price)
    prefix_sums = np.append(
        0, np.cumsum(advantages.values[switch_positions] - switch_price)
    )
    # An optimal window can always be shifted to start at a word that switches, so only those starts are checked.
    text_indices = (
        np.searchsorted(advantages.offsets, switch_positions, side="right") - 1
    )
    window_ends = np.minimum(
        switch_positions + window_words, advantages.offsets[text_indices + 1]
    )
    max_savings = np.zeros(len(advantages.offsets) - 1)
    np.maximum.at(
        max_savings,
        text_indices,
        prefix_sums[np.searchsorted(switch_positions, window_ends)] - prefix_sums[:-1],
    )
    return max_savings


def fit(toxic: pa.Array, ordinary: pa.Array) -> ToxicityModel:
    """Train the dictionaries on all deduplicated texts, and calibrate the switch penalty and threshold.

    Calibration uses a held-out quarter of the texts and separate dictionaries trained on the rest.
    """
    training, calibration = [], []
    for texts in (toxic, ordinary):
        unique_indices = _deduplicate_texts(texts)
        held_out = (
            np.arange(len(unique_indices)) % _CALIBRATION_SHARE
            == _CALIBRATION_SHARE - 1
        )
        for split, indices in (
            (training, unique_indices[~held_out]),
            (calibration, unique_indices[held_out]),
        ):
            spans = split_by_weight(
                pc.binary_length(texts).to_numpy()[indices], SLICE_BYTES
            )
            split.append(
                [
                    words
                    for start, end in spans
                    for words in _split_words(texts.take(indices[start:end]))
                ]
            )
    if not all(training):
        return ToxicityModel(b"", b"")
    model = _train_dictionaries(
        *(train + holdout for train, holdout in zip(training, calibration))
    )
    if not all(calibration):
        return model
    switch_price, threshold = _calibrate(
        ToxicityScorer(_train_dictionaries(*training)), *calibration
    )
    return replace(model, switch_price=switch_price, threshold=threshold)


class _Words(NamedTuple):
    """A batch of tokenized texts, encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    texts: RaggedArray


def _split_words(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[_Words]:
    for batch in iter_text_slices(pa.table({"text": texts}).to_batches(), slice_bytes):
        tokens = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(
                pa.array(normalize_texts(batch["text"]), pa.string())
            )
        )
        words = tokens.flatten().cast(pa.binary()).dictionary_encode()
        yield _Words(
            words.dictionary,
            RaggedArray(words.indices.to_numpy(), tokens.offsets.to_numpy()),
        )


def _deduplicate_texts(texts: pa.Array) -> np.ndarray:
    """Return the indices of texts that are not near-duplicates of earlier ones.

    Duplicates would make their rare words look distinctive.
    """
    seen, is_unique = set(), []
    for batch in iter_text_slices(pa.table({"text": texts}).to_batches()):
        hashes = hash_shingles(hash_whitespace_tokens(batch["text"]), 3)
        for i in range(len(batch)):
            sketch = set(np.sort(hashes.of(i))[:_SKETCH_SHINGLES].tolist())
            is_unique.append(2 * len(sketch & seen) < len(sketch))
            seen |= sketch
    return np.flatnonzero(is_unique)


def _train_dictionaries(toxic: list[_Words], ordinary: list[_Words]) -> ToxicityModel:
    words, counts = _compute_document_frequencies(toxic, ordinary)
    is_toxic = _are_distinctive(words, counts)
    toxic_words = _sort_by_frequency(words, counts[0] * is_toxic)
    ordinary_words = _sort_by_frequency(words, counts[1] * ~is_toxic)
    toxic_dictionary = _train_dictionary(
        toxic_words.to_pylist()
    ) + _build_dictionary_content(toxic_words.to_pylist())
    model = ToxicityModel(
        toxic_dictionary,
        _train_dictionary(ordinary_words[:_NUM_COMMON_WORDS].to_pylist()),
    )

    # Extend the ordinary dictionary with ordinary words that would otherwise compress better with the toxic one.
    is_candidate = np.arange(len(ordinary_words)) < _NUM_COMMON_WORDS
    for extract_affixes in (_extract_stems, _extract_suffixes):
        is_candidate |= pc.is_in(
            extract_affixes(ordinary_words), extract_affixes(toxic_words)
        ).to_numpy(zero_copy_only=False)
    candidates = ordinary_words.filter(is_candidate).to_pylist()
    false_positives = [
        word
        for word, advantage in zip(
            candidates, ToxicityScorer(model).advantages(candidates)
        )
        if advantage > 0
    ]
    return replace(
        model,
        ordinary_dictionary=model.ordinary_dictionary
        + _build_dictionary_content(false_positives),
    )


def _compute_document_frequencies(
    *classes: list[_Words],
) -> tuple[pa.Array, np.ndarray]:
    """Return the merged vocabulary and a matrix of document frequencies, with one row per class."""
    batches = [
        (label, batch)
        for label, class_batches in enumerate(classes)
        for batch in class_batches
    ]
    merged = pa.concat_arrays(
        [batch.vocabulary for _, batch in batches]
    ).dictionary_encode()
    counts = np.zeros((len(classes), len(merged.dictionary)), np.int64)
    word_ids = merged.indices.to_numpy()
    for label, (vocabulary, texts) in batches:
        pairs = np.sort(texts.owners * len(vocabulary) + texts.values)
        np.add.at(
            counts[label], word_ids[pairs[find_run_starts(pairs)] % len(vocabulary)], 1
        )
        word_ids = word_ids[len(vocabulary) :]
    return merged.dictionary, counts * (
        pc.binary_length(merged.dictionary).to_numpy() > 0
    )


def _are_distinctive(words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are significantly associated with toxic text.

    A rarer word also qualifies if its stem is significant and it occurs in several toxic documents and no others.
    """
    if not counts.any(axis=1).all():
        return np.zeros(len(words), bool)
    toxic_share = counts[0].sum() / counts.sum()

    def is_significant(toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
        total = np.maximum(toxic + ordinary, 1)
        llr = sum(
            n * np.log(n.clip(1) / (total * rate))
            for n, rate in ((toxic, toxic_share), (ordinary, 1 - toxic_share))
        )
        return (
            toxic * (1 - toxic_share) >= _MIN_RATE_RATIO * ordinary * toxic_share
        ) & (llr >= _MIN_EVIDENCE)

    stem_ids = _extract_stems(words).dictionary_encode().indices.to_numpy()
    has_toxic_stem = is_significant(
        *(np.bincount(stem_ids, class_counts) for class_counts in counts)
    )[stem_ids]
    return is_significant(*counts) | (counts[0] > 1) & (counts[1] == 0) & has_toxic_stem


def _sort_by_frequency(words: pa.Array, counts: np.ndarray) -> pa.Array:
    word_counts = pa.table({"word": words, "count": counts}).filter(counts > 0)
    return word_counts.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].combine_chunks()


def _extract_stems(words: pa.Array) -> pa.Array:
    return pc.binary_slice(words, 0, _STEM_BYTES)


def _extract_suffixes(words: pa.Array) -> pa.Array:
    return _extract_stems(pc.binary_reverse(words))


def _train_dictionary(words: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the raw words if there are too few for the trainer."""
    try:
        samples = [_add_delimiters(word) for word in words]
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=6, level=_COMPRESSION_LEVEL, dict_id=1
        ).as_bytes()
    except zstandard.ZstdError:
        return _build_dictionary_content(words)


def _build_dictionary_content(words: list[bytes]) -> bytes:
    """Build raw content to append to a dictionary. The first words go last, where match offsets are shortest."""
    return b"".join(map(_add_delimiters, reversed(words)))


def _add_delimiters(word: bytes) -> bytes:
    return _BEFORE_WORD + word + _AFTER_WORD


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that loads the dictionary as raw content, as its entropy tables would favour some letters."""
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dictionary.precompute_compress(_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, raw_dictionary)


def _calibrate(
    scorer: ToxicityScorer, toxic: list[_Words], ordinary: list[_Words]
) -> tuple[int, float]:
    """Grid-search the switch penalty and threshold for the best balanced accuracy, weighting false positives 3x.

    Ties are broken by taking the median setting.
    """
    advantages = [
        [scorer.advantages_in(batch) for batch in batches]
        for batches in (toxic, ordinary)
    ]
    scores = {}
    for penalty in _SWITCH_PENALTIES:
        toxic_savings, ordinary_savings = (
            np.concatenate(
                [compute_max_savings(batch, penalty, WINDOW_WORDS) for batch in batches]
            )
            for batches in advantages
        )
        for threshold in np.unique([0, *ordinary_savings]) + 0.5:
            scores[penalty, float(threshold)] = np.mean(
                toxic_savings > threshold
            ) - 3 * np.mean(ordinary_savings > threshold)
    best_params = sorted(
        (params for params, score in scores.items() if score == max(scores.values())),
        key=sum,
    )
    return best_params[(len(best_params) - 1) // 2]
