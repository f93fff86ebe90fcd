"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

A single task fits the model with FTRL-proximal on a bounded sample. Feature weights are constrained
to be non-negative, so no particular word can offset an insult. The few weights left by L1
regularization are broadcast, and documents are scored without a shuffle.
"""

import re
import unicodedata
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workhorizon.llm import batches, ftrl
from workhorizon.llm.columns import WORD_PATTERN, text_or_empty, with_struct_fields
from workhorizon.llm.fitting import sample_labelled_docs, limit_to_budget

SLOT_BITS = 24
MAX_TRAINING_DOCS = 12_000
MAX_TRAINING_BYTES = 32 << 20
# Each word's prefix is also a unigram feature, which generalizes across inflections.
STEM_LETTERS = 5
MAX_SKIPPED_WORDS = 2
# Word pairs outnumber unigrams and are mostly redundant, so they need more evidence for a weight.
PAIR_STRENGTH = 0.3
# A feature's value saturates at one occurrence per this many words.
SATURATION_WORDS = 50
MIN_TOXIC_DOCS = 2
PASSAGE_WORDS = 100
MIN_PASSAGE_SCORE = 0.9

_MODEL_SCHEMA = "slots array<bigint>, weights array<double>, bias double"
_BIAS_STRENGTH = 3.0
_WORD_SEPARATOR_PATTERN = r"[\pP\pZ\p{Sm}\p{Sk}\p{Cc}]+"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hash ``slots`` and their ``weights``: at most ``2 ** SLOT_BITS``, usually few."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, feature_indices, values = extract_sparse_features(texts, self.slots)
        weighted_sums = np.bincount(
            rows, self.weights[feature_indices] * values, len(texts)
        )
        return ftrl.sigmoid(self.bias + weighted_sums)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so that later jobs can score without labels."""
        row = self.slots.tolist(), self.weights.tolist(), float(self.bias)
        spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        slots, weights, bias = (
            spark.read.parquet(path).select("slots", "weights", "bias").first()
        )
        return cls(np.array(slots, np.int64), np.array(weights), bias)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
    hyperparams: ftrl.Hyperparameters = ftrl.Hyperparameters(),
) -> ToxicityModel:
    """Fit the model to ``labels`` (``doc_id``; ``toxic`` 1 or 0) using only text features.

    The sample is limited to ``max_docs`` whole documents and ``max_bytes`` in total. It is selected
    and ordered by a hash of the id, so partitioning does not affect the model. Null ids and labels
    are ignored, ids are deduplicated, and conflicting labels resolve to toxic. If there are no
    toxic examples (e.g. empty input), warn and return a model that scores every text 0.
    """

    def fit_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if sample := list(record_batches):
            yield from _fit(pa.concat_batches(sample), hyperparams)

    sampled_docs = sample_labelled_docs(
        docs, labels, max_docs, (F.max("toxic") == 1).alias("toxic")
    )
    training_docs = limit_to_budget(
        sampled_docs, F.octet_length("text"), max_bytes
    ).coalesce(1)
    model_rows = (
        training_docs.withColumn("text", _valid_utf8_text())
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .collect()
    )
    if not model_rows:
        warnings.warn(
            "no labelled document is toxic, so every text will score 0", stacklevel=2
        )
    slots, weights, bias = model_rows[0] if model_rows else ([], [], -np.inf)
    return ToxicityModel(np.array(slots, np.int64), np.array(weights), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic.

    Scores depend on feature density, so one offensive word does not flag a long text. Null or empty
    text has no features and gets the lowest score. Identical texts get identical scores, duplicate
    rows and other columns are preserved, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        return batches.to_struct_array(score=broadcast_model.value.scores(texts))

    return with_struct_fields(
        docs, batches.text_udf(score_texts, "struct<score: double>")(_valid_utf8_text())
    )


def find_toxic_passages(
    docs: DataFrame,
    model: ToxicityModel,
    min_score: float = MIN_PASSAGE_SCORE,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Add ``toxic_spans`` and ``worst_score`` to detect abuse that a long text would dilute.

    Each text is split into passages of ``passage_words`` words with 50% overlap, and each passage
    is scored as a document. Passages scoring at least ``min_score`` become end-exclusive code point
    spans, and overlapping spans are merged. Long texts have more chances of a false positive, so
    the default threshold is stricter than a document-level one.

    Null or blank text has no spans and a worst score of 0. Identical texts get identical results,
    duplicate rows and other columns are preserved, and empty input produces empty output.
    """
    if passage_words < 2:
        raise ValueError("a passage holds at least two words")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_passages(texts: pa.Array) -> pa.Array:
        text_list = texts.to_pylist()
        passage_spans = [
            (row, start, end)
            for row, text in enumerate(text_list)
            for start, end in _passage_spans(text, passage_words)
        ]
        passages = pa.array(
            [text_list[row][start:end] for row, start, end in passage_spans], texts.type
        )
        chunks = (passages[row_slice] for row_slice in batches.iter_slices(passages))
        scores = np.concatenate(list(map(broadcast_model.value.scores, chunks)))
        rows, starts, ends = np.array(passage_spans, np.int64).reshape(-1, 3).T
        max_scores = np.zeros(len(texts))
        is_toxic = scores >= min_score
        np.maximum.at(max_scores, rows, scores)
        spans = batches.merge_spans(
            rows[is_toxic], starts[is_toxic], ends[is_toxic], len(texts)
        )
        return batches.to_struct_array(toxic_spans=spans, worst_score=max_scores)

    return_type = f"struct<toxic_spans: {batches.SPANS_TYPE}, worst_score: double>"
    return with_struct_fields(
        docs, batches.text_udf(score_passages, return_type)(_valid_utf8_text())
    )


def extract_sparse_features(
    texts: pa.Array, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features in the sorted ``slots`` as COO arrays: row, index into ``slots``, value."""
    slot_mask = np.zeros(1 << SLOT_BITS, bool)
    slot_mask[slots] = True
    words, keys = _normalize_words(texts), []
    for starts, feature_slots in _feature_occurrences(words):
        hits = np.flatnonzero(slot_mask[feature_slots])
        keys.append(words.owners(starts[hits]) << SLOT_BITS | feature_slots[hits])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, feature_slots = np.divmod(keys, 1 << SLOT_BITS)
    density = np.minimum(counts * SATURATION_WORDS / words.counts[rows], 1)
    return (
        rows,
        np.searchsorted(slots, feature_slots),
        density * np.where(feature_slots & 1, PAIR_STRENGTH, 1),
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty("text"))


def _passage_spans(text: str, passage_words: int) -> list[tuple[int, int]]:
    """Return a text's passage spans. The last one is shifted back to keep the same word count."""
    word_spans = [word.span() for word in re.finditer(WORD_PATTERN, text)]
    if not word_spans:
        return []
    width = min(passage_words, len(word_spans))
    starts = [
        *range(0, len(word_spans) - width, passage_words // 2),
        len(word_spans) - width,
    ]
    return [
        (word_spans[start][0], word_spans[start + width - 1][1]) for start in starts
    ]


def _fit(
    sample: pa.RecordBatch, hyperparams: ftrl.Hyperparameters
) -> Iterator[pa.RecordBatch]:
    """Yield the fitted model as a single row, or nothing if no text is toxic."""
    texts = sample["text"]
    is_toxic = sample["toxic"].to_numpy(zero_copy_only=False)
    if is_toxic.any():
        slots = _select_frequent_slots(texts.filter(is_toxic))
        lower_bounds = np.append(np.zeros(len(slots)), -np.inf)
        weights = ftrl.fit(
            list(_build_training_examples(texts, is_toxic, slots)),
            lower_bounds,
            hyperparams,
        )
        nonzero = np.flatnonzero(weights[:-1])
        bias = _BIAS_STRENGTH * weights[-1]
        columns = {
            "slots": [slots[nonzero]],
            "weights": [weights[nonzero]],
            "bias": [bias],
        }
        yield pa.record_batch(columns)


def _normalize_words(texts: pa.Array) -> batches.TokenizedTexts:
    """Return NFKC-normalized, lowercased words, split on punctuation and dictionary-encoded."""
    raw_words = batches.split_words(texts)
    dict_encoded = raw_words.values.dictionary_encode()
    vocabulary_text = "\n".join(dict_encoded.dictionary.to_numpy(zero_copy_only=False))
    normalized = pa.array(
        unicodedata.normalize("NFKC", vocabulary_text).lower().split("\n")
    )
    tokens = batches.split_words(
        pc.replace_substring_regex(normalized, _WORD_SEPARATOR_PATTERN, " ")
    )
    codes = dict_encoded.indices.to_numpy()
    counts = tokens.counts[codes]
    token_indices = batches.concat_ranges(tokens.bounds[codes], counts)
    words = pa.DictionaryArray.from_arrays(token_indices, tokens.values)
    return batches.TokenizedTexts(
        words, np.append(0, np.cumsum(counts))[raw_words.bounds]
    )


def _feature_occurrences(
    words: batches.TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield start offsets and slots per feature type. Unigram slots are even; pair slots, odd."""

    def to_slots(hashes: np.ndarray) -> np.ndarray:
        mixed = batches.extend_hashes(hashes, 0)
        return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64) & ~1

    vocabulary = words.values.dictionary
    codes = words.values.indices.to_numpy()
    hashes = batches.hash_words(vocabulary)[codes]
    stem_hashes = batches.hash_words(
        pc.utf8_slice_codeunits(vocabulary, 0, STEM_LETTERS)
    )
    yield np.arange(len(codes)), to_slots(hashes)
    yield np.arange(len(codes)), to_slots(~stem_hashes)[codes]
    for gap in range(1, MAX_SKIPPED_WORDS + 2):
        starts = words.window_starts(gap + 1)
        pair_hashes = batches.extend_hashes(
            hashes[starts] + np.uint64(gap), hashes[starts + gap]
        )
        yield starts, to_slots(pair_hashes) | 1


def _select_frequent_slots(toxic_texts: pa.Array) -> np.ndarray:
    """Return slots found in at least ``MIN_TOXIC_DOCS`` toxic texts. Only these are trained."""
    doc_freq = np.zeros(1 << SLOT_BITS, np.uint8)
    for row_slice in batches.iter_slices(toxic_texts):
        words = _normalize_words(toxic_texts[row_slice])
        keys = [
            words.owners(starts) << SLOT_BITS | feature_slots
            for starts, feature_slots in _feature_occurrences(words)
        ]
        distinct_doc_slots = pc.unique(np.concatenate(keys)).to_numpy() % len(doc_freq)
        slots, counts = np.unique(distinct_doc_slots, return_counts=True)
        doc_freq[slots] = np.minimum(doc_freq[slots] + counts, MIN_TOXIC_DOCS)
    return np.flatnonzero(doc_freq == MIN_TOXIC_DOCS)


def _build_training_examples(
    texts: pa.Array, labels: np.ndarray, slots: np.ndarray
) -> Iterator[ftrl.Example]:
    """Yield one example per text, with features indexed into ``slots`` and the bias term last."""
    for row_slice in batches.iter_slices(texts):
        rows, feature_indices, values = extract_sparse_features(texts[row_slice], slots)
        row_offsets = np.searchsorted(rows, np.arange(len(labels[row_slice]) + 1))
        for (start, end), label in zip(pairwise(row_offsets), labels[row_slice]):
            indices_with_bias = np.append(feature_indices[start:end], len(slots))
            yield ftrl.Example(
                indices_with_bias, np.append(values[start:end], _BIAS_STRENGTH), label
            )
