"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line is either good or bad. Its emission score depends on its own features and those of the
previous and next lines, and a transition matrix links adjacent labels. Forward-backward gives each
line's probability of being good; a document's score is their mean, weighted by line length.

Only documents are labelled, and a bad document can contain good lines. Line labels are therefore
latent during training, which minimizes the cross-entropy of the document scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.llm.batches import (
    group_values_by_row,
    concat_ranges,
    to_struct_array,
    text_udf,
)
from workhorizon.llm.columns import text_or_empty, with_struct_fields
from workhorizon.llm.fitting import sample_labelled_docs, minimize, limit_to_budget
from workhorizon.llm.line_features import FEATURES, LineFeatures, extract_line_features
from workhorizon.sources.tables import InputError

MAX_TRAINING_DOCS = 4000
MAX_TRAINING_LINES = 100_000
# Prior log-odds that adjacent lines have the same label.
PRIOR_SAME_LABEL_WEIGHT = 2.0
# Clip log-potentials to this magnitude so that products of potentials cannot overflow.
_MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class LineChainModel:
    """Log-space CRF parameters: good-label ``weights`` and ``transitions[previous label, label]``.

    ``weights`` holds a bias, then the ``FEATURES`` weights for the current, previous and next line.
    """

    weights: np.ndarray
    transitions: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_lines: int = MAX_TRAINING_LINES,
    l2_penalty: float = 0.02,
) -> LineChainModel:
    """Fit the CRF to ``labels`` (``doc_id``; ``quality`` 1 for good, 0 for bad).

    Trains on at most ``max_docs`` whole documents and ``max_lines`` lines in total. Raises
    ``InputError`` if no sampled document fits the line limit. Null labels are ignored. With no
    labelled documents, every text scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, max_docs)
    features_udf = text_udf(
        _extract_line_features,
        "struct<features: array<double>, lengths: array<bigint>>",
    )
    table = (
        limit_to_budget(
            sample, F.regexp_count(text_or_empty("text"), F.lit("\n")) + 1, max_lines
        )
        .select("doc_id", "good", features_udf("text").alias("lines"))
        .select("doc_id", "good", "lines.*")
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(table) and not sample.isEmpty():
        raise InputError(
            f"every labelled document has over {max_lines} lines; raise max_lines"
        )
    features, lengths = (
        table[name].combine_chunks() for name in ("features", "lengths")
    )
    lines = LineFeatures(
        features.flatten().to_numpy().reshape(-1, len(FEATURES)),
        lengths.flatten().to_numpy(),
        lengths.value_lengths().to_numpy(),
    )
    return _fit(
        _ChainFeatures(lines), table["good"].to_numpy().astype(float), l2_penalty
    )


def score_quality(docs: DataFrame, model: LineChainModel) -> DataFrame:
    """Add ``line_scores`` (each line's probability of being good) and their weighted mean ``score``.

    Scores depend only on ``text``. Null or empty text is treated as one blank line, so every row
    gets a score from 0 to 1. Identical texts get identical scores. Other columns pass through.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        chains = _ChainFeatures(extract_line_features(texts))
        line_probs, _ = chain_marginals(
            chains.inputs @ model.weights, model.transitions, chains.counts
        )
        return to_struct_array(
            score=np.clip(chains.mean(line_probs), 0, 1),
            line_scores=group_values_by_row(
                pa.array(line_probs), chains.owners, len(texts)
            ),
        )

    score_udf = text_udf(
        score_batch, "struct<score: double, line_scores: array<double>>"
    )
    return with_struct_fields(docs, score_udf("text"))


def chain_marginals(
    emissions: np.ndarray, transitions: np.ndarray, line_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over chains of ``line_counts`` lines.

    ``emissions`` holds each line's log-odds of being good. Returns each line's marginal
    probability of being good, and the expected count of each transition.
    """
    positions = concat_ranges(np.zeros_like(line_counts), line_counts)
    positions_from_end = np.repeat(line_counts, line_counts) - 1 - positions
    odds, potentials = (
        np.exp(np.clip(x, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        for x in (emissions, transitions)
    )
    forward = _forward_odds(odds, potentials, positions)
    backward = _forward_odds(odds[::-1], potentials.T, positions_from_end[::-1])[::-1]
    edge_ends = np.flatnonzero(positions)
    alpha = forward[edge_ends - 1]
    beta = backward[edge_ends]
    pair_scores = (
        np.array([[np.ones(len(edge_ends)), beta], [alpha, alpha * beta]])
        * potentials[:, :, None]
    )
    marginal_odds = forward * backward / odds
    return marginal_odds / (1 + marginal_odds), (
        pair_scores / pair_scores.sum(axis=(0, 1))
    ).sum(axis=2)


def _forward_odds(
    odds: np.ndarray, potentials: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each line's odds of being good, given its chain up to and including that line.

    Computes prefix products of 2 x 2 matrices with a parallel scan. Doubling the stride at each
    step takes a logarithmic number of array operations, even for a chain of a million lines.
    """
    a, b, c, d = (np.where(positions > 0, entry, 1.0) for entry in potentials.ravel())
    products = np.array([a, b * odds, c, d * odds])
    stride = 1
    active_lines = np.flatnonzero(positions)
    while len(active_lines):
        a, b, c, d = products.take(active_lines - stride, axis=1)
        e, f, g, h = products.take(active_lines, axis=1)
        combined = np.array(
            [a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h]
        )
        products[:, active_lines] = combined / combined.sum(axis=0)
        stride *= 2
        active_lines = active_lines[positions[active_lines] >= stride]
    return products[1] / products[0]


class _ChainFeatures:
    """Per-line model inputs for a batch of texts."""

    def __init__(self, lines: LineFeatures):
        self.counts = lines.counts
        self.lengths = lines.lengths
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)
        self.totals = np.bincount(self.owners, self.lengths)
        line_ids = np.arange(len(self.owners))
        ends = np.cumsum(self.counts)[self.owners]
        # Edge padding: a text's first and last lines use their own features for a missing neighbor.
        prev_ids = np.maximum(line_ids - 1, ends - self.counts[self.owners])
        next_ids = np.minimum(line_ids + 1, ends - 1)
        features = lines.features
        self.inputs = np.column_stack(
            [np.ones(len(features)), features, features[prev_ids], features[next_ids]]
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values * self.lengths) / self.totals


def _extract_line_features(texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    text_ids = np.repeat(np.arange(len(texts)), lines.counts)
    flat_features = pa.array(lines.features.ravel())
    return to_struct_array(
        features=group_values_by_row(
            flat_features, np.repeat(text_ids, len(FEATURES)), len(texts)
        ),
        lengths=group_values_by_row(pa.array(lines.lengths), text_ids, len(texts)),
    )


def _fit(
    chains: _ChainFeatures, labels: np.ndarray, l2_penalty: float
) -> LineChainModel:
    """Fit the CRF parameters by minimizing L2-regularized cross-entropy.

    The gradient of a loss on marginals is the change in expected features when the emissions are
    perturbed along the loss's gradient with respect to those marginals. See Domke, "Implicit
    differentiation by perturbation", 2010.
    """
    prior = np.append(
        np.zeros(chains.inputs.shape[1]), PRIOR_SAME_LABEL_WEIGHT * np.eye(2)
    )
    line_weights = chains.lengths / chains.totals[chains.owners]
    label_noise, epsilon = 1e-3, 1e-7

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = chains.inputs @ params[:-4]
        transitions = params[-4:].reshape(2, 2)
        line_probs, pair_counts = chain_marginals(emissions, transitions, chains.counts)
        likelihood = label_noise + np.abs(1 - labels - chains.mean(line_probs))
        marginal_grad = ((1 - 2 * labels) / likelihood)[chains.owners] * line_weights
        perturbed = chain_marginals(
            emissions + epsilon * marginal_grad, transitions, chains.counts
        )
        gradient = (
            np.append(
                (perturbed[0] - line_probs) @ chains.inputs, perturbed[1] - pair_counts
            )
            / epsilon
        )
        delta = params - prior
        return (
            l2_penalty / 2 * (delta @ delta) - np.log(likelihood).sum(),
            gradient + l2_penalty * delta,
        )

    fitted_params = minimize(objective, prior, max_steps=80)
    return LineChainModel(fitted_params[:-4], fitted_params[-4:].reshape(2, 2))
