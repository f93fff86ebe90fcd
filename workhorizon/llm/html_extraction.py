"""Extract the main text of web pages with a conditional random field over each page's DOM tree.

Every node is clutter (boilerplate), content, or a frame containing both. A node's features define
its unary potentials, and a pairwise table per node kind links it to its parent. Upward and downward
sum-product message passing gives each text block's probability of being content. As a result, a
short line inside an article is kept, while a long comment below it is dropped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.llm.batches import group_values_by_row, to_struct_array, text_udf
from workhorizon.llm.columns import unwrap_rows, wrap_rows
from workhorizon.llm.fitting import minimize
from workhorizon.llm.html_features import KINDS, extract_node_features, classify_nodes
from workhorizon.llm.html_tree import Forest
from workhorizon.sources.tables import InputError

CLUTTER, CONTENT, FRAME = STATES = range(3)
MAX_TRAINING_PAGES = 1000
MAX_TRAINING_PAGE_BYTES = 200_000
MIN_PROBABILITY = 0.5


@dataclass(frozen=True)
class ContentModel:
    """Log-potentials ``weights[state, feature]`` and ``edges[parent state, state, kind]``."""

    weights: np.ndarray
    edges: np.ndarray


def train_content_model(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
    l2_penalty: float = 1.5,
) -> ContentModel:
    """Fit the model to pages with annotated ``html`` by maximising conditional likelihood.

    Mark the main text's element with ``data-label="content"``, and anything to exclude within it
    with ``data-label="clutter"``. The attribute is never used as a feature. At most ``max_pages``
    pages are sampled by hash from those no larger than ``max_page_bytes``. Null pages are ignored.
    Raises :class:`InputError` if there are no eligible pages.
    """
    eligible = pages.select("html").filter(F.octet_length("html") <= max_page_bytes)
    sample = eligible.orderBy(F.xxhash64("html")).limit(max_pages).collect()
    if not sample:
        raise InputError(f"there is no annotated page of up to {max_page_bytes} bytes")
    return _fit(Forest(page.html for page in sample), l2_penalty)


def extract_main_text(
    pages: DataFrame, model: ContentModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add ``blocks`` (every visible text block with its ``probability``) and the main ``text``.

    Character references are decoded and whitespace is collapsed. ``text`` joins the blocks scoring
    at least ``min_probability`` in page order, separated by blank lines. It is empty for null or
    empty ``html`` and for boilerplate-only pages. Malformed markup and nesting of any depth are
    accepted. Rows are processed independently, including duplicates; other columns pass through.
    """

    def score_blocks(htmls: pa.Array) -> pa.Array:
        forest = Forest(htmls.to_pylist())
        features, _ = extract_node_features(forest)
        unary, pairwise = _potentials(model, features, classify_nodes(forest))
        marginals, _, _ = tree_marginals(forest, unary, pairwise)
        blocks = to_struct_array(
            text=pa.array(forest.texts, pa.string()),
            probability=marginals[CONTENT, forest.leaves],
        )
        return group_values_by_row(blocks, forest.page[forest.leaves], len(htmls))

    score_udf = text_udf(
        score_blocks, "array<struct<text: string, probability: double>>"
    )
    content_blocks = F.filter(
        "blocks", lambda block: block.probability >= min_probability
    )
    return unwrap_rows(
        wrap_rows(pages, blocks=score_udf(F.make_valid_utf8("html"))),
        blocks=F.col("blocks"),
        text=F.array_join(content_blocks["text"], "\n\n"),
    )


def tree_marginals(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run sum-product message passing over all trees at once, level by level.

    Takes log-potentials ``unary[state, node]`` and linear-scale ``pairwise[parent state, state,
    node]``. Returns the node and edge marginals in those shapes, and the log-normaliser.
    """
    inside = unary.copy()
    conditionals = []
    for level in reversed(forest.levels):
        child_scores = inside.take(level, axis=1)
        joint = pairwise.take(level, axis=2) * np.exp(
            child_scores - child_scores.max(axis=0)
        )
        upward = joint.sum(axis=1)
        conditionals.append(joint / upward[:, None])
        for state, message in enumerate(np.log(upward) + child_scores.max(axis=0)):
            np.add.at(inside[state], forest.parent[level], message)
    log_normalisers = np.logaddexp.reduce(inside[:, forest.roots], axis=0)
    marginals = np.zeros_like(unary)
    edge_marginals = np.zeros_like(pairwise)
    marginals[:, forest.roots] = np.exp(inside[:, forest.roots] - log_normalisers)
    for level in forest.levels:
        downward = (
            marginals.take(forest.parent[level], axis=1)[:, None] * conditionals.pop()
        )
        edge_marginals[:, :, level], marginals[:, level] = downward, downward.sum(
            axis=0
        )
    return marginals, edge_marginals, log_normalisers.sum()


def _potentials(
    model: ContentModel, features: np.ndarray, kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unary = sum(model.weights.take(feature, axis=1) for feature in features)
    return unary, np.exp(model.edges).take(kinds, axis=2)


def _fit(forest: Forest, l2_penalty: float) -> ContentModel:
    (features, num_features), kinds = extract_node_features(forest), classify_nodes(
        forest
    )
    # Most nodes have duplicate feature vectors, so score each distinct pattern only once.
    patterns, pattern_ids = np.unique(features, axis=1, return_inverse=True)
    patterns, pattern_ids = np.ascontiguousarray(patterns), pattern_ids.ravel()
    contains_content = forest.within(forest.labelled) > 0
    states = np.select(
        [forest.labelled > 0, contains_content], [CONTENT, FRAME], CLUTTER
    )
    observed = np.equal.outer(STATES, states)
    observed_edges = observed[:, None, forest.parent] & observed & (forest.parent >= 0)
    kind_one_hot = np.eye(len(KINDS))[kinds]

    def unpack(params: np.ndarray) -> ContentModel:
        weights, edges = np.split(params, [len(STATES) * num_features])
        return ContentModel(
            weights.reshape(len(STATES), -1), edges.reshape(len(STATES), -1, len(KINDS))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        unary, pairwise = _potentials(unpack(params), patterns, kinds)
        unary = unary.take(pattern_ids, axis=1)
        marginals, edge_marginals, log_normaliser = tree_marginals(
            forest, unary, pairwise
        )
        pattern_residuals = (
            np.bincount(pattern_ids, residual) for residual in marginals - observed
        )
        weight_grad = [
            sum(np.bincount(row, residual, num_features) for row in patterns)
            for residual in pattern_residuals
        ]
        gradient = np.append(
            weight_grad, (edge_marginals - observed_edges) @ kind_one_hot
        )
        loss = (
            log_normaliser
            - unary[observed].sum()
            - np.log(pairwise[observed_edges]).sum()
        )
        return loss + l2_penalty / 2 * (params @ params), gradient + l2_penalty * params

    initial_params = np.zeros(len(STATES) * (num_features + len(STATES) * len(KINDS)))
    return unpack(minimize(objective, initial_params, max_steps=150))
