"""Feature extraction for the content model, based on each node's markup, text and page position.

Each categorical feature assigns every node to one of a few categories. The model's inputs are
crosses of these features.
"""

from typing import NamedTuple

import numpy as np

from workhorizon.llm.html_tree import CONTAINER_TAGS, PARAGRAPH_TAGS, TAGS, Forest

RUN, PARAGRAPH, CONTAINER = KINDS = range(3)


class _CategoricalFeature(NamedTuple):
    cases: np.ndarray
    case_count: int


def classify_nodes(forest: Forest) -> np.ndarray:
    """Classify each node as a text run, a paragraph-like element or a container."""
    return PARAGRAPH * forest.has_tag(*PARAGRAPH_TAGS) + CONTAINER * forest.has_tag(
        *CONTAINER_TAGS
    )


def extract_node_features(forest: Forest) -> tuple[np.ndarray, int]:
    """Return feature indices of shape (num_crosses, num_nodes) and the total feature count."""
    feature_indices, num_features = [], 0
    for cross in _build_feature_crosses(forest, _PageStats(forest)):
        codes, cardinalities = zip(*cross)
        feature_indices.append(
            num_features + np.ravel_multi_index(codes, cardinalities)
        )
        num_features += np.prod(cardinalities)
    return np.array(feature_indices), num_features


class _PageStats:
    """Text statistics for each subtree, plus page landmarks such as headlines."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.kinds = classify_nodes(forest)
        self.parents = parents = np.maximum(forest.parent, forest.roots[forest.page])
        self.is_run = self.kinds == RUN
        self.chars, self.linked, self.runs = map(
            forest.within, (forest.chars, forest.linked, self.is_run)
        )
        self.is_headline = forest.has_tag("h1") & (self.linked < self.chars)
        self.headlines = forest.within(self.is_headline)
        self.own_headlines = np.bincount(parents, self.is_headline, len(parents))
        is_extra_heading = (forest.opens_extras > 0) & forest.has_tag(
            "h2", "h3", "h4", "h5"
        )[parents]
        self.is_extra = is_extra_heading[self.next_of(self.is_run)] & (
            self.headlines == 0
        )
        # Plain text excludes links and boilerplate elements. Elements with a headline are exempt.
        is_flagged = (
            (forest.hint & 2 > 0)
            | forest.has_tag("nav", "aside", "footer")
            | self.is_extra
        )
        is_plain = ~forest.under(is_flagged & (self.headlines == 0))
        self.plain = (forest.chars - forest.linked) * is_plain
        # A container's prose is the plain text directly inside it or in its child paragraphs.
        containers = np.where(
            self.kinds[parents] == CONTAINER, parents, parents[parents]
        )
        self.prose = np.bincount(containers, self.plain, len(parents))

    def of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self.forest.roots[self.forest.page]]

    def against_most(self, values: np.ndarray) -> np.ndarray:
        """Normalize each value by the maximum on its page."""
        return _safe_ratio(
            values, np.maximum.reduceat(values, self.forest.roots)[self.forest.page]
        )

    def next_of(self, mask: np.ndarray) -> np.ndarray:
        """Return the first node in ``mask`` at or after each node on its page, or the page root."""
        nodes = np.arange(len(mask))
        page = self.forest.page
        next_idx = np.minimum.accumulate(np.where(mask, nodes, nodes[-1])[::-1])[::-1]
        return np.where(
            mask[next_idx] & (page[next_idx] == page), next_idx, self.of_page(nodes)
        )

    def beside(self, mask: np.ndarray) -> _CategoricalFeature:
        """Encode position relative to ``mask``: inside, ancestor, after, before or none on page."""
        counts = self.forest.within(mask)
        cumulative = np.cumsum(mask)
        is_after = cumulative > self.of_page(cumulative)
        on_page = self.of_page(counts) > 0
        return _encode_first_match(
            self.forest.under(mask), counts > 0, is_after, on_page
        )

    def on_paths_of(self, nodes: np.ndarray) -> _CategoricalFeature:
        """Bucketize the fraction of each node's text that shares a tag/class path with ``nodes``.

        Sites use the same markup for all paragraphs of an article, even across multiple containers.
        """
        same_path = np.isin(self.forest.path, self.forest.path[nodes])
        return _bucketize(
            _safe_ratio(self.forest.within(self.plain * same_path), self.chars),
            0.01,
            0.5,
            0.85,
        )

    def leads(self) -> np.ndarray:
        """Return the first body text node after each headline."""
        is_heading = self.forest.under(
            self.forest.has_tag("header", "h1", "h2", "h3", "h4")
        )
        is_body = (2 * self.plain > self.forest.chars) & ~is_heading
        return self.next_of(is_body)[self.is_headline]

    def opening(self) -> _CategoricalFeature:
        """Encode whether each node starts with a link, a headline, a heading or a short text."""
        forest = self.forest
        first = self.next_of(self.is_run)
        return _encode_first_match(
            (2 * forest.linked > forest.chars)[first],
            self.is_headline[self.parents[first]],
            forest.has_tag("h2", "h3", "h4", "h5", "h6")[self.parents[first]],
            (forest.chars < 30)[first] & ~forest.has_tag("p")[self.parents[first]],
        )

    def margin(self) -> _CategoricalFeature:
        """Encode whether each node contains its page's first text node, its last, or both."""
        runs_before = np.cumsum(self.is_run) - self.is_run
        runs_before -= self.of_page(runs_before)
        return _CategoricalFeature(
            (runs_before == 0)
            + 2 * (runs_before + self.runs == self.of_page(self.runs)),
            4,
        )


def _build_feature_crosses(
    forest: Forest, stats: _PageStats
) -> list[tuple[_CategoricalFeature, ...]]:
    kind = _CategoricalFeature(stats.kinds, len(KINDS))
    tag = _CategoricalFeature(forest.tag, len(TAGS))
    hint = _CategoricalFeature(forest.hint, 4)
    has_class = _encode_first_match(forest.under(forest.has_class > 0))
    headline_pos = stats.beside(stats.is_headline)
    has_headline = _bucketize(stats.headlines, 1)
    article_pos = stats.beside(forest.has_tag("article"))

    link_density = _bucketize(
        _safe_ratio(stats.linked, stats.chars), 0.01, 0.25, 0.5, 0.9
    )
    run_count = _bucketize(stats.runs, 2, 3, 5, 9)
    plain_chars = forest.within(stats.plain)
    text_share = _bucketize(
        _safe_ratio(plain_chars, stats.of_page(plain_chars)), 1e-9, 0.05, 0.25, 0.6, 1
    )
    boilerplate_ratio = _bucketize(
        _safe_ratio(forest.within(forest.is_stock), stats.runs), 0.01, 0.25, 0.5
    )
    prose_ratio = stats.against_most(stats.prose)
    text_density = _bucketize(prose_ratio, 0.01, 0.3, 1)
    densest_pos = stats.beside(prose_ratio == 1)

    lead_path_share = stats.on_paths_of(stats.leads())
    path_prose_ratio = stats.against_most(
        np.bincount(forest.path, stats.plain)[forest.path]
    )
    top_path_share = stats.on_paths_of(np.flatnonzero(path_prose_ratio == 1))
    parent_has_headline = _bucketize(stats.headlines[stats.parents], 1)
    first_text_kind = stats.opening()
    in_article = forest.under(forest.has_tag("article"))[stats.parents]
    nested_chars = forest.within(
        forest.chars * forest.under(forest.has_tag("article") & in_article)
    )
    return [
        (tag,),
        (tag, has_headline),
        (tag, has_headline, article_pos),
        (tag, text_density),
        (tag, hint, densest_pos),
        (hint,),
        (hint, has_headline),
        (_CategoricalFeature(forest.loose_id, 2), first_text_kind, article_pos),
        (kind, _encode_first_match(stats.is_extra), run_count),
        (
            kind,
            _bucketize(_safe_ratio(nested_chars, stats.chars), 0.01, 0.7, 1),
            has_headline,
        ),
        (kind, link_density),
        (kind, link_density, run_count),
        (kind, text_share),
        (kind, _bucketize(_safe_ratio(stats.chars, stats.runs), 15, 40, 100)),
        (kind, boilerplate_ratio, has_headline),
        (kind, first_text_kind, run_count),
        (kind, stats.margin(), has_headline),
        (kind, headline_pos),
        (kind, headline_pos, _bucketize(stats.own_headlines, 1)),
        (kind, headline_pos, text_density),
        (kind, headline_pos, densest_pos),
        (kind, stats.beside(stats.own_headlines > 0)),
        (kind, article_pos),
        (kind, stats.beside(forest.has_tag("main"))),
        (kind, lead_path_share, has_class, parent_has_headline),
        (kind, lead_path_share, first_text_kind),
        (kind, lead_path_share, top_path_share, headline_pos),
        (kind, top_path_share, has_class),
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _bucketize(values: np.ndarray, *boundaries: float) -> _CategoricalFeature:
    return _CategoricalFeature(np.digitize(values, boundaries), len(boundaries) + 1)


def _encode_first_match(*conditions: np.ndarray) -> _CategoricalFeature:
    """Encode the index of the first true condition, using the last category if none is true."""
    count = len(conditions)
    return _CategoricalFeature(np.select(conditions, range(count), count), count + 1)
