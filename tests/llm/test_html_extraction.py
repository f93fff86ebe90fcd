import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.labelled_pages import PAGES
from tests.support import assert_rows_equal
from workhorizon.llm.html_extraction import (
    extract_main_text,
    train_content_model,
    tree_marginals,
)
from workhorizon.llm.html_layouts import generate_synthetic_pages
from workhorizon.llm.html_tree import Forest
from workhorizon.llm.queries import page_main_text
from workhorizon.sources.tables import InputError

# The pages below, including their reader comments, are synthetic test data.
FIRST_PARAGRAPH = "The river rose by two metres overnight, and the old bridge was closed to all traffic."
SECOND_PARAGRAPH = "Engineers will inspect its piers once the water falls, which may take until the weekend."
ARTICLE = f"<h1>Bridge closed</h1><p>{FIRST_PARAGRAPH}</p><p>Stay away.</p><p>{SECOND_PARAGRAPH}</p>"
MAIN_TEXT = f"Bridge closed\n\n{FIRST_PARAGRAPH}\n\nStay away.\n\n{SECOND_PARAGRAPH}"
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href=/b>Sport</a></ul>"
COMMENT_TEXT = (
    "I have lived here for forty years and nobody ever listens to what we say about it. "
    * 4
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Valley Post</h1><nav>{MENU}</nav></header><main>
        <article>{ARTICLE}</article><section id=comments><h2>Comments</h2>
        <article class=comment><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><footer><p>&copy; The Valley Post</p></footer>""",
    "named blocks": f"""<div id=cookieNotice>We use cookies to improve your visit.</div>
        <div class=top-nav>{MENU}</div><div class="page has-sidebar"><div class=post-body>{ARTICLE}
        </div><div class=comments><div class=comment-text><p>{COMMENT_TEXT}</p></div></div>
        <div class=sidebar><h3>About</h3><p>We are a small paper.</p></div></div>
        <div class=footer>All rights reserved.</div>""",
    "unnamed blocks": f"""<div class=x1>{MENU}</div><div class=x2><div class=x3>{ARTICLE}</div>
        <div class=x4><h3>More</h3>{MENU}</div></div><div class=x5><h3>Two replies</h3>
        <div><div><a href=/u>Ann</a></div><p>{COMMENT_TEXT}</p></div>
        <div><div><a href=/v>Bo</a></div><p>Quite so.</p></div></div><div>The Valley Post</div>""",
    "clutter inside": f"""<article><h1>Bridge closed</h1><div class=share>{MENU}</div><p>{FIRST_PARAGRAPH}
        <div class=advert>Buy our boats, the best in the valley.</div><p>Stay away.
        <aside>Read also: the flood of last year.</aside><p>{SECOND_PARAGRAPH}</p>
        <form><p>Get our newsletter every week.</p><input><button>Go</button></form>
        <div id=comments><p>{COMMENT_TEXT}</p></div></article>""",
    "split over sections": f"""<nav>{MENU}</nav><section><h1>Bridge closed</h1><p>{FIRST_PARAGRAPH}</section>
        <div class=ad>Buy our boats.</div><section><p>Stay away.<p>{SECOND_PARAGRAPH}</section>
        <footer>The Valley Post</footer>""",
    "split under generated names": f"""<div class=k1>{MENU}</div>
        <div class=k2><h1>Bridge closed</h1><p>{FIRST_PARAGRAPH}</div><div class=k3><a href=/>Boats</a></div>
        <div class=k2><p>Stay away.<p>{SECOND_PARAGRAPH}</div><div class=k4><h3>About</h3><p>{COMMENT_TEXT}</div>
        <div class=k5><p>&copy; The Valley Post</div>""",
    "a box for each paragraph": f"""<div>{MENU}</div><div><h1>Bridge closed</h1>
        <div class=b><p>{FIRST_PARAGRAPH}</div><div class=b><p>Stay away.</div><div class=b><p>{SECOND_PARAGRAPH}</div>
        </div><div><div class=c><b>Ann</b> wrote:<p>{COMMENT_TEXT}</div></div><div>The Post</div>""",
    "notices known by their wording": f"""<div><p>We use cookies to improve your visit.</div>
        <div>{MENU}</div><div>{ARTICLE}</div><div><p>Copyright The Valley Post</div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>The Valley Post</table>",
    "line breaks": f"{MENU}<div><h1>Bridge closed</h1>{FIRST_PARAGRAPH}<br> <br>Stay<br>away.<p>{SECOND_PARAGRAPH}",
    "blocks for paragraphs": f"<div>{MENU}</div><div>{ARTICLE.replace('p>', 'div>')}</div>",
    "no container": f"<nav>{MENU}</nav>{ARTICLE}<aside>{COMMENT_TEXT}</aside><footer>The Post</footer>",
    "nothing else": ARTICLE,
    "hidden without end tags": f"""<article><h1>Bridge closed</h1><p hidden>Draft<p>{FIRST_PARAGRAPH}
        <ul><li hidden>Old<li>Stay away.</ul><p>{SECOND_PARAGRAPH}</article>""",
    "a list of comments": f"""<article>{ARTICLE}<ol class=commentlist><li><p>{COMMENT_TEXT}
        <li><p>Quite so.</ol></article>""",
    "articles for comments": f"""<article>{ARTICLE}<section><h2>Comments</h2>
        <article><p>{COMMENT_TEXT}</article><article><p>Quite so.</article></section></article>""",
    "adverts and players in the text": f"""<article><h1>Bridge closed</h1><p>{FIRST_PARAGRAPH}
        <video><p>Your browser cannot play this.</video>
        <p>Stay <span class=ad>Buy our boats.</span>away.<p>{SECOND_PARAGRAPH}</article>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(generate_synthetic_pages(spark))


@pytest.fixture
def extract(model, with_clashing_columns, collect_intact):
    def extract_texts(*pages):
        pages_df = with_clashing_columns(
            [(page, 7) for page in pages], "html string, text int"
        )
        return [
            row.text
            for row in collect_intact(extract_main_text(pages_df.coalesce(1), model))
        ]

    return extract_texts


def test_extracts_articles_from_sample_pages(spark, folder, table_rows):
    def get_article_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1].replace(
            "<b>", ""
        )
        blocks = (
            html.unescape(part).split() for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    pages = table_rows("pages", "page_id", "url", "html")
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(page_main_text(spark, folder), expected)


def test_extracts_main_text_from_handwritten_layouts(extract):
    assert dict(zip(LAYOUTS, extract(*LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, MAIN_TEXT
    )


def test_keeps_content_sections_with_boilerplate_like_ids(extract):
    topics = [
        "social-impact",
        "legal-status",
        "side-effects",
        "advertising",
        "related-work",
    ]
    sections = "".join(
        f"<section id={t}><h2>On {t}</h2><p>{SECOND_PARAGRAPH}</section>"
        for t in topics
    )
    expected = MAIN_TEXT + "".join(
        f"\n\nOn {topic}\n\n{SECOND_PARAGRAPH}" for topic in topics
    )
    assert extract(f"<nav>{MENU}</nav><article>{ARTICLE}{sections}</article>") == [
        expected
    ]


def test_training_requires_an_annotated_page(spark):
    with pytest.raises(InputError, match="no annotated page"):
        train_content_model(spark.createDataFrame([(None,)], "html string"))


def test_accuracy_on_held_out_synthetic_pages(spark, model):
    pages = extract_main_text(
        generate_synthetic_pages(spark, 200, seed=1), model
    ).collect()
    forest = Forest(page.html for page in pages)
    predictions = [block.probability >= 0.5 for page in pages for block in page.blocks]
    assert np.mean(predictions == forest.labelled[forest.leaves]) >= 0.97


def test_accuracy_on_hand_labelled_pages(spark, model):
    pages_df = spark.createDataFrame(zip(PAGES.values()), "html string")
    pages = extract_main_text(pages_df, model).collect()
    forest = Forest(PAGES.values())
    predictions = np.array(
        [block.probability >= 0.5 for page in pages for block in page.blocks]
    )
    is_content = forest.labelled[forest.leaves] > 0
    assert (
        predictions[is_content].mean() >= 0.97
        and predictions[~is_content].mean() <= 0.05
    )


def test_handles_edge_case_pages(extract):
    long_page = f"<article><h1>Long</h1>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    cases = [
        (None, ""),
        ("", ""),
        ("<script>document.write('<p>no</p>')</script><!-- <p>no</p> --><![if x]>", ""),
        (f"<nav>{MENU}</nav>", ""),
        (ARTICLE, MAIN_TEXT),
        (ARTICLE, MAIN_TEXT),
        ("<div>" * 3000 + f"<article>{ARTICLE}</span></article>", MAIN_TEXT),
        (long_page, "Long" + f"\n\n{FIRST_PARAGRAPH}" * 20_000),
        (
            f"<article>{ARTICLE}<p> a&amp;lt;<b>b</b>\n\tc<br>d &#x1F600;"
            f"<i hidden>no</i>&#{'9' * 5000};",
            f"{MAIN_TEXT}\n\na&lt;b c d 😀�",
        ),
    ]
    pages, expected_texts = zip(*cases)
    assert extract(*pages) == list(expected_texts)
    assert extract() == []


def test_extraction_is_independent_of_other_pages_in_batch(extract):
    pages = ["<h1>Only a headline</h1>", *LAYOUTS.values(), ""]
    assert extract(*pages) == extract(*reversed(pages))[::-1]


def test_message_passing_matches_enumeration():
    forest = Forest(["<div><p>a</p>b</div>", "c"])
    node_count = len(forest.parent)
    rng = np.random.default_rng(0)
    evidence = rng.normal(size=(3, node_count))
    edges = rng.uniform(0.1, 3, (3, 3, node_count))
    nodes = np.arange(node_count)
    children = np.flatnonzero(forest.parent >= 0)
    totals = np.zeros((3, node_count))
    for states in map(np.array, product(range(3), repeat=node_count)):
        edge_potentials = edges[
            states[forest.parent[children]], states[children], children
        ]
        totals[states, nodes] += (
            np.exp(evidence[states, nodes].sum()) * edge_potentials.prod()
        )
    marginals, _, log_normaliser = tree_marginals(forest, evidence, edges)
    assert np.allclose(marginals, totals / totals.sum(axis=0))
    assert log_normaliser == pytest.approx(np.log(totals[:, 0].sum()))
