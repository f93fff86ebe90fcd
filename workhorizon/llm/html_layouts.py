"""Synthetic labelled pages for training the content model until real annotations are available.

Pages are generated from common layouts, so their labels are known. The text is placeholder text:
the content model only uses structure, text lengths, links and a few boilerplate phrases.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from workhorizon.llm.html_names import (
    BOILERPLATE_WORDS,
    CONTENT_WORDS,
    BOILERPLATE_HEADINGS,
    BOILERPLATE_PHRASES,
    TOPIC_WORDS,
)
from workhorizon.llm.html_tree import LABEL_ATTRIBUTE

NUM_SYNTHETIC_PAGES = 900


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = NUM_SYNTHETIC_PAGES, seed: int = 0
) -> DataFrame:
    """Return a DataFrame with ``num_pages`` labelled pages in an ``html`` column."""
    pages = [(_SiteLayout(Random(f"{seed}:{i}")).page(),) for i in range(num_pages)]
    return spark.createDataFrame(pages, "html string")


class _SiteLayout:
    """Page generator for one site, with a random mix of semantic tags, class names and phrases."""

    def __init__(self, rng: Random):
        self.random = rng
        markup_profiles = [
            (1, 0.9),
            (1, 0.3),
            (0.5, 0.7),
            (0, 1),
            (0, 0.5),
            (0, 0),
            (0, 0),
        ]
        self.semantic, self.named = rng.choice(markup_profiles)
        self.generated = self.chance(0.5)
        self.stock = rng.choice([0, 0.6])
        wrapped = f'<div class="{self.class_name(CONTENT_WORDS)}"><p>{{}}</p></div>'
        templates = ["<p>{}</p>"] * 7 + ["<div>{}</div>", "{}<br><br>", wrapped]
        self.paragraph_form = rng.choice(templates)

    def page(self) -> str:
        if self.chance(0.1) and "div" not in self.paragraph_form:
            above, below = (
                self.some(self.inset, self.inset, self.inset) for _ in range(2)
            )
            content = (
                self.element("h1", self.words(2, 10)) * self.chance(0.8)
                + self.passages()
            )
            return f'<body {LABEL_ATTRIBUTE}="content">{above}{content}{below}'
        article = self.article() if self.chance(0.95) else ""
        render_related = self.random.choice([self.links, self.teasers])
        below = self.some(render_related, self.advert, self.comments, self.form)
        column = self.frame(
            self.some(self.menu, self.advert, odds=0.2) + article + below, "main"
        )
        columns = [column, self.some(self.sidebar)]
        self.random.shuffle(columns)
        above = self.some(self.notice, self.masthead, self.menu, self.advert)
        footer = self.some(self.footer, odds=0.8) + self.some(self.notice, odds=0.2)
        return (
            f"<body>{self.frame(above + self.frame(''.join(columns)) + footer)}</body>"
        )

    def article(self) -> str:
        if self.chance(0.12):
            return self.parts(self.headline())
        tag = self.random.choice(["article", "article", "article", "main", "section"])
        content = self.story()
        classes = (
            ["post has-comments"]
            if "<h1>" in content and self.chance(0.1)
            else CONTENT_WORDS
        )
        return self.region(tag, classes, "content", content)

    def story(self) -> str:
        headline, body = self.headline(), self.passages()
        if self.chance(0.4):
            body = self.parts() if self.chance(0.4) else self.part(body)
        if self.named >= 0.9 and self.chance(0.2):
            return (
                self.part(headline + body)
                + self.some(self.inset)
                + self.part(self.passages())
            )
        if self.chance(0.15):
            body += self.repeated(self.chapter)
        return (
            headline + body + self.some(self.inset, self.inset, self.thread, odds=0.17)
        )

    def chapter(self) -> str:
        """Generate a section whose id is a heading slug, which may contain a boilerplate word."""
        slug = self.random.choice([*TOPIC_WORDS, "lorem"]) + self.random.choice(
            ["", "-lorem"]
        )
        heading = self.element("h2", self.words(1, 4))
        return f'<section id="{slug}">{heading}{self.passages()}</section>'

    def thread(self) -> str:
        """Generate in-article comments, identifiable only by a heading or nested article tags."""
        tag = self.random.choice(["article", "article", "div", "li"])
        use_known_heading = tag != "article" or self.chance(0.5)
        heading = (
            self.random.choice(BOILERPLATE_HEADINGS)
            if use_known_heading
            else self.words(0, 3)
        )
        comments = self.repeated(
            lambda: self.element(tag, self.element("p", self.prose()))
        )
        inner_html = self.element(self.random.choice(["h2", "h3"]), heading) + comments
        wrapper_tag = self.random.choice(["section", "div"])
        return (
            f'<{wrapper_tag} {LABEL_ATTRIBUTE}="clutter">{inner_html}</{wrapper_tag}>'
        )

    def headline(self) -> str:
        tag = self.random.choice(["h1"] * 6 + ["h2", "p"])
        headline = self.element(tag, self.words(2, 10)) if self.chance(0.9) else ""
        if self.chance(0.25):
            return self.region(
                "header", ["header", "entry-header"], "content", headline
            )
        return headline

    def parts(self, headline: str = "") -> str:
        """Generate text split across identical containers, with optional boilerplate in between."""
        render_part = self.part("{}").format
        remaining_parts = (
            self.some(self.interruption, odds=0.65) + render_part(self.passages())
            for _ in range(self.random.randint(1, 2))
        )
        return render_part(headline + self.passages()) + "".join(remaining_parts)

    def interruption(self) -> str:
        return self.clutter("div", self.link(20)) if self.chance(0.6) else self.inset()

    def part(self, inner_html: str) -> str:
        return self.region(
            self.random.choice(["section", "div"]), CONTENT_WORDS, "content", inner_html
        )

    def passages(self) -> str:
        return "".join(
            self.passage() for _ in range(self.random.choice([1, 1, 2, 3, 5, 9]))
        )

    def passage(self) -> str:
        paragraph = self.paragraph_form.format(self.prose())
        if self.chance(0.6):
            return paragraph
        cells = self.repeated(lambda: self.element("td", self.words(1, 4)))
        choices = [
            self.element(self.random.choice(["h2", "h3", "h4"]), self.words(1, 8))
            + paragraph,
            self.element(
                "ul", self.repeated(lambda: self.element("li", self.prose(15)))
            ),
            self.element(
                "ol", self.repeated(lambda: self.element("li", self.prose(15)))
            ),
            self.element("table", self.repeated(lambda: self.element("tr", cells))),
            self.element("figure", self.element("figcaption", self.words(3, 12))),
            self.element(
                self.random.choice(["blockquote", "div", "section"]), paragraph
            ),
            self.element(
                self.random.choice(["blockquote", "pre", "div"]), self.prose()
            ),
            paragraph + self.element("p", self.link()),
            paragraph + self.prose(),
            paragraph + self.inset(),
            paragraph + self.inset(),
        ]
        return self.random.choice(choices)

    def inset(self) -> str:
        """Generate in-article boilerplate that is identifiable only by its markup."""
        if self.chance(0.25):
            return self.random.choice([self.form, self.links])()
        saved_profile = self.semantic, self.named
        self.semantic, self.named = self.random.choice([(0, 1), (0, 1), (1, 0)])
        named_renderers = [self.advert, self.notice, self.comments]
        semantic_renderers = [self.sidebar, self.footer, self.menu]
        html = self.random.choice(
            named_renderers if self.named else semantic_renderers
        )()
        self.semantic, self.named = saved_profile
        return html

    def menu(self) -> str:
        if self.chance(0.3):
            return self.clutter("nav", self.repeated(lambda: f"{self.link()} | "))
        return self.clutter("nav", self.link_list())

    def masthead(self) -> str:
        site_name = self.element(
            self.random.choice(["h1", "h2", "div", "p"]), self.link()
        )
        if self.chance(0.4):
            site_name = self.element(
                self.random.choice(["h1", "h2", "div", "p"]), self.words(1, 4)
            )
        return self.clutter("header", site_name + self.some(self.blurb, self.menu))

    def notice(self) -> str:
        return self.clutter(self.random.choice(["div", "div", "dialog"]), self.blurb())

    def advert(self) -> str:
        if self.named == 1 and self.chance(0.2):
            return f'<p class="ad" {LABEL_ATTRIBUTE}="clutter">{self.prose(25)}</p>'
        return self.clutter("div", self.random.choice([self.blurb, self.link])())

    def links(self) -> str:
        return self.clutter("div", self.some(self.caption) + self.link_list())

    def teasers(self) -> str:
        render_teaser = self.clutter(
            self.random.choice(["article", "div"]), "<h3>{}</h3><p>{}</p>"
        ).format
        items = self.repeated(lambda: render_teaser(self.link(), self.prose(30)))
        return self.clutter("section", self.some(self.caption) + items)

    def sidebar(self) -> str:
        widgets = self.some(self.caption, self.link_list, self.blurb, self.advert)
        return self.clutter("aside", widgets or self.blurb())

    def comments(self) -> str:
        tag = self.random.choice(["div", "div", "li", "article"])
        has_author = self.chance(0.7)
        author_tag = self.random.choice(["div", "b"])
        phrase = self.phrase()
        wrap, action_link = self.clutter(tag, "{}").format, self.some(
            self.link, odds=0.25
        )
        if is_list := tag == "li" and self.chance(self.named):
            wrap = "<li>{}</li>".format

        def render_comment() -> str:
            name = self.random.choice([self.link(), self.words(1, 4)])
            author = self.element(author_tag, f"{name} {phrase}")
            return wrap(
                author * has_author + self.element("p", self.prose()) + action_link
            )

        if is_list:
            return f'<ol class="comments" {LABEL_ATTRIBUTE}="clutter">{self.repeated(render_comment)}</ol>'
        return self.clutter(
            "section", self.some(self.caption, odds=0.7) + self.repeated(render_comment)
        )

    def form(self) -> str:
        fields = self.some(self.caption) + self.blurb()
        return f'<form {LABEL_ATTRIBUTE}="clutter">{fields}<input></form>'

    def footer(self) -> str:
        return self.clutter(
            "footer", self.some(self.link_list, odds=0.3) + self.blurb()
        )

    def clutter(self, tag: str, inner_html: str) -> str:
        classes = (
            ["post-comments", "comment-body"]
            if self.chance(0.15)
            else BOILERPLATE_WORDS
        )
        return self.region(tag, classes, "clutter", inner_html)

    def region(self, tag: str, classes: list[str], label: str, inner_html: str) -> str:
        tag = tag if self.chance(self.semantic) else "div"
        name = self.class_name(classes)
        use_id = label == "clutter" and self.chance(0.06)
        name_attr = f'id="{name}-lorem"' if use_id else f'class="{name}"'
        return f'<{tag} {name_attr} {LABEL_ATTRIBUTE}="{label}">{inner_html}</{tag}>'

    def class_name(self, descriptive_names: list[str]) -> str:
        if self.chance(self.named):
            return self.random.choice(descriptive_names)
        return f"x{self.random.getrandbits(24)}" if self.generated else ""

    def frame(self, inner_html: str, tag: str = "div") -> str:
        if self.chance(0.5):
            return inner_html
        if self.chance(0.08):
            wrappers = [
                f"<table><tr><td>{inner_html}</table>",
                f"<form>{inner_html}</form>",
            ]
            return self.random.choice(wrappers)
        classes = [
            "page",
            "row",
            "main",
            "content",
            "content with-sidebar",
            "has-sidebar",
        ]
        return self.region(tag, classes, "frame", inner_html)

    def blurb(self) -> str:
        return self.random.choice(["{} {}", "<p>{} {}</p>"]).format(
            self.phrase(), self.prose(40)
        )

    def caption(self) -> str:
        text = self.phrase() or self.words(1, 3)
        return self.element(self.random.choice(["h2", "h3", "h4"]), text)

    def phrase(self) -> str:
        return (
            self.random.choice(BOILERPLATE_PHRASES) if self.chance(self.stock) else ""
        )

    def link_list(self) -> str:
        return self.element(
            "ul", self.repeated(lambda: self.element("li", self.link()))
        )

    def link(self, max_words: int = 8) -> str:
        return self.element("a", self.words(1, self.random.choice([1, 2, max_words])))

    def prose(self, max_words: int = 120) -> str:
        text = self.words(1, self.random.choice([6, max_words // 2, max_words]))
        return f"{text} {self.some(self.link, odds=0.2)} {self.some(self.phrase, odds=0.1)}"

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(["lorem"] * self.random.randint(min_words, max_words))

    def repeated(self, render) -> str:
        return "".join(render() for _ in range(self.random.randint(2, 4)))

    def some(self, *renderers, odds: float = 0.45) -> str:
        return "".join(render() for render in renderers if self.chance(odds))

    def chance(self, odds: float) -> bool:
        return self.random.random() < odds

    @staticmethod
    def element(tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>"
