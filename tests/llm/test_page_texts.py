"""Main texts of pages against a plain parser, and what is left out inside articles."""

from html.parser import HTMLParser

import pytest

from funnelkit.llm.html_text import extract_text, main_text, tokens, train_weights
from funnelkit.llm.queries import page_texts

INLINE = {"a", "b", "i", "em", "strong", "span", "code"}


class ArticleText(HTMLParser):
    """The blocks inside the article element of a page that has nothing else in it."""

    def __init__(self):
        super().__init__()
        self.depth, self.blocks = 0, [""]

    def handle_starttag(self, tag, attrs):
        self.depth += tag == "article"
        if tag == "br":
            self.blocks[-1] += " "
        elif tag not in INLINE:
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.depth -= tag == "article"
        if tag not in INLINE:
            self.blocks.append("")

    def handle_data(self, data):
        self.blocks[-1] += data if self.depth else ""


def plain_text(html):
    parser = ArticleText()
    parser.feed(html or "")
    parser.close()
    return "\n".join(b for b in (" ".join(x.split()) for x in parser.blocks) if b)


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_whole_pages_equal_a_plain_parser(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = page_texts(spark, folder).collect()
    assert len(found) == len(pages)
    for r in found:
        assert r["text"] == plain_text(pages[r["page_id"]]) and r["n_chars"] == len(r["text"])


# Made-up parts of pages.
ASIDES = ['<div class="ad">x y</div>', '<div class="comments"><p>x</p><p>y</p></div>', "<div class=sidebar><ul><li>x</ul></div>",
          '<section id="comments"><div>x</div></section>', '<div class="cookie-notice">x</div>', '<div role="complementary">x</div>',
          "<div class='adBanner wide'>x</div>", '<aside>x</aside><form><input>x</form>', '<div class="ad"><div class="ads">x</div>y</div>']
CONTENT = ['<p class="lead">x</p>', '<div class="address">x</div>', '<div id="header-image"><p>x</p></div>', "<blockquote>x</blockquote>",
           '<div class="ad"></div><div class="note">x</div>']


@pytest.mark.parametrize("part", ASIDES + CONTENT)
def test_only_content_is_kept_inside_an_article(part):
    page = f'<body class="comments-open"><div id="ad-free"><article><h1>Title</h1><p>One.</p>{part}<p>Two.</p></article></div></body>'
    expected = ["Title", "One.", "x", "Two."] if part in CONTENT else ["Title", "One.", "Two."]
    assert main_text(page, {}).split("\n") == expected


def test_tags_of_removed_parts_do_not_mark_later_ones():
    row = tokens('<div class="ad"><div class="ads">x</div>y</div><div>kept</div>')
    assert [text for _, text in row if text] == ["kept"]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert extract_text(pages, train_weights(pages)).count() == 0
