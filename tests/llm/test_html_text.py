"""The main text of pages: against a plain parse of marked-up articles, and on broken markup."""

from html.parser import HTMLParser

import pytest

from stockwave.llm.html_text import blocks, default_model, extract_text, main_text
from stockwave.sources.tables import read_table


class ArticleBlocks(HTMLParser):
    """The text blocks inside ``<article>``, by the standard library's parser."""

    def __init__(self):
        super().__init__()
        self.inside, self.found, self.text = 0, [], []

    def end_block(self):
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.found.append(text)

    def handle_starttag(self, tag, attrs):
        if tag not in {"a", "b", "em", "i", "span", "strong", "code"}:
            self.end_block()
        self.inside += tag == "article"

    def handle_endtag(self, tag):
        if tag not in {"a", "b", "em", "i", "span", "strong", "code"}:
            self.end_block()
        self.inside -= tag == "article"

    def handle_data(self, data):
        if self.inside:
            self.text.append(data)


def test_articles_of_the_sample_pages(spark, small_dir):
    pages = read_table(spark, small_dir, "pages")
    rows = extract_text(pages).collect()
    assert len(rows) == pages.count()
    for row in rows:
        plain = ArticleBlocks()
        plain.feed(row.html or "")
        assert row.text == "\n\n".join(plain.found)


@pytest.mark.parametrize("page, texts", [
    ("<p>one<p>two", ["one", "two"]),
    ("<p title='a>b'>one</p>", ["one"]),
    ('<p class="open>one</p>two', ["one", "two"]),  # a quote that is never closed
    ("a<!-->b<!-- c -->d<!-- e", ["abd"]),
    ("<script>x</script foo>y</SCRIPT >z", ["y", "z"]),
    ("</div></b>one</article>", ["one"]),
    ("5 < 6 &amp; 7 &#65;&#x42;", ["5 < 6 & 7 AB"]),
    (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
    ("", []),
])
def test_blocks_of_odd_markup(page, texts):
    assert [b[0] for b in blocks(page)] == texts


# Each of these pages would take hours if a tag, a block or a closing tag cost a look at the whole page.
@pytest.mark.parametrize("page, n_blocks", [
    ("<b " * 300_000 + '"', 0),
    ("<i>" * 100_000 + "<p>x</p>" * 100_000, 100_000),
    ("<div class=a>x" * 100_000, 100_000),
    ("<div>" * 100_000 + "</section>x" * 100_000, 100_000),
])
def test_broken_pages_take_time_in_proportion(page, n_blocks):
    assert len(blocks(page, default_model().weights)) == n_blocks
    assert isinstance(main_text(page, default_model()), str)
