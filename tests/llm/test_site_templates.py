"""Test main-text extraction on synthetic sites."""

import pytest

from lullwatch.llm.page_outline import PageOutline
from lullwatch.llm.site_templates import extract_main_text
from tests.builders import make_df
from tests.compare import collect_sorted
from tests.llm.corpus import with_conflicting_columns, random_text

PAGE_SCHEMA = "page_id long, url string, html string"


def run_extract_main_text(spark, rows) -> list[str]:
    return [
        text
        for _, _, text, _ in collect_sorted(
            extract_main_text(
                with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows))
            )
        )
    ]


def make_page_without_hints(main_text: str, n: int) -> str:
    """Build a page whose boilerplate can only be identified by its repetition across pages."""
    return f'<div id="t{n}"><div>Daily Planet</div><p>Since 1938</p></div><div>Offer {n % 2}</div><div><p>{main_text}</div>'


def test_removes_repeated_subtrees_per_host(spark, as_if_large):
    rows = [
        (
            n,
            f"https://{'Planet' if n % 3 else 'planet'}.test/{n}",
            make_page_without_hints(random_text(20, n), n),
        )
        for n in range(12)
    ]
    rows += [
        (12, "https://other.test/", make_page_without_hints("Alone", 0)),
        (13, None, make_page_without_hints("No host", 1)),
    ]
    unfiltered_texts = [
        "Daily Planet\n\nSince 1938\n\nOffer 0\n\nAlone",
        "Daily Planet\n\nSince 1938\n\nOffer 1\n\nNo host",
    ]
    assert run_extract_main_text(spark, rows) == [
        *(random_text(20, n) for n in range(12)),
        *unfiltered_texts,
    ]


def test_removes_site_wide_boilerplate_but_keeps_duplicates_and_quotations(spark):
    articles = [
        [random_text(9, max(n, 20)), *["A famous quotation."] * (n % 2)]
        for n in range(40)
    ]
    pages = [
        f"<nav>{n}</nav><article><p>{'<p>'.join(paragraphs)}<p>Thanks!</article>"
        for n, paragraphs in enumerate(articles)
    ]
    rows = [(n, "http://a.test/", html) for n, html in enumerate(pages)]
    assert run_extract_main_text(spark, rows) == [
        "\n\n".join(paragraphs) for paragraphs in articles
    ]


def test_removes_section_boilerplate_only_within_its_section(spark, as_if_large):
    sections = (
        [("de/", "<p>Danke!")] * 30
        + [("", "<p>Thanks!")] * 85
        + [("shop/", "<div>Prices may vary</div>")] * 4
    )
    rows = [
        (n, f"http://a.test/{path_prefix}{n}", f"<p>{random_text(20, n)}{footer}")
        for n, (path_prefix, footer) in enumerate(sections)
    ]
    rows.append((len(rows), "http://a.test/phrases/1", "<p>Danke!"))
    assert run_extract_main_text(spark, rows) == [
        *(random_text(20, n) for n in range(len(sections))),
        "Danke!",
    ]


def test_handles_null_empty_and_long_duplicate_pages(spark):
    long_text = random_text(100_000, 0)
    rows = [
        (None, "", "<p>a"),
        (1, None, None),
        (2, "http://a.test", ""),
        *[(3, "http://a.test", f"<div>{long_text}")] * 4,
    ]
    assert run_extract_main_text(spark, rows) == ["a", "", "", *[long_text] * 4]


def test_empty_input(spark):
    assert run_extract_main_text(spark, []) == []


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P>a \n\t<B>b</B>c<br>d<p><b>e<br><p>f", "a bc d\n\ne\n\nf"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy; 1 < 2 &am",
            "<p> &amp; é😀 © 1 < 2 &am",
        ),
        (
            '<title>t</title><script>var t="</p><p>x"</script><style>p{}</style><!-- <p>c --><p title="a>b">y',
            "y",
        ),
        (
            "<header>h</header><nav>n</nav><aside>s</aside><p>y</p><form>f</form><footer>f",
            "y",
        ),
        (
            '<p>o</p><article><header><h1>T</h1>by me</header><p>y<span class="ad">buy</span></article>',
            "T\n\ny",
        ),
        (
            '<article><p>y<div id="reader-comments"><article>first!</article></div><p hidden>z</article>',
            "y",
        ),
        (
            '<div class="has-sidebar"><div class="cookie-notice">c</div><p class="shadow">y <a>link</a></div>',
            "y link",
        ),
        (
            "<ul><li><a>Home</a><li><a>News</a></ul><ul><li>one<li>two</ul>",
            "one\n\ntwo",
        ),
        ("<p>o</p><main>a<div>b</div>c</span></main>", "a\n\nb\n\nc"),
        ("<p>cut <a href='x", "cut"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert PageOutline(html).main_text() == text


@pytest.mark.parametrize("opening", ["<div>", "<b>", "</i>", "<!---->", "<a href=x>"])
def test_parses_deep_nesting_in_linear_time(opening):
    assert PageOutline("<article>" + opening * 100_000 + "deep").main_text() == "deep"
