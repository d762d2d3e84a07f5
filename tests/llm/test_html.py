"""All pages here are made up for the tests."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm import html_templates
from meterloom.llm.html_pages import Page
from meterloom.llm.html_templates import infer_templates, extract_articles
from meterloom.llm.queries import page_articles
from tests.llm.support import text, with_clashing_columns
from tests.support import assert_rows_equal, frame, to_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_article_paragraphs(page_id: int) -> list[str]:
    shared_ending = ["A line that half of the articles end with."] * (page_id % 2)
    return [text(10 * page_id + k, 30) for k in range(2 + page_id % 3)] + shared_ending


def make_unlabelled_page(page_id: int) -> str:
    """Build a page where no tag or class identifies the article and the boilerplate is longer than the article."""
    body = "".join(
        f"<p>{paragraph}</p>" for paragraph in make_article_paragraphs(page_id)
    )
    optional_banner = "<div class=q>Only today: two for one</div>" * (page_id % 3 > 0)
    return (
        f"<div>{text(-1, 400)}</div>{optional_banner}<div>{body}<p>Thanks for reading!</p></div>"
        f"<div><div>{text(500 + page_id, 200 if page_id == 4 else 6)}</div></div>"
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 1_000])
def test_template_extracts_articles_missed_by_markup_heuristics(
    spark, monkeypatch, broadcast_tokens
):
    monkeypatch.setattr(html_templates, "BROADCAST_TOKENS", broadcast_tokens)
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [
            (n, f"https://{'aA'[n % 2]}.example/{n}", make_unlabelled_page(n))
            for n in range(12)
        ],
    )
    assert Page(make_unlabelled_page(0)).main_text({}) != "\n\n".join(
        make_article_paragraphs(0)
    )
    assert_rows_equal(
        extract_articles(pages).drop("url"),
        [(n, "\n\n".join(make_article_paragraphs(n))) for n in range(12)],
    )


def test_template_excludes_unordered_or_improperly_nested_classes(spark):
    def make_page(page_id: int) -> str:
        optional = (
            ["<div class=a></div>", "<div class=b></div>"] if page_id < 4 else ["", ""]
        )
        swapped = sorted(
            ["<div class=c></div>", "<div class=d></div>"], reverse=page_id == 3
        ) * (page_id > 2)
        nested = "<div class=e>fixed</div>" * (page_id % 2)
        return f"{optional[0]}<main>{nested}<p>{page_id}</main>{optional[1]}{''.join(swapped)}"

    templates = infer_templates(
        frame(
            spark,
            PAGES_SCHEMA,
            [(n, "http://a.example", make_page(n)) for n in range(6)],
        )
    )
    class_counts = templates.groupBy("class", "pages", templates["within"] != 0).count()
    # Two classes remain: the body, main and p tags on all pages, and the fixed text and its tags nested inside them.
    assert sorted(tuple(row[1:]) for row in class_counts.collect()) == [
        (3, True, 3),
        (6, False, 6),
    ]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "plain &amp; <b>sim</b>ple,\n 1 < 2<br>&#233;&nbsp;&lt;p&gt;",
            "plain & simple, 1 < 2 é <p>",
        ),
        (
            "<SCRIPT>a = '</p>'</script ><style>p {}</style><!-- <p>no --><p title='a>b'>one<p>two",
            "one\n\ntwo",
        ),
        (
            "<nav>menu</nav><main><article><header><h1>Title</h1></header><p>Text</article></main>",
            "Title\n\nText",
        ),
        (
            "<article><p>Text<div class='top-ad'>Buy</div><article>a long comment</article><p hidden>x",
            "Text",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>The text</p><aside>more</aside></div>",
            "Title\n\nThe text",
        ),
        (
            "<div><h1>Title</h1><div class=body><p>one<p>two</div></div><div id=comments>wow",
            "Title\n\none\n\ntwo",
        ),
        (
            "<main><section><p>a longer part</section><section><ul><li>b<li>c</ul></section>",
            "a longer part\n\nb\n\nc",
        ),
        (
            "<ul><li><a href=/>Home</a></ul><p>See <a href=/x>this</a>.<footer>legal",
            "See this.",
        ),
        ("<p>cut off <a href='", "cut off"),
    ],
)
def test_single_page_falls_back_to_markup_heuristics(markup, expected):
    assert Page(markup).main_text({}) == expected


SPLIT_LAYOUTS = [
    "<main><h1>{}</h1><div class=lead><p>{}</p></div><div class=body><p>{}</p></div></main>",
    "<div><h1>{}</h1><div class=text><p>{}</p></div><div class=ad>Buy</div><div class=text><p>{}</p></div></div>",
    "<div class=text><p>{}<p>{}</div><div class=ad>Buy</div><div class=text><p>{}</div>",
    "<div class=top><h1>{}</h1><p>{}</div><div class=body>{}</div>",
    "<div class=kicker><div>{}</div></div><div class=lead>{}</div><div class=body><p>{}</div>",
    "<h1>{}</h1><div class=lead>{}</div><article><p>{}</article>",
    "<main><article><h1>{}</h1><p>{}</article><article><p>{}</article></main>",
    "<p>{}</p><div><h1>{}</h1><p>{}</div>",
]


@pytest.mark.parametrize("host_pages", [1, 2, 6])
def test_extracts_full_article_from_sibling_containers_for_any_host_size(
    spark, host_pages
):
    pages, expected = [], []
    for host, layout in enumerate(SPLIT_LAYOUTS):
        for page_id in range(len(pages), len(pages) + host_pages):
            parts = [
                text(10 * page_id + k, num_words)
                for k, num_words in enumerate(
                    (5, 60, 12) if page_id % 2 else (5, 12, 60)
                )
            ]
            markup = f"<div><ul><li><a href=/>Home</a></ul><div>{layout.format(*parts)}</div><footer>{page_id}"
            pages.append((page_id, f"http://host{host}.example/{page_id}", markup))
            expected.append((page_id, "\n\n".join(parts)))
    assert_rows_equal(
        extract_articles(frame(spark, PAGES_SCHEMA, pages)).drop("url"), expected
    )


@pytest.mark.parametrize(
    "markup",
    [
        "<div><a href=/>Home</a></div><h1>T</h1><div class=lead><p>A</div><div><p>B<ul><li><a href=/c>C</a></ul></div>",
        "<main><h1>T</h1><div class=lead><p>A</div><div><p>B<p>C</div></main><div><article><p>Another story",
        "<div><h1>T</h1><div class=lead><p>A</div><div><p>B<p>C</div></div><div><div>9</div></div>",
    ],
)
def test_split_article_keeps_links_and_drops_boilerplate(markup):
    assert Page(markup).main_text({}) == "T\n\nA\n\nB\n\nC"


@pytest.mark.parametrize(
    "rest",
    [
        "<div><div>B</div><div>C</div></div>",
        "<table><tr><td>B<td>C",
        "<table><tr><td><a href=/b>B</a><td>C",
    ],
)
def test_keeps_short_body_without_paragraph_tags(rest):
    assert (
        Page(f"<div><h1>T</h1><p>A long lead</div>{rest}").main_text({})
        == "T\n\nA long lead\n\nB\n\nC"
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>='& x",
                *"</ p div li td article h1 nav script <!-- --> <div> </div>".split(),
            ]
        )
    )
)
@settings(max_examples=300, deadline=None)
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(Page("".join(fragments)).main_text({}), str)


def test_handles_edge_case_rows(spark):
    long_text = text(1, 200_000)
    duplicate_markup = "<div><p>the same page</p></div>"
    rows = [
        (1, None, "<p>no address", "no address"),
        (2, "http://a.example/2", None, ""),
        (3, "http://a.example/3", "", ""),
        (None, "::", f"{'<div>' * 20_000}{long_text}", long_text),
        *[(5, "http://b.example", duplicate_markup, "the same page")] * 6,
    ]
    result = extract_articles(with_clashing_columns(frame(spark, PAGES_SCHEMA, rows)))
    assert_rows_equal(
        result, [(page_id, url, expected) for page_id, url, _, expected in rows]
    )
    assert extract_articles(frame(spark, PAGES_SCHEMA, [])).isEmpty()


def test_extracts_article_element_text_from_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, markup in to_sorted_rows(
        pq.read_table(f"{data_dir}/pages.parquet")
    ):
        fragments = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", fragment)).split())
            for fragment in fragments
        )
        expected.append(
            (page_id, url, content := "\n\n".join(filter(None, blocks)), len(content))
        )
    assert_rows_equal(page_articles(spark, data_dir), expected)
