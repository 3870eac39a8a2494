"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lagline.llm.html_extraction import extract_main_text, infer_wrappers, main_text
from lagline.llm.jobs import page_texts
from lagline.llm.wrappers import (
    dumps,
    generalise,
    loads,
    parse_page,
    prune_wrapper,
    walk,
)
from lagline.session import create_small_df
from tests.llm.sites import SITE_VARIANTS, render_site_page
from tests.llm.support import generate_text, read_rows
from tests.support import assert_same_rows


def pages(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string, html string")


def article(seed):
    return [
        generate_text((seed + 1) * 1000 + part, 30 if part else 5)
        for part in range(2 + seed % 4)
    ]


def unmarked_page(seed):
    """Render a page without semantic tags or classes, so boilerplate is only detectable from the host's other pages."""
    title, *paragraphs = article(seed)
    menu = "".join(
        f"<li><a href='/{n}'>{generate_text(seed + n, 2)}</a>"
        for n in range(3 + seed % 3)
    )
    replies = "".join(
        f"<div class=e><h4>{generate_text(n, 2)}</h4><p>{generate_text(seed - n, 25)}</div>"
        for n in range(seed % 4)
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"""<div class=a><ul>{menu}</ul></div>{"<div class=g>Closed on Monday</div>" * (seed % 2)}
        <div class=b><div class=c><h1>{title}</h1>{body}<div class=d>Tell a friend about this text</div></div>
        {replies}</div><div class=f>{generate_text("terms of use", 400)}</div>"""


def marked_page(seed):
    title, *paragraphs = article(seed)
    return f"""<!DOCTYPE html><title>{title}</title><body class="has-sidebar"><form><header>{generate_text(seed, 9)}</header>
        <div id=cookie-notice>{generate_text(seed, 20)}</div><main><article><header><h1>{title}</h1></header>
        <div class="ad slot-{seed}">{generate_text(seed, 15)}</div>{"".join(f"<p>{text}" for text in paragraphs)}
        <script>write("</p><p>{seed}")</script><footer>{generate_text(seed, 8)}</footer>
        <section class=comments><article>{generate_text(seed, 300)}</article></section></article></main>
        <aside><article>{generate_text(seed, 300)}</article></aside></form>"""


def test_extracts_articles_using_per_host_templates(spark):
    sites = {
        "http://plain.example": unmarked_page,
        "http://marked.example": marked_page,
        None: marked_page,
    }
    rows = [
        (seed, site and f"{site}/{seed}", render_page(seed))
        for site, render_page in sites.items()
        for seed in range(12)
    ]
    rows += [(3, "http://copies.example/", marked_page(3))] * 8 + [
        (5, "http://alone.example/", marked_page(5))
    ]
    expected = [(seed, url, "\n".join(article(seed))) for seed, url, _ in rows]
    assert_same_rows(extract_main_text(pages(spark, rows)).drop("html"), expected)
    assert main_text(unmarked_page(1), None, 5) != "\n".join(article(1))


def test_inferred_wrappers_handle_unseen_pages_and_hosts(spark):
    wrappers = infer_wrappers(
        pages(
            spark,
            [(seed, "http://a.example/", unmarked_page(seed)) for seed in range(10)],
        )
    )
    rows = [(seed, "http://a.example/", unmarked_page(seed)) for seed in range(20, 28)]
    rows += [(1, "http://new.example/", marked_page(1))]
    extracted_df = extract_main_text(pages(spark, rows), wrappers).select(
        "page_id", "text"
    )
    assert_same_rows(
        extracted_df, [(seed, "\n".join(article(seed))) for seed, *_ in rows]
    )


@pytest.mark.parametrize(("pages_per_host", "least_share"), [(30, 0.99), (1, 0.95)])
def test_exact_match_rate_across_layouts(spark, pages_per_host, least_share):
    rows, expected = [], []
    for style, layout in SITE_VARIANTS:
        for page_number in range(3000, 3030):
            page, text = render_site_page(style, layout, page_number)
            rows.append(
                (
                    len(rows),
                    f"http://{style}.{layout}.{page_number // pages_per_host}.example/",
                    page,
                )
            )
            expected.append(text)
    actual = extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    assert len(actual) == len(rows)
    assert sum(
        text == expected[page_id] for page_id, text in actual
    ) >= least_share * len(rows)


def test_text_shared_only_by_duplicate_pages_is_not_boilerplate(spark):
    def render_page(seed, extra):
        title, *paragraphs = article(seed)
        return f"<article><h1>{title}</h1><h2>Method</h2><p>{'<p>'.join(paragraphs)}{extra}<div>Print this</div>"

    cases = [(seed, "") for seed in range(10)] + [(77, "Only here")] * 10
    rows = [
        (seed, "http://a.example/", render_page(seed, f"<pre>{extra}</pre>"))
        for seed, extra in cases
    ]
    blocks = [
        (seed, [article(seed)[0], "Method", *article(seed)[1:], extra])
        for seed, extra in cases
    ]
    expected = [
        (seed, "\n".join(filter(None, page_blocks))) for seed, page_blocks in blocks
    ]
    assert_same_rows(
        extract_main_text(pages(spark, rows)).select("page_id", "text"), expected
    )


def test_shared_title_is_kept_only_inside_article_element():
    def extract_text(template):
        wrapper = reduce(
            generalise,
            (
                loads(dumps(parse_page(template.format(generate_text(n, 20)))[0]))
                for n in range(9)
            ),
        )
        return main_text(template.format("Text"), wrapper, 5)

    assert extract_text("<article><h1>Weather</h1><p>{}") == "Weather\nText"
    assert extract_text("<h1>Site</h1><p>{}") == "Text"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><h1><a href=/>Title</a></h1><h2 id=related-work>Work</h2><p>a",
            "Title|Work|a",
        ),
        (
            "<div class='layout sidebar'><article class='post comments'><h1>Title</h1><p>a",
            "Title|a",
        ),
        (
            "<article><p>a <span class=adLabel>Buy</span> b<video>No video</video><div class=shareBar>Share",
            "a b",
        ),
        (
            "<article><table><tr class=header><th>a<tr><td>b</table><h3>2 replies</h3><div id=comments>c",
            "a|b",
        ),
        (
            "<article><h1>Title</h1><p>a<h3>See also</h3><ul><li><a href=/b>b</a></ul>",
            "Title|a",
        ),
        (
            "<article><h1>Title<p>a<ol><li>b<ul><li>c</ul><li>d<ul><li>e</ul></ol>",
            "Title|a|b|c|d|e",
        ),
        (
            "<div><h1>Site</h1></div><div><a href=/>Home</a></div><article><h2>Title</h2><p>a",
            "Title|a",
        ),
        (
            "<div><h1>Site</h1></div><div><h1>Title</h1><p>a text<h1>More</h1><p>b</div>",
            "Title|a text|More|b",
        ),
        ("<div class=ad>Buy</div><article></article><footer>Imprint</footer>", ""),
    ],
    ids=range(9),
)
def test_handles_misleading_attributes_and_headings(page, text):
    assert main_text(page, None, 5) == text.replace("|", "\n")


def test_job_extracts_article_element_from_provided_pages(spark, given_dir):
    expected = []
    for page_id, url, page in read_rows(given_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, given_dir), expected)


def test_mismatches_generalise_to_slots_optionals_and_repeated_groups():
    first = parse_page(
        "<h1>Shop</h1><div class=sale>Sale</div><dl><dt>a<dd>1<dt>b<dd>2<dt>c<dd>3</dl><p>x"
    )[0]
    second = parse_page("<h1>Shop</h1><dl><dt>d<dd>4</dl><p>y<p>z")[0]
    wrapper = loads(dumps(generalise(first, second)))
    assert str(wrapper) == "page[h1[#] div.sale[#]? dl[(dt[#] dd[#])+] p[#]+]"
    assert [term.pages for term in wrapper.body] == [2, 1, 2, 2]
    assert [term.digest is None for term in wrapper.body] == [False, False, True, True]
    assert str(prune_wrapper(wrapper, 12)) == "page[h1[#] dl[(dt[#] dd[#])+] p[#]+]"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("bare\n text", "bare text"),
        ("<nav>only a menu</nav>", ""),
        (
            "<P>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;x &nosuch; 1 < 2",
            "<b> &amp; é😀 x &nosuch; 1 < 2",
        ),
        (
            "<p>un<b>bro</b>ken <a href='x>y'>link</a> <span hidden>no</span>end<br>next",
            "unbroken link end\nnext",
        ),
        (
            "<p>a<!-- <p>no --> b<style>p{}</style></div></p></p><p>c<script>never closed",
            "a b\nc",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table><p>a<p>a<i",
            "a\nb\nc\nd\ne\na\na",
        ),
        (f"a&#{'9' * 5000};&#xD800;", "a\ufffd\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<article>" + "<p>same<h2>again</h2>" * 20_000,
            "\n".join(["same\nagain"] * 20_000),
        ),
    ],
    ids=range(10),
)
def test_handles_edge_case_markup(page, text):
    assert (
        main_text(page, None, 5)
        == main_text(page, loads(dumps(parse_page(page)[0])), 5)
        == text
    )


HTML_TOKENS = """<p> </p> <div> </div> <h1> </h1> <h2> </h2> <ul> <li> </ul> <br> <dt> <dd> <table> <td> <article> </article>
    <main> <form> </form> <nav> </nav> <a> </a> a b""".split()
TAG_SOUP_STRATEGY = st.lists(st.sampled_from(HTML_TOKENS)).map("".join)


@given(TAG_SOUP_STRATEGY, TAG_SOUP_STRATEGY)
def test_alignment_keeps_each_block_exactly_once(wrapper_html, page_html):
    page, texts = parse_page(page_html)
    aligned = generalise(
        loads(dumps(parse_page(wrapper_html)[0])), page, keep_unmatched=False
    )
    assert sorted(block for term in walk(aligned) for block in term.blocks) == list(
        range(len(texts))
    )


@given(TAG_SOUP_STRATEGY, TAG_SOUP_STRATEGY)
def test_extracted_text_is_subsequence_of_page_blocks(wrapper_html, page_html):
    blocks = iter(parse_page(page_html)[1])
    assert all(
        line in blocks
        for line in main_text(
            page_html, loads(dumps(parse_page(wrapper_html)[0])), 1
        ).splitlines()
    )
