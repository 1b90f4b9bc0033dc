import html
import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from clickstar.llm.extraction import (
    extract_article_text,
    extract_articles,
    infer_wrappers,
)
from clickstar.llm.html_tokens import Text, tokenize
from clickstar.llm.queries import page_articles
from clickstar.llm.wrappers import Pattern, merge_patterns
from tests.llm.samples import collect_by_id, prose, with_conflicting_columns
from tests.support import assert_rows, frame

# All pages in this file are synthetic, and some are intentionally malformed.
PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}
HTML_FRAGMENTS = "<p> </p> <div> </div> <h2> <ul> <li> </ul> <br> <td> <!-- --> <a x=' < &#0; a b".split()


def pattern(markup, numbered=False):
    return Pattern.of_page(list(tokenize(markup)), numbered)


def unmarked_page(number):
    """Return the HTML and expected article text of a page without semantic markup."""
    blocks = [
        f"Title {number}",
        *(prose(10 * number + n, 24) for n in range(1 + number % 4)),
    ]
    first, *rest = (f"<p>{block}" for block in blocks[1:])
    comments = "".join(
        f"<div class=r><p>{prose(-number - n, 4)}</div>" for n in range(number % 3)
    )
    markup = (
        f"<div class=k><a href=/>Home</a> <a href=/x>Story {number + 1}</a></div>"
        f"<div class=m><div class=z><h1>{blocks[0]}</h1>{first}<div class=q>Read on below</div>"
        f"{''.join(rest)}<ul><li><a href=/y>Also {number}</a></ul></div>"
        f"<div class=w><p>{prose('the same on every page', 400)}</div></div>{comments}"
    )
    return markup, "\n".join(blocks)


def make_page_with_layout(number, layout, num_boxes):
    """Return a structurally unique unmarked page with layout boilerplate, and its article text."""

    def class_name(*numbers):
        return "x".join(map(str, numbers)).translate(
            str.maketrans("0123456789", "bcdfghjklm")
        )

    markup, article = unmarked_page(number)
    boilerplate = "".join(
        f"<div class={class_name(layout, box)}>Box {box}</div>"
        for box in range(num_boxes)
    )
    return (
        f"{markup}{boilerplate}<div class={class_name(number)}><a href=/z>Next</a></div>",
        article,
    )


def test_merge_generalizes_mismatches_to_slots_optionals_and_repeats():
    pages = [
        "<h1>First story</h1><dl><dt>a<dd>b</dl><p>End",
        "<h1>Second story</h1><pre>c</pre><dl><dt>d<dd>e<dt>f<dd>g</dl><p>End",
        "<h1>Third story</h1><dl><dt>h<dd>i</dl><p>End",
    ]
    first, second, third = map(pattern, pages)
    assert merge_patterns(merge_patterns(first, second), third).expression() == (
        "<page><h1>#text</>(<pre>#text</>)?<dl>(<dt>#text</><dd>#text</>)+</><p>#fixed</></>"
    )
    assert (
        "#fixed" not in merge_patterns(merge_patterns(first, first), first).expression()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=50).map("".join)] * 2)
def test_alignment_assigns_each_block_to_exactly_one_slot(markup, other_markup):
    def collect_blocks(node):
        return (
            [*node.slot.blocks]
            if node.slot
            else sum(map(collect_blocks, node.children), [])
        )

    count = sum(isinstance(token, Text) for token in tokenize(markup))
    assert sorted(
        collect_blocks(merge_patterns(pattern(markup, True), pattern(other_markup)))
    ) == list(range(count))
    assert isinstance(extract_article_text(markup, pattern(other_markup)), str)


def test_removes_marked_boilerplate_and_preserves_article():
    markup = """<!DOCTYPE html><title>T</title><style>p{}</style><body class="has-sidebar menu">
    <header><h1>Site</h1></header><nav><p>Menu</nav><div id=cookie-notice>We use cookies</div>
    <FORM><main><article><header><h1>Fish &amp;\n chips</h1></header>
    <p title="a > b">One <b>bo</b>ld&nbsp; &#x263A; 1 < 2<script>"</p>"</script> word<!-- <p>x -->.
    <div class="ad-slot">Buy</div><p>Same<p>Same<p><a href=x>Only a link</a><button>Like</button>
    <h2 id="related-food">Also</h2>
    <ul><li>Salt<li>Vinegar</ul><table><tr><td>1<td>2</table><blockquote>&lt;p&gt;</blockquote>
    <section class=comments><article><p>A reader's very long remark on all this</article></section>
    <form><p>Sign up</form><p hidden>Unseen</article></main></FORM><aside>More</aside><footer>(c)"""
    assert extract_article_text(markup).split("\n") == [
        *("Fish & chips", "One bold ☺ 1 < 2 word.", "Same", "Same", "Only a link"),
        *("Also", "Salt", "Vinegar", "1", "2", "<p>"),
    ]


def test_inferred_wrapper_succeeds_where_single_page_extraction_fails(any_spark):
    markups, articles = zip(*map(unmarked_page, range(1, 25)))
    assert extract_article_text(markups[3]) != articles[3]
    rows = [
        (page_id, f"HTTPS://u@Example.org:{page_id}/p", markup)
        for page_id, markup in enumerate(markups)
    ]
    pages = frame(any_spark, PAGE_COLUMNS, rows)
    assert collect_by_id(extract_articles(pages), "text", "page_id") == dict(
        enumerate(articles)
    )
    assert (
        infer_wrappers(pages.repartition(5)).collect()
        == infer_wrappers(pages).collect()
    )


def test_removes_boilerplate_when_layouts_exceed_wrapper_size_limit(any_spark):
    hosts = {
        "many-layouts": [make_page_with_layout(n, n % 40, 100) for n in range(120)],
        "huge-pages": [make_page_with_layout(n, 0, 1_100) for n in range(3)],
        "one-layout": [unmarked_page(n) for n in range(1, 9)],
    }
    cases = [
        (f"//{host}", *page)
        for host, host_pages in hosts.items()
        for page in host_pages
    ]
    pages = frame(
        any_spark,
        PAGE_COLUMNS,
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
    )
    wrappers = infer_wrappers(pages)
    texts = collect_by_id(extract_articles(pages, wrappers), "text", "page_id")
    assert texts == {page_id: article for page_id, (_, _, article) in enumerate(cases)}
    assert_rows(
        wrappers.groupBy("host").sum("pages"), zip(hosts, map(len, hosts.values()))
    )
    host_wrappers = wrappers.filter("host = 'many-layouts'").collect()
    assert max(Pattern.from_json(row.wrapper).size() for row in host_wrappers) <= 2_000
    assert sorted(infer_wrappers(pages.repartition(5)).collect()) == sorted(
        wrappers.collect()
    )


def test_wrappers_from_earlier_crawl_generalize_to_unseen_structure(spark):
    old_pages = frame(
        spark,
        PAGE_COLUMNS,
        [(n, "//a", make_page_with_layout(n, 0, 1_100)[0]) for n in range(3)],
    )
    markup, article = make_page_with_layout(7, 0, 1_100)
    new_pages = frame(spark, PAGE_COLUMNS, [(7, "//a", markup)])
    assert_rows(
        extract_articles(new_pages, infer_wrappers(old_pages)), [(7, "//a", article)]
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(line, 5) for line in range(20_000)]
    cases = [
        (None, None, ""),
        ("//a", "", ""),
        ("//a", "<nav>Only a menu", ""),
        ("no host", "bare text &#" + "9" * 5_000 + ";", "bare text �"),
        ("//b", "<div>" * 5_000 + "deep<aside><p>deeper", "deep"),
        ("//c", "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        *[("//d", "<div class=x>The only story</div>", "The only story")] * 4,
    ]
    pages = with_conflicting_columns(
        frame(spark, PAGE_COLUMNS, [(1, url, page) for url, page, _ in cases])
    )
    assert_rows(extract_articles(pages), [(1, url, text) for url, _, text in cases])
    assert extract_articles(frame(spark, PAGE_COLUMNS, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, corpus_dir):
    expected = []
    for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_articles(spark, corpus_dir), expected)
