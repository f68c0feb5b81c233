"""Tests for wrapper induction and article extraction. All pages in this file are synthetic."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopgauge.llm import queries, web_pages, wrappers
from shopgauge.llm.article import extract_article_blocks
from shopgauge.llm.markup import END, StartTag, tokenize
from tests.llm.support import generate_text, sample_rows
from tests.support import assert_same_rows, sample_tables

_MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
_COOKIE_NOTICE = (
    "We use cookies, and by reading on you agree to whatever we may think of. " * 3
)
_LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav><ul>{_MENU}</ul></nav></header><main><article>
        <header><h1>{{title}}</h1><p>By {{noise}}</p></header>{{body}}<aside>{{noise}}</aside>
        <footer>{{noise}}</footer></article><section id="comments">{{comments}}</section></main>
        <form><p>{{noise}}</p><input name=q></form><footer>{_COOKIE_NOTICE}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieNotice">{_COOKIE_NOTICE}</div>
        <div class="sidebar"><p>{{noise}} {{noise}} {{noise}}</div>
        <div class="post"><h1>{{title}}</h1>
        <div class="text">{{body}}<div class="ad-slot">{{noise}}</div></div></div>
        <div class="comments">{{comments}}</div></div>""",
    "unnamed": f"""<div class="q"><ul>{_MENU}</ul></div><div class="w"><p>{_COOKIE_NOTICE}</p></div>
        <div class="e"><div class="r"><h1>{{title}}</h1>{{body}}<p class="t">Tell your friends.</p>
        <div class="y"><h3>More</h3><ul><li><a href="/">{{noise}}</a></ul></div></div>
        <div class="u">{{comments}}</div></div><div class="i">{{noise}}</div>""",
    "table": f"""<form><table><tr><td colspan=2>Welcome to The Site
        <tr><td class="l"><ul>{_MENU}</ul>
        <td class="m"><h1>{{title}}</h1>{{body}}<td class="n">{{noise}}</table></form>""",
    "no classes": f"""<div><div><ul>{_MENU}</ul></div><div>{_COOKIE_NOTICE}</div><div><p>{{noise}}</div>
        <div><h1>{{title}}</h1>{{body}}</div><div><h3>Replies</h3>{{comments}}</div></div>""",
    "numbered classes": f"""<h1>The Site</h1><div class="c1"><p>{{noise}}</div><h2>{{title}}</h2>
        <div class="c2 x3ad2">{{body}}</div><div class="c3"><p>{{noise}}<p>{_COOKIE_NOTICE}</div>""",
    "inserts": """<div class="k"><header><h1>{title}</h1></header><div class="m">{noise}</div>{body}
        <div class="n"><h4>Sponsored</h4><p>{noise}</div><div class="o">{comments}</div></div>""",
    "flat": """<p><a href="/">Home</a> | <a href="/x">{noise}</a><h1>{title}</h1>{body}
        <p class="z">Served by The Site""",
    "nested article": """<div><article><h1>{title}</h1><div class="j">{noise}</div>
        <div class="b">{body}<div class="v">{noise}</div></div>
        <div>{comments}</div></article></div>""",
}


def _make_page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    blocks = [("p", generate_text(seed * 100, 40))] + [
        (
            rng.choice(["p", "p", "h2", "blockquote", "li"]),
            generate_text(seed * 100 + n, 25),
        )
        for n in range(1, rng.randint(1, 12))
    ]
    blocks.append(("p", "All rights reserved."))
    body = "".join(
        f"<ul><li>{text}</ul>" if tag == "li" else f"<{tag}>{text}</{tag}>"
        for tag, text in blocks
    )
    comments = "".join(
        f'<div class="c"><h4>{generate_text(n, 2)}</h4><p>{generate_text(seed + 7777 * n, 60)}</p></div>'
        for n in range(1, rng.randint(1, 6))
    )
    title = generate_text(seed + 5000, 6)
    noise = generate_text(seed + 6000, 12)
    page = _LAYOUTS[layout].format(
        title=title, body=body, comments=comments, noise=noise
    )
    return page, "\n\n".join([title, *(text for _, text in blocks)])


def _extract_pattern(page: str) -> wrappers.Pattern:
    return wrappers.build_page_pattern(tokenize(page))


def _induce_wrapper(pages) -> wrappers.Pattern:
    return wrappers.load(
        wrappers.dump_wrapper(reduce(wrappers.generalise, map(_extract_pattern, pages)))
    )


def _find_match_ends(
    pattern: wrappers.Pattern, tokens: list, starts: set[int]
) -> set[int]:
    """Return the end positions of all matches of `pattern` that begin at one of `starts`."""

    def advance(positions, predicate):
        return {i + 1 for i in positions if i < len(tokens) and predicate(tokens[i])}

    def match_once(positions):
        if pattern.label == wrappers.TEXT:
            return advance(positions, lambda token: hasattr(token, "text"))
        is_element = not pattern.is_group and pattern.label != wrappers.PAGE
        positions = (
            advance(positions, lambda token: token == StartTag(pattern.label))
            if is_element
            else positions
        )
        for child in pattern.parts:
            positions = _find_match_ends(child, tokens, positions)
        return (
            advance(positions, lambda token: token is END) if is_element else positions
        )

    ends = frontier = match_once(starts)
    while pattern.repeated and (frontier := match_once(frontier) - ends):
        ends = ends | frontier
    return ends | starts if pattern.optional else ends


def test_mismatches_generalise_to_fields_optionals_and_repeats():
    pages = [
        "<h1>Books</h1><h2>Ann</h2><dl><dt>Title<dd>One</dl>",
        "<h1>Books</h1><h2>Bo</h2><p>New!</p><dl><dt>Title<dd>Two<dt>Title<dd>Three</dl>",
    ]
    expected = (
        "<h1>#TEXT</><h2>#PCDATA</>(<p>#TEXT</>)?<dl>(<dt>#TEXT</><dd>#PCDATA</>)+</>"
    )
    assert str(_induce_wrapper(pages)) == str(_induce_wrapper(pages[::-1])) == expected


@pytest.mark.parametrize("seed", range(20))
def test_wrapper_matches_all_training_pages(seed):
    rng = random.Random(seed)

    def generate_markup(depth):
        tags = rng.choices(
            ["div", "section", "ul"], k=rng.randint(0, 7) if depth else 0
        )
        return (
            "".join(f"<{tag}>{generate_markup(depth - 1)}</{tag}>" for tag in tags)
            or "text"
        )

    pages = [generate_markup(2) for _ in range(8)]
    wrapper = _induce_wrapper(pages)
    assert all(
        len(tokens) in _find_match_ends(wrapper, tokens, {0})
        for tokens in map(tokenize, pages)
    )


@pytest.mark.parametrize("layout", _LAYOUTS)
def test_wrapper_extracts_articles_from_unseen_pages(layout):
    wrapper = _induce_wrapper(_make_page(layout, seed)[0] for seed in range(1, 9))
    for page, article in (_make_page(layout, seed) for seed in range(1, 40)):
        assert (
            "\n\n".join(extract_article_blocks(_extract_pattern(page), wrapper))
            == article
        )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a &amp;amp; <b>b</b>c&#33;\n\t d<br>e<p> 1 < 2 <p> ",
            ["a &amp; bc! d e", "1 < 2"],
        ),
        ('<SCRIPT>"</p><p>x"</SCRIPT><!-- <p>y --><p title="a>b">z<style>', ["z"]),
        (
            "<p>a<i class=ad>b<i>c</i>d</i> e<button>f</button></div><p hidden>g",
            ["a e"],
        ),
        ("<div>one<br>two<br> <br>three<hr>four", ["one two", "three", "four"]),
        ("<nav>Home</nav><footer>Imprint</footer>", []),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<p>&#" + "9" * 5000 + ";<a href='", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_handles_malformed_and_unusual_markup(page, blocks):
    assert extract_article_blocks(_extract_pattern(page), None) == blocks


@pytest.mark.parametrize("depth", [1, 47, 60, 5000])
@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_boilerplate_is_removed_at_any_depth(layout, depth):
    prefix = "<div>" * depth + '<div class="sidebar-frame">'
    pages = [_make_page(layout, seed) for seed in range(1, 9)]
    wrapper = _induce_wrapper(prefix + page for page, _ in pages)
    for page, article in pages:
        assert (
            "\n\n".join(
                extract_article_blocks(_extract_pattern(prefix + page), wrapper)
            )
            == article
        )


_TAGS = (
    "div|div class=k|p|h1|li|ul|td|tr|article|header|form|nav|a href|br|button".split(
        "|"
    )
)
_TAG_SOUP = st.lists(
    st.sampled_from([f"<{end}{tag}>x" for tag in _TAGS for end in ("", "/")] + ["<"])
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(_TAG_SOUP.map("".join), min_size=1, max_size=4), st.integers(1, 40))
def test_tag_soup_extraction_returns_subsequence_of_input_blocks(pages, max_parts):
    wrapper = wrappers.trim_wrapper(_induce_wrapper(pages), max_parts)
    for page in pages:
        texts = (token.text for token in tokenize(page) if hasattr(token, "text"))
        assert all(
            block in texts
            for block in extract_article_blocks(_extract_pattern(page), wrapper)
        )


def test_per_host_wrappers_are_independent_of_partitioning(spark):
    rows = [
        (f"//{name}.example/{n}", *_make_page(name, n))
        for name in _LAYOUTS
        for n in range(1, 30)
    ]
    rows += [("http://u@Copies.example:80?q", *_make_page("named", 1))] * 4
    paragraphs = [generate_text(n, 10) for n in range(5000)]
    rows += [
        (None, None, ""),
        ("", "", ""),
        ("::", "<p>".join(["", *paragraphs]), "\n\n".join(paragraphs)),
    ]
    pages_df = spark.createDataFrame(rows, "url string, html string, wrapper string")

    wrappers_df = web_pages.infer_wrappers(pages_df)
    assert_same_rows(
        wrappers_df, web_pages.infer_wrappers(pages_df.repartition(3, "html"))
    )
    actual_df = web_pages.extract_text(
        pages_df.selectExpr("*", "1 AS text", "2 AS host"), wrappers_df
    )
    assert_same_rows(
        actual_df.select("url", "text"), [(url, text) for url, _, text in rows]
    )
    assert web_pages.extract_text(pages_df.where("FALSE")).collect() == []


def test_trimmed_wrapper_preserves_article_text():
    pages = [_make_page("semantic", seed) for seed in range(1, 20)]
    wrapper = wrappers.trim_wrapper(_induce_wrapper(page for page, _ in pages), 40)
    assert len(list(wrapper.walk())) <= 40
    assert all(
        "\n\n".join(extract_article_blocks(_extract_pattern(page), wrapper)) == text
        for page, text in pages
    )


def test_trimming_retains_max_parts_when_frequencies_tie():
    pattern = _extract_pattern("".join(f'<p class="c{n}">text' for n in range(50)))
    assert len(list(wrappers.trim_wrapper(pattern, 41).walk())) == 41


def test_extraction_is_consistent_above_and_below_wrapper_size_limit(spark):
    def make_padded_row(seed, num_entries, share_classes):
        page, article = _make_page("flat", seed)
        menu = "".join(
            f'<p class="x{n}y{0 if share_classes else seed}">Entry'
            for n in range(num_entries)
        )
        return (
            f"//{num_entries}-{share_classes}.example/{seed}",
            f"<nav>{menu}</nav>{page}",
            article,
        )

    menu_configs = [(5, True), (1100, True), (600, False), (1100, False)]
    rows = [
        make_padded_row(seed, *config)
        for config in menu_configs
        for seed in range(1, 6)
    ]
    pages_df = spark.createDataFrame(rows, "url string, html string, article string")
    actual_df = web_pages.extract_text(pages_df).select("url", "text")
    assert_same_rows(actual_df, [(url, article) for url, _, article in rows])


@pytest.mark.parametrize("max_parts", [1, 15])
def test_extracts_unseen_pages_when_wrapper_exceeds_max_parts(spark, max_parts):
    rows = [
        (n, f"//{name}.test/{n}", *_make_page(name, n))
        for name in _LAYOUTS
        for n in range(1, 30)
    ]
    pages_df = spark.createDataFrame(
        rows, "n long, url string, html string, article string"
    )
    wrappers_df = web_pages.infer_wrappers(pages_df.where("n < 20"), max_parts)
    mismatched_df = web_pages.extract_text(pages_df, wrappers_df).where(
        "NOT text <=> article"
    )
    assert [row.url for row in mismatched_df.collect()] == []


def test_page_texts_query_returns_article_text_for_every_page(spark):
    expected = []
    for page_id, url, page in sample_rows("sf0.1", "pages", ("page_id", "url", "html")):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_tables("sf0.1")), expected)
