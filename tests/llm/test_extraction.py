"""Tests for HTML parsing, tree matching and template induction. All pages are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearsay.llm import queries
from nearsay.llm.dom import parse_page
from nearsay.llm.extraction import extract_main_text
from nearsay.llm.tree_matching import LEAF, Node, TreeMatcher
from nearsay.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.helpers import assert_rows_equal
from tests.llm.samples import documents, generate_prose, read_table_rows

SCHEMA = "page_id bigint, url string, html string"


@cache
def best_matching(a, b):
    """Compute the maximum matching size between two sibling lists directly from the recursive definition."""
    if not a or not b:
        return 0
    head_size = (
        1 + best_matching(a[0].children, b[0].children)
        if a[0].label == b[0].label
        else 0
    )
    return max(
        head_size + best_matching(a[1:], b[1:]),
        best_matching(a[1:], b),
        best_matching(a, b[1:]),
    )


labels = st.sampled_from("pq")
trees = st.recursive(
    st.just(LEAF),
    lambda t: st.builds(Node.of, labels, st.lists(t, min_size=1, max_size=4)),
)


@settings(max_examples=200, deadline=None)
@given(trees, trees)
def test_matching_has_maximum_size_and_preserves_order(a, b):
    matching = TreeMatcher().match(a, b)
    assert matching.size == best_matching((a,), (b,))
    for tree, leaves in zip((a, b), zip(*matching.leaves)):
        assert list(leaves) == sorted(set(leaves)) and leaves[-1] < tree.n_leaves


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p><b>one<br>two<p>th<i>r</i>ee\n &amp;&#x20AC;&nbsp;&lt;p&gt;",
            ["one two", "three &€ <p>"],
        ),
        (
            '<title>t</title><script>var t="</p>";</script>a<style>p{}</style><!-- c -->b',
            ["ab"],
        ),
        ("<div>a<ul><li>b<li>c</ul>d</span></div></div>e<hr>f", list("abcdef")),
        ("<b><p>a</b>b</p><p hidden>c</p><div><button>d</div>e", ["ab", "e"]),
        (
            "<nav>a</nav><div class='top-ad'>b</div><div id=comments><article>c</article></div><p>d",
            ["d"],
        ),
        (
            "<form><main><div class=has-sidebar>a</div><form>b</form></main></form>",
            ["a"],
        ),
        (
            "<header>a</header><article><header>b</header><footer>c</footer></article>",
            ["b"],
        ),
        pytest.param(
            "<div>" * 5000 + "a<script>b</script>" + "</div>" * 5000 + "c",
            ["a", "c"],
            id="deep",
        ),
        pytest.param(
            "a &#" + "1" * 5000 + ";" + "<b " * 100_000, ["a \ufffd"], id="unfinished"
        ),
        pytest.param("a" + "<!-- >" * 100_000, ["a"], id="unclosed comments"),
    ],
)
def test_parses_blocks_from_malformed_html(page, expected):
    assert [
        block.text for block in parse_page(page).blocks if not block.is_furniture
    ] == expected


MARKUP_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <svg> </svg> <td> <tr> <br/> <![ <!-- --> < &# x y".split()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=40).map("".join))
def test_parsed_tree_has_one_leaf_per_block(page):
    tree, blocks = parse_page(page)
    assert tree.n_leaves == len(blocks)


def unmarked_page(number):
    """Return the HTML and expected content of a page whose boilerplate is not identifiable by tag or class."""
    content = [
        generate_prose(6, number),
        *(generate_prose(30, 100 * number + part) for part in range(1 + number % 4)),
    ]
    links = "".join(
        f"<div><a href=x>{generate_prose(4, 1000 * number + link)}</a></div>"
        for link in range(3)
    )
    body = f"<h2>{content[0]}</h2><div>Filed by the desk</div>" + "".join(
        f"<p>{text}" for text in content[1:]
    )
    return (
        f"<div>Welcome to the Gazette</div><div>{body}</div><section>{links}</section><p>Rights reserved",
        content,
    )


def make_article_page(*content):
    body = "".join(f"<p>{text}" for text in content)
    return (
        f"<div>{generate_prose(5, len(content[0]))}</div><article>{body}</article>",
        content,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_constant_blocks_and_keeps_variable_blocks(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    configure(ROWS_PER_TASK, 10)
    shared_content = [generate_prose(40, part) for part in range(3)]
    pages = [
        *(
            (f"https://Gazette.example/{number}", *unmarked_page(number))
            for number in range(1, 30)
        ),
        *(
            (f"http://pair.example/{number}", *unmarked_page(number))
            for number in (40, 41)
        ),
        *(
            ("http://copies.example/", *make_article_page(*shared_content))
            for _ in range(8)
        ),
        *(
            (
                "http://edits.example/",
                *make_article_page(*shared_content, f"Revision {number}"),
            )
            for number in range(8)
        ),
        *(
            (
                "http://chance.example/",
                *make_article_page("A shared title", generate_prose(40, number)),
            )
            for number in range(2)
        ),
        *(
            (
                f"http://long.example/{n}",
                *make_article_page(*(f"Line {n} {k}" for k in range(3000 + n))),
            )
            for n in range(3)
        ),
        ("http://single.example/", "<nav>Home</nav><p>Alone</p>", ["Alone"]),
        *(
            (url, "<p>Same</p><p>" + str(url), ["Same", str(url)])
            for url in (None, "no host")
        ),
        *(
            ("https://gazette.example/", page, [])
            for page in (None, "", "<footer>Only this</footer>")
        ),
    ]
    rows = [(number if number else None, *page) for number, page in enumerate(pages)]
    rows.append(rows[1])
    actual = extract_main_text(documents(spark, [row[:3] for row in rows], SCHEMA))
    assert_rows_equal(
        actual,
        [(page_id, url, "\n\n".join(content)) for page_id, url, _, content in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], SCHEMA)).collect() == []


def test_page_query_returns_article_blocks(spark, data_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = (
            re.search("<article>(.*)</article>", page, re.DOTALL)[1]
            .replace("<br>", " ")
            .replace("<b>", "")
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, data_dir), expected)


def assert_extracted_content(spark, pages):
    rows = [
        (number, f"http://{host}.example/{number}", page)
        for number, (host, page, _) in enumerate(pages)
    ]
    actual = extract_main_text(documents(spark, rows, SCHEMA))
    assert_rows_equal(
        actual,
        [(*row[:2], "\n\n".join(content)) for row, (*_, content) in zip(rows, pages)],
    )


def test_removes_boilerplate_from_every_layout_of_a_host(spark):
    pages = []
    for layout, name in enumerate("abcde"):
        for number in range(2 + layout):
            text, quotes = generate_prose(40, 10 * layout + number), [
                generate_prose(9, layout)
            ] * (number == 2)
            body = f"<p>{text}</p>" + "".join(
                f"<blockquote>{quote}</blockquote>" for quote in quotes
            )
            header = f"<div class={name}>Desk {name}</div>"
            pages.append(
                ("apart", f"<div class={name}>{header}{body}</div>", [text, *quotes])
            )
            pages.append(
                (
                    "alike",
                    f"<div>Welcome</div>{header}{body}<div>Call desk {name}</div>",
                    [text, *quotes],
                )
            )
            # These layouts share the same tag paths, but with different frequencies.
            lines = "".join(
                f"<div class={css_class}>Line {name}</div>"
                * (20 if css_class == name else 1)
                for css_class in "abcde"
            )
            pages.append(("counts", f"{lines}<p>{text}", [text]))
    for revision in range(2):
        content = [generate_prose(60, 99), f"Revision {revision}"]
        pages.append(
            (
                "alike",
                "<div>Welcome</div><p>{}</p><pre>{}</pre>".format(*content),
                content,
            )
        )
    assert_extracted_content(spark, pages)


@pytest.mark.parametrize(
    ("n_constant", "n_in_model", "n_in_page"),
    [(30, 20, 100), (5, 5, 2000), (30, 3000, 9000)],
)
def test_long_page_matches_all_constant_blocks_of_shorter_model(
    n_constant, n_in_model, n_in_page
):
    rows = "<div>row</div>" * n_constant
    page = parse_page("<h1>title</h1>" + rows + "<p>a" * n_in_page)
    model = parse_page(rows + "<p>b" * n_in_model)
    matching = TreeMatcher().match(page.tree, model.tree)
    assert matching == (
        model.tree.size,
        tuple((leaf + 1, leaf) for leaf in range(model.tree.n_leaves)),
    )


SAMPLE_TREES = [
    Node.of(label, [LEAF] * count) for label in "pqr" for count in (1, 2, 5)
]
many_sibling_shapes = st.lists(
    st.sampled_from(SAMPLE_TREES), min_size=65, max_size=140
).map(tuple)


@settings(max_examples=10, deadline=None)
@given(many_sibling_shapes, many_sibling_shapes)
def test_matching_has_maximum_size_with_many_siblings(a, b):
    assert TreeMatcher().match(
        Node.of("", a), Node.of("", b)
    ).size == 1 + best_matching(a, b)


def test_removes_boilerplate_from_very_large_pages(spark):
    script = f"<script>{'x' * (1 << 20)}</script>"
    pages = [
        ("scripts", script + page, content)
        for page, content in map(unmarked_page, (1, 2))
    ]
    for number in range(2):
        lines = [f"Line {number} {line}" for line in range(30_000 + number)]
        pages.append(
            (
                "lines",
                "<div>Welcome</div><p>"
                + "<p>".join(lines)
                + "<div>Rights reserved</div>",
                lines,
            )
        )
    assert_extracted_content(spark, pages)


@pytest.mark.parametrize("unclosed", ["<div>", "<b>"])
def test_parsed_blocks_are_independent_of_nesting_depth(unclosed):
    page = "<nav>a</nav><div class=ad>b</div><p hidden>c</p><article><p>d<p><a href=x>e</a></article><footer>f</footer>"
    assert (
        parse_page(unclosed * 20_000 + page * 2000).blocks
        == parse_page(page).blocks * 2000
    )
