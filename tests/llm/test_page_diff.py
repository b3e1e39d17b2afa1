"""All sites and pages in these tests are synthetic."""

import html
import re
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdshort.llm import page_diff, queries
from holdshort.llm.page_diff import longest_common_subsequence, extract_main_text
from holdshort.llm.page_lines import select_article_lines, read_lines
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows

SCHEMA = "page_id long, url string, html string"


def blocks(*lines, tag="div"):
    return "".join(f"<{tag}>{line}</{tag}>" for line in lines)


def extract_texts(spark, rows):
    return collect_sorted_rows(
        extract_main_text(documents(spark, rows, SCHEMA)), "page_id", "text"
    )


@given(
    st.lists(st.integers(0, 4)),
    st.lists(st.integers(0, 5)),
    st.sampled_from([4, 2**28]),
)
def test_alignment_is_longest_common_subsequence(left, right, table_bits):
    lengths = [0] * (len(right) + 1)
    for line in left:
        prev, lengths = lengths, [0]
        for i, right_line in enumerate(right):
            lengths.append(
                prev[i] + 1 if line == right_line else max(prev[i + 1], lengths[i])
            )
    with patch.object(page_diff, "MAX_TABLE_BITS", table_bits):
        indices = longest_common_subsequence(left, right)
        right_iter = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[i] in right_iter for i in indices
    )
    assert len(indices) == lengths[-1]


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp; &#233;&nbsp;&lt;i&gt; <p>d<br>e",
            ["a bc & é <i>", "d", "e"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- c --><p>a',
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><footer>f</footer>",
            ["a"],
        ),
        (
            '<div class="ad-slot">x</div><div id="userComments"><p>x</p></div><p>a',
            ["a"],
        ),
        ('<body class="sidebar"><div class="has-sidebar lead">a</div>', ["a"]),
        ('<p hidden>x<p style="display: none">x<p>a<span hidden>x</span>b', ["ab"]),
        (
            '<div><a href="/">x</a> | <a href="/">y</a></div><p>a <a href="/">b</a>',
            ["a b"],
        ),
        (
            "<article><header><h1>a</h1></header><form>x</form><p>b</article>c",
            ["a", "b", "c"],
        ),
        ("<form><p>x</p><main>a<nav>x</nav></main></form>", ["a"]),
        ("<nav><ul><li>x</nav></div></b><p>a<div", ["a"]),
        pytest.param(f"<p>a&#{'9' * 5000};", ["a\ufffd"], id="overlong code"),
        (
            '<p>a<span class="ad">x</span> <span class="comment">b</span><p>* * *',
            ["a b", "* * *"],
        ),
        (
            '<article><p><a href="/">a</a><ul><li><a href="/">x</a><li>b</ul>',
            ["a", "b"],
        ),
        ("<![if IE]><![odd[ x ]]><p>a &amp", ["a &"]),
        (
            'x<div class="sidebar-wrap"><main><h1>a</h1></main><div id="sidebar">x</div>',
            ["a"],
        ),
    ],
)
def test_parses_markup_into_lines(markup, lines):
    assert [line.text for line in read_lines(markup.encode())] == lines


@pytest.mark.parametrize(
    "markup",
    [
        "<div class=a>advert</div><div class=b><h1>{}</h1><p>{}<ul><li>{}</ul></div>{comments}",
        "<div><h1>{}</h1></div><div class=part>{}</div><div class=part>{}</div>{comments}",
        "<main><h1>{}</h1><article><p>{}<p>{}</article>{comments}</main>",
        "<table><td class=a>advert</td><td><h1>{}</h1>{}<br>{}</td></table><article>teaser",
    ],
)
def test_excludes_unlabelled_comments_and_ads(markup):
    article = ["Headline", prose(1), prose(2)]
    comments = blocks(blocks(*(prose(seed, 30) for seed in range(9))), tag="section")
    lines = read_lines(markup.format(*article, comments=comments).encode())
    assert [line.text for line in select_article_lines(lines)] == article


def test_removes_unlabelled_boilerplate_per_section_on_large_host(spark):
    def make_page(page_id):
        section = ("news", "shop", "wiki")[page_id % 3]
        lines = (
            f"Welcome to {section}",
            prose(page_id),
            "Read more",
            f"{page_id}",
            f"{section} ©",
        )
        host = "HTTP://Big.example" if page_id % 2 else "https://big.example"
        return page_id, f"{host}/{section}/{page_id}#top", blocks(*lines)

    expected = [(page_id, f"{prose(page_id)}\n{page_id}") for page_id in range(700)]
    assert extract_texts(spark, list(map(make_page, range(700)))) == expected


def test_preserves_article_despite_duplicates_versions_and_other_hosts(spark):
    story = [prose(1), prose(2)]
    duplicate_ids = range(-30, 3)
    rows = [
        (i, f"http://a.example/story?from={i}", blocks("Menu", *story))
        for i in duplicate_ids
    ]
    rows += [(3, "http://a.example/other", blocks("Menu", "own"))]
    rows += [(4, "//b.example", blocks("Menu", "b"))]
    versions = [blocks(blocks(*story, i, tag="p"), tag="article") for i in range(6)]
    rows += [
        (10 + i, f"http://c.example/{i}", version) for i, version in enumerate(versions)
    ]
    full_text = "\n".join(story)
    assert extract_texts(spark, rows) == [
        *((i, full_text) for i in duplicate_ids),
        *((3, "own"), (4, "Menu\nb")),
        *((10 + i, f"{full_text}\n{i}") for i in range(6)),
    ]


def test_tagged_article_drops_only_lines_shared_by_all_comparison_pages(spark):
    def make_lines(page_id):
        return [prose(page_id), *["A line that two articles quote"] * (page_id < 2)]

    def make_page(page_id):
        article = blocks(
            blocks(*make_lines(page_id), "Tell a friend", tag="p"), tag="article"
        )
        return (
            page_id,
            f"http://a.example/{page_id}",
            blocks(f"tip {page_id}") + article,
        )

    expected = [(page_id, "\n".join(make_lines(page_id))) for page_id in range(6)]
    assert extract_texts(spark, list(map(make_page, range(6)))) == expected


@pytest.mark.parametrize("tag", ["div", "article"])
def test_removes_boilerplate_from_duplicates_differing_only_in_script(spark, tag):
    def make_page(page_id, story_id):
        body = blocks(
            blocks("Menu", prose(story_id), "Tell a friend", tag="p"), tag=tag
        )
        script = f"<script>track({page_id})</script>"
        return page_id, f"http://a.example/{story_id}?utm={page_id}", script + body

    stories = list(enumerate([0, 1, *[2] * 12, 3, 4]))
    expected = [(page_id, prose(story_id)) for page_id, story_id in stories]
    assert extract_texts(spark, [make_page(*ids) for ids in stories]) == expected


@pytest.mark.parametrize("versions", [6, 300])
def test_comparison_page_search_skips_any_number_of_superset_versions(spark, versions):
    def make_article(*lines):
        return blocks(blocks(*lines, tag="p"), tag="article")

    story = prose(0), "Tell a friend"
    pages = {"news/m": make_article(*story)}
    pages |= {f"news/m?reply={i}": make_article(*story, i) for i in range(versions)}
    pages |= {
        f"news/z{i}": make_article(prose(i), "Tell a friend") for i in range(1, 5)
    }
    pages |= {f"blog/{i}": make_article(prose(i)) for i in range(5, 9)}
    rows = [
        (i, f"http://a.example/{path}", body)
        for i, (path, body) in enumerate(pages.items())
    ]
    assert extract_texts(spark, rows)[0] == (0, prose(0))


def test_comparison_page_search_covers_entire_host_but_not_other_hosts(spark):
    rows = [
        (0, "//a.example/z", blocks("Menu", "story")),
        (1, "//a.example/", blocks("Menu", "x")),
    ]
    rows += [(2, "//b.example/z", blocks("Menu", "story"))]
    for host in "ab":
        rows += [
            (3, f"//{host}.example/{i}", blocks("Menu", "story", i)) for i in range(200)
        ]
    assert extract_texts(spark, rows)[:3] == [
        (0, "story"),
        (1, "x"),
        (2, "Menu\nstory"),
    ]


def test_extracts_text_from_edge_case_rows(spark):
    template = [f"row {i}" for i in range(20_000)]
    rows = [
        (1, "//a.example/1", None),
        (2, "//a.example/2", ""),
        (3, None, "<p>same<p>3"),
    ]
    rows += [(4, "", "<p>same<p>4"), (5, "http://c.example", blocks(*template, "five"))]
    rows += [(6, "http://c.example", blocks("six", *template))] * 2
    rows += [(None, "http://c.example/", blocks(*template[:9], "none", *template[9:]))]
    assert extract_texts(spark, rows) == [
        *((1, ""), (2, ""), (3, "same\n3"), (4, "same\n4")),
        *((5, "five"), (6, "six"), (6, "six"), (None, "none")),
    ]
    assert extract_texts(spark, []) == []


def test_page_texts_query_returns_each_article(spark, data_dir):
    def article_text(markup):
        body = re.search("<article>(.*)</article>", markup, re.S)[1].replace("<b>", "")
        lines = (
            " ".join(html.unescape(part).split()) for part in re.split("<[^>]*>", body)
        )
        return "\n".join(filter(None, lines))

    pages = collect_sorted_rows(queries.read_corpus(spark, data_dir, "pages"))
    expected = [
        (page_id, url, article_text(markup), len(article_text(markup)))
        for page_id, url, markup in pages
    ]
    assert (
        collect_sorted_rows(queries.page_texts(spark, data_dir).drop("n_shared_lines"))
        == expected
    )
