"""Test full article extraction and boilerplate removal, including pages needing host consensus."""

import html
import re
from collections import Counter
from itertools import count

import pytest

from creaseline.llm import html_extraction, queries
from creaseline.llm.corpus import read_table
from creaseline.llm.page_outline import PageOutline
from tests.builders import values
from tests.llm.corpora import prose, table

NAV_LINKS_HTML = "<a href=a>Home</a> | <a href=b>News</a> | <a href=c>Shop</a>"
ARTICLE_TEXT = prose(2)
DIVS_HTML = f"<div>A</div><div>{ARTICLE_TEXT}</div>"
COMMENTS_HTML = f"<div class=comments-area><article><p>{prose(3, 200)}</article></div>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><h1>A&amp;B</h1><p>x<b>y</b>\n z<br>w<p>&#233;&nbsp;!",
            "A&B xy z w é !",
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c -->Hi",
            "Hi",
        ),
        (
            f"<header>{prose(1)}</header><nav>n</nav><div>Hi</div><footer>f</footer>",
            "Hi",
        ),
        (
            "<main>A<aside>s</aside><div class='ad-slot'>b</div><form>c</form>B</main>",
            "A B",
        ),
        (
            f"<article>Hi<section id=readerComments><p>{prose(1)}</section></article>",
            "Hi",
        ),
        (
            "<div><p class=notice>n<p>A<p hidden>h<ul><li class=promo>p<li>B</ul></div>",
            "A B",
        ),
        (
            f"<div><div>{NAV_LINKS_HTML}</div><p>See <a href=x>this</a>.</p></div>",
            "See this.",
        ),
        ("<form><div class='sidebar-layout'><main><p>Hi</p></main></div></form>", "Hi"),
        (
            f"<article><h1>T</h1><section>{prose(1)}</section></article>",
            f"T {prose(1)}",
        ),
        ("<div class='has-sidebar header-free'><![odd]>A</span></p>B<a hre", "A B"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>f</footer>", ""),
        ("1 < 2<img alt='a>b'><svg/>!" + "<a " * 50_000, "1 < 2!"),
        (f"&#{'9' * 5000};" + "<!--x" * 50_000, "\N{REPLACEMENT CHARACTER}"),
        (
            f"&#{'0' * 100}65;&#{'0' * 5000}66 &#000000000;",
            "AB \N{REPLACEMENT CHARACTER}",
        ),
        (
            f"<article class='post comments-open'><h1>T</h1><p>{ARTICLE_TEXT}</article>{COMMENTS_HTML}",
            f"T {ARTICLE_TEXT}",
        ),
        (
            f"<article class=sponsored><h1>T</h1><p>{ARTICLE_TEXT}</article>",
            f"T {ARTICLE_TEXT}",
        ),
        (
            f"<div class=content-sidebar-wrap>{DIVS_HTML}<div class=sidebar>s</div></div>",
            f"A {ARTICLE_TEXT}",
        ),
        (
            f"<div class=sidebar-wrap>{DIVS_HTML}<div class=sidebar>s</div></div>",
            f"A {ARTICLE_TEXT}",
        ),
        (
            f"<form><nav>{NAV_LINKS_HTML}</nav>{DIVS_HTML}<div class=ad>b</div></form>",
            f"A {ARTICLE_TEXT}",
        ),
        (
            f"<header>Site</header><article><header><h1>T</h1></header><p>{ARTICLE_TEXT}",
            f"T {ARTICLE_TEXT}",
        ),
        (
            f"<article>{ARTICLE_TEXT}<section id=related-work>R</section>{COMMENTS_HTML}",
            f"{ARTICLE_TEXT} R",
        ),
        ("<article><h2 id=social-security>S</h2><h2 id=cookies>C</h2>x", "S C x"),
        (
            "<article><pre>x <span class=hljs-comment>#y</span><i class=comment>z",
            "x #yz",
        ),
        (
            f"<main><h1>T</h1><div class=i>I</div><div class=b>{ARTICLE_TEXT}</div>{COMMENTS_HTML}",
            f"T I {ARTICLE_TEXT}",
        ),
        (
            f"<div><h1>T</h1><div class=i>I</div><div class=b>{ARTICLE_TEXT}</div></div>",
            f"T I {ARTICLE_TEXT}",
        ),
        (
            f"<article>See<ul>{'<li><a href=x>it</a>' * 3}</ul></article>",
            "See it it it",
        ),
        (
            f"<div class=ad>{ARTICLE_TEXT}</div><div class=sidebar>{ARTICLE_TEXT * 2}</div><article></article>",
            "",
        ),
    ],
    ids=count(),
)
def test_extracts_main_text_from_single_page(page, text):
    outline = PageOutline(page)
    assert (outline.text_at(outline.best_path()) or "") == text


def blog_page(post_id: int, article_text: str, comment_text: str) -> str:
    return f"<div class='x post-{post_id}'><p>{article_text}</div><div class=y><div><p>{comment_text}</div></div>"


@pytest.mark.parametrize("winners_are_small", [True, False])
def test_host_consensus_overrides_misleading_page(
    spark, monkeypatch, winners_are_small
):
    monkeypatch.setattr(html_extraction, "is_small", lambda df: winners_are_small)
    monkeypatch.setattr(html_extraction, "PAGES_PER_SHARD", 2)
    misleading_page = blog_page(7, "Short story.", prose(7))
    pages = [
        (n, f"https://www.a.example/{n}", blog_page(n, prose(n), "Nice"))
        for n in range(5)
    ]
    pages += [
        (5, "http://A.example/5", misleading_page),
        (6, "http://b.example/6", misleading_page),
    ]
    pages += [(7, "http://a.example/7", "<section>Another template</section>")]
    pages += [(8, "http://a.example/8", blog_page(8, "", "Where is it?"))]
    result = html_extraction.extract_main_text(table(spark, "pages", pages))
    assert values(result, "page_id", "text", "by_consensus") == [
        *((n, prose(n), True) for n in range(5)),
        (5, "Short story.", True),
        (6, prose(7), False),
        (7, "Another template", False),
        (8, "", True),
    ]


def extract_texts(spark, pages: list[str]) -> list[str]:
    rows = [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    result = html_extraction.extract_main_text(table(spark, "pages", rows))
    return [text for _, text in values(result, "page_id", "text")]


def test_each_host_template_uses_its_own_content_path(spark):
    pages = [f"<div class=a>{prose(n)}</div>" for n in range(6)]
    pages += [
        f"<div class=a>{'Ad' * (n % 2)}</div><div class=b>{prose(n)}"
        for n in range(6, 10)
    ]
    pages += [f"<div class=a></div><div class=c>{prose(10)}</div>"]
    assert extract_texts(spark, pages) == [prose(n) for n in range(11)]


def test_links_and_ambiguous_blocks_are_removed_only_if_repeated_across_host(spark):
    def build_page(n: int) -> str:
        body = "".join(
            f"<p class=ad-free>{prose(seed)}</p>" for seed in (n, n + 1, n + 2)
        )
        unique_blocks = f"<ul>{f'<li><a href=x>source{n}</a>' * 3}</ul>"
        unique_blocks += f"<section class=related-work>{prose(n, 9)}</section>"
        boilerplate = f"<div>{NAV_LINKS_HTML}</div><div class=acme-share-thing>Shared {n} times</div>"
        boilerplate += f"<div class=acme-comments>{prose(n, 20)}</div>"
        return f"<article>{body}{unique_blocks}{boilerplate}</article>"

    assert extract_texts(spark, [*map(build_page, range(4))]) == [
        " ".join([*map(prose, (n, n + 1, n + 2)), *[f"source{n}"] * 3, prose(n, 9)])
        for n in range(4)
    ]


def test_host_paths_match_reference_vote_count(spark):
    pages_by_host = {
        f"h{h}": [blog_page(n, prose(n, n % 7 + h), prose(n, 6)) for n in range(h * 3)]
        for h in range(1, 7)
    }
    expected = {}
    for host, pages in pages_by_host.items():
        votes = Counter(PageOutline(page).best_path() for page in pages)
        frequent_paths = [
            path for path, n in votes.items() if n >= max(2, len(pages) / 5)
        ]
        expected[host] = sorted(frequent_paths, key=lambda path: (-votes[path], path))
    rows = [
        (0, f"http://{host}/", page)
        for host, pages in pages_by_host.items()
        for page in pages
    ]
    result = html_extraction.host_paths(table(spark, "pages", rows))
    assert dict(values(result, "host", "paths")) == expected
    assert {len(paths) for paths in expected.values()} == {1, 2}


def test_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    tied_page = "<div class=a>one</div><div><div class=b>two</div></div>"
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "<p>🏏"),
        (3, "u", "<p>🏏"),
        (4, "v", tied_page),
    ]
    pages += [(None, None, f"<article>{long_text}")]
    assert values(html_extraction.extract_main_text(table(spark, "pages", pages))) == [
        *((1, None, "", 0, False), (2, "", "", 0, False)),
        *((3, "u", "🏏", 1, True), (3, "u", "🏏", 1, True), (4, "v", "one", 3, False)),
        (None, None, long_text, len(long_text), False),
    ]
    assert html_extraction.extract_main_text(table(spark, "pages", [])).isEmpty()


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = values(read_table(spark, sample_dir, "pages"))
    assert values(queries.main_texts(spark, sample_dir), "page_id", "url", "text") == [
        (page_id, url, extract_article(page)) for page_id, url, page in pages
    ]
