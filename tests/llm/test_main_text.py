"""Text extraction from made-up pages."""

import random

from starflow.llm import main_text
from starflow.llm.main_text import extract_pages


def test_article_text(spark):
    page = lambda i: f"<body><nav>menu {i}</nav><div>Same site</div><article><h1>T{i}</h1><p>a &amp;\n b{i}<br>c</article><footer>f{i}</footer></body>"
    rows = [(i, "http://a.org/x", page(i)) for i in range(5)] + [(9, None, None), (10, "http://b.org", "")]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T{i}\n\na & b{i} c" for i in range(5)} | {9: "", 10: ""}


def extracted(spark, pages):
    rows = [(i, "http://a.org/x", html) for i, html in enumerate(pages)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_one_article_under_two_addresses(spark):
    page = lambda i: f"<body><div><p>The only</p><p>article</p></div><footer>printed {i}</footer></body>"
    assert extracted(spark, [page(1), page(2)]) == ["The only\n\narticle"] * 2
    page = lambda i: f"<body><article><p>The only</p><p>article</p></article><div>read {i} times</div></body>"
    assert extracted(spark, [page(1), page(2)]) == [f"The only\n\narticle\n\nread {i} times" for i in (1, 2)]


def test_layouts_and_copies_of_one_host(spark):
    usual = lambda i: f"<body><div>Same site</div><section><p>text {i}</p></section></body>"
    other = lambda i: f"<body><div>Same site</div><section><p>teaser {i}</p></section><table><tr><td>story {i}</td></tr></table></body>"
    pages = [usual(i) for i in range(30)] + [usual(0)] * 20 + [other(i) for i in range(2)]
    assert extracted(spark, pages) == [f"text {i}" for i in range(30)] + ["text 0"] * 20 + [f"teaser {i}\n\nstory {i}" for i in range(2)]


def test_deep_pages(spark):
    """Far more nested elements than Python's recursion limit."""
    page = lambda i: "<div>" * 3000 + f"<p>story {i}</p>" + "</div>" * 3000
    assert extracted(spark, [page(1), page(2), page(3)]) == ["story 1", "story 2", "story 3"]


def test_class_names_hide_no_part_of_an_article(spark):
    page = lambda i: (f'<body><header>Site {i}</header><article><header><h1>T{i}</h1></header><h2 class="post-header">Sub</h2>'
                      f'<p>It costs <a class="share-price">12.50</a></p><p class="ad">Buy {i}</p><div class="comments-list">c{i}</div>'
                      f'<footer>tags {i}</footer></article><h2 class="site-header">S{i}</h2></body>')
    assert extracted(spark, [page(1), page(2)]) == [f"T{i}\n\nSub\n\nIt costs 12.50" for i in (1, 2)]


def test_long_lists_are_aligned_like_short_ones(monkeypatch):
    """Whatever their length, lists of children are matched as the plain table says; a
    row put in front does not shift the others."""
    rnd = random.Random(5)

    def tree(depth):
        return [rnd.choice("abc"), *[tree(depth - 1) if depth and rnd.random() < 0.6 else "text" for _ in range(rnd.randrange(5))]]

    pairs = [(["r", *[tree(2) for _ in range(9)]], ["r", *[tree(2) for _ in range(7)]]) for _ in range(40)]
    short = [main_text.align(a, b, {}) for a, b in pairs]
    monkeypatch.setattr(main_text, "FEW_PAIRS", 0)
    assert [main_text.align(a, b, {}) for a, b in pairs] == short
    monkeypatch.undo()
    rows = [["li", ["b", f"name {i}"], f"value {i}"] for i in range(1500)]
    size, matched = main_text.align(["ul", *rows], ["ul", ["p", "new"], *rows], {})
    assert size == 1 + 4 * len(rows) and all(x is y for x, y in matched) and len(matched) == len(rows)
