"""Page and vector operators; all pages and vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from dinerank.llm import html_text
from dinerank.llm import nearest_vectors as nearest_vectors_module
from dinerank.llm.host_trust import UrlRule, judge_pages, spread
from dinerank.llm.html_text import extract_text, main_text
from dinerank.llm.nearest_vectors import best_tables, expected_work, nearest_vectors, neighbour_distance
from dinerank.llm.warc import archive_pages, payload_digest

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head>
<body class="page"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
%s<aside>Read also</aside><form><label>Mail</label><input></form>
<div id="comments"><p>First! A comment, with marks, and length enough to look like text.</p></div><footer>&copy; Us</footer></body></html>"""


def test_article_without_furniture():
    article = "<article><h1>A &amp; B</h1><p>One  two,\n three.<p><b>Four</b> five.<div class='ad'>Buy</div><p>End.</article>"
    assert main_text(PAGE % article) == "A & B\nOne two, three.\nFour five.\nEnd."


def test_content_without_article_element():
    text = "".join(f"<p>Sentence {i}, with a few words, and an end. It goes on for a while.</p>" for i in range(5))
    found = main_text(PAGE % f"<div class='text'><h2>Head</h2>{text}</div>").split("\n")
    assert found[0] == "Head" and len(found) == 6


def test_article_beside_teasers():
    text = "".join(f"<p>Sentence {i}, with a few words, and an end. It goes on for a while.</p>" for i in range(5))
    teasers = "".join(f"<article><h3>Other {i}</h3><p>Read on.</p></article>" for i in range(4))
    for page in (f"<div class='text'><h1>Head</h1>{text}</div><div>{teasers}</div>",
                 f"<main><div class='text'><h1>Head</h1>{text}</div>{teasers}</main>"):
        found = main_text(page).split("\n")
        assert len(found) == 6 and found[0] == "Head"


def test_names_of_the_layout_are_no_furniture():
    text = "".join(f"<p>Sentence {i}, with a few words, and an end. It goes on for a while.</p>" for i in range(5))
    for start, end in (("<div class='content has-sidebar'>", "</div>"), ("<div class='no-sidebar'>", "</div>"),
                       ("<article class='post comments-open'>", "</article>"), ("<form id='search'><div>", "</div></form>")):
        page = f"<body>{start}<h1>Head</h1>{text}<div class='comments-area'><p>First!</p></div>{end}<div class='site-footer'>Us</div>"
        found = main_text(page).split("\n")
        assert len(found) == 6 and found[0] == "Head"


def test_parts_of_the_article_are_kept():
    text = "".join(f"<p>Sentence {i}, with a few words, and an end. It goes on for a while.</p>" for i in range(5))
    own_title = main_text(PAGE % f"<div><h1>Head</h1><p>Short.</p></div><div>{text}</div>").split("\n")
    assert own_title[:2] == ["Head", "Short."] and len(own_title) == 7
    for name in ("id='related'", "class='search'"):
        found = main_text(PAGE % f"<article><h1>Head</h1>{text}<section {name}><h2>Related work</h2>{text}</section></article>")
        assert len(found.split("\n")) == 12
        links = "<ul><li>Other</li><li>More</li></ul>"
        assert "Other" not in main_text(PAGE % f"<article><h1>Head</h1>{text}<section {name}>{links}</section></article>")
    assert "x + 1" in main_text(PAGE % f"<article>{text}<p>Let <math><mi>x</mi> + <mn>1</mn></math> be.</p></article>")


def test_path_scores_choose_the_content(monkeypatch):
    page = PAGE % "<article><h1>Head</h1><p>One sentence, with a few words, and an end.</p></article>"
    assert main_text(page).split("\n")[0] == "Head"
    monkeypatch.setattr(html_text, "path_scores", lambda blocks: np.ones(len(blocks)))
    assert "Home" in main_text(page).split("\n")


def test_extracted_rows(spark):
    pages = spark.createDataFrame([(1, PAGE % "<main><p>A é.</main>", "x"), (1, None, "x"), (None, "", None)],
                                  "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, "", 0), (1, "A é.", 4), (None, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0


def test_odd_pages():
    assert [main_text(page) for page in (None, "", "<p>", "<!-- x", "<div><p>cut <a hre")] == ["", "", "", "", "cut"]


def test_archive_round_trip(spark):
    rows = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "x", None), (4, "y", ""), (5, "z", "long " * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in archive_pages(pages).collect()}
    payload = {i: (html or "").encode() for i, _, html in rows}
    refers = {1: 2, 3: 4}
    assert found == {i: (len(p), payload_digest(p), "revisit" if i in refers else "response", refers.get(i))
                     for i, p in payload.items()}
    assert archive_pages(pages.limit(0)).count() == 0


def test_trust_and_distrust_spread(spark):
    def link(*hosts):
        return "".join(f'<a class="x" href="https://{h}/p">l</a>' for h in hosts)

    rows = [(1, "http://good.org/a", link("friend.net")), (2, "http://friend.net/", ""), (3, "http://spam.biz/x", ""),
            (4, "http://farm.io/", link("spam.biz")), (5, "http://lone.io/", None), (6, None, None), (7, "nohost", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = (UrlRule("allow", "org", "/"), UrlRule("block", "good.org", "/b"), UrlRule("block", "spam.biz", "/"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, rules).collect()}
    assert found == {
        1: ("good.org", "/a", "org/", "allow"), 2: ("friend.net", "/", None, "allow"), 3: ("spam.biz", "/x", "spam.biz/", "block"),
        4: ("farm.io", "/", None, "block"), 5: ("lone.io", "/", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow")}


def test_scores_equal_plain_page_rank_along_a_chain(spark):
    hosts = [f"h{i}.net" for i in range(61)]
    edges = [(i, i + 1, 1) for i in range(60)] + [(3, 50, 2), (50, 3, 1), (7, 7, 1)]
    links = spark.createDataFrame([(hosts[a], hosts[b], n) for a, b, n in edges if a != b], "source string, target string, n long")
    seeds = spark.createDataFrame([(hosts[0], 0.75), (hosts[3], 0.25)], "host string, weight double")
    found = {r.host: r.score for r in spread(links, seeds, 0.85, 1e-9).collect()}
    ways = np.zeros((61, 61))
    for a, b, n in edges:
        ways[a, b] += n * (a != b)
    ways /= np.maximum(ways.sum(axis=1, keepdims=True), 1)
    start = np.zeros(61)
    start[[0, 3]] = 0.75, 0.25
    expected = np.linalg.solve(np.eye(61) - 0.85 * ways.T, 0.15 * start)
    assert np.allclose([found.get(host, 0.0) for host in hosts], expected, rtol=0, atol=1e-8)


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    rows = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">next</a>') for i in range(60)] + [(60, "http://h60.net/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = judge_pages(pages, (UrlRule("block", "h60.net", "/"),)).collect()
    assert {r.verdict for r in found} == {"block"}


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2010, []), (2020, [0.0] * 16), (2030, [float("nan")] * 16), (2040, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(df, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        far = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((np.arange(len(far)), far))[:10]
        hits += len(set(best) & set(group.vec_id))
        assert np.allclose(group.score, far[group.vec_id], rtol=0, atol=1e-12)
        assert list(group.sort_values("rank").score) == sorted(group.score)
    assert found.query_id.nunique() == 75 and len(found) == 750
    assert hits >= 0.9 * 750
    few = nearest_vectors(df.where("vec_id in (0, 1, 2, 2000)"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_clustered_vectors_are_found_with_little_work(spark, monkeypatch):
    # Cheap visits give this small table the fine buckets of a large one.
    monkeypatch.setattr(nearest_vectors_module, "VISIT_ROWS", 5)
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 32)) / np.sqrt(32)
    vectors = centres[random.integers(0, 40, 3000)] + 0.03 * random.normal(size=(3000, 32))
    hashes = best_tables(vectors[:2000], len(vectors), 10, 2, 0.97, 7)
    share, _ = expected_work(hashes, vectors[2000:2100], neighbour_distance(vectors[2000:2100], vectors[:2000], hashes.place))
    assert share < 0.1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(rows, F.col("vec_id") % 50 == 0).collect()
    exact = set()
    for i in range(0, 3000, 50):
        distances = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        exact |= {(i, int(j)) for j in np.argsort(distances) if j != i and distances[j] <= np.sort(distances)[10]}
    assert len(found) == 600 and len({(r.query_id, r.vec_id) for r in found} & exact) >= 0.9 * 600
