"""URL rules, page text and vector links on small made-up rows."""

from __future__ import annotations

import numpy as np

from scalehouse.llm import embedding_dedup, html_extract, url_filter


def test_url_rules_and_parts(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = [None, "no address", "http://A.Example.COM/en/1?q#x", "https://www.example.com/en/", "http://x.com", "http://casino-bonus.example/poker", "http://xexample.com/en/", "a://b?c://d.com/"]
    rows = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(rows, rules).collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[3] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert found[4][:3] == ("x.com", "", None)
    assert found[5][2:] == (None, "block")
    assert found[6][2:] == ("com/", "allow")
    assert found[7][:2] == ("b", "")


def test_article_text(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Menu</ul></nav><article><h1>Head &amp; line</h1>"
        "<p>One <b>two\n three<br><p>Four&nbsp;five<div class='comments'><p>First!</div><script>var a='<p>';</script></article><footer>&copy; me</footer>"
    )
    site = "<body><p>Welcome to the site</p><p>{}</p><p>Call us today</p></body>"
    rows = [(1, "http://a.example/x/1", page), (2, "http://b.example/n/1", site.format("Fresh news")), (3, "http://b.example/n/2", site.format("Other news")), (4, None, None), (5, "http://c.example/", ""), (6, "u", "plain < text")]
    found = {r.page_id: r.text for r in html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Head & line\nOne two three\nFour five", 2: "Fresh news", 3: "Other news", 4: "", 5: "", 6: "plain < text"}


def test_pages_with_an_article_are_compared_too(spark):
    """Made-up pages whose headline stands above the article, between lines that the site repeats."""
    page = "<body><p>Welcome to the site</p><h1>{}</h1><article><p>{}</p><p>Quoted by both</p></article><p>Call us today</p></body>"
    rows = [(1, "http://a.example/n/1", page.format("Flood", "The river rose")), (2, "http://a.example/n/2", page.format("Drought", "The river fell")), (3, "http://b.example/", page.format("Alone", "No other page"))]
    found = {r.page_id: r.text for r in html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "Flood\nThe river rose\nQuoted by both", 2: "Drought\nThe river fell\nQuoted by both", 3: "No other page\nQuoted by both"}


def test_copies_on_a_site_keep_their_text(spark):
    site = "<body><p>Welcome to the site</p>{}<p>Call us today</p></body>"
    story = [f"Part {k} of a long story about the river and its old bridge" for k in range(9)]
    near = [*story[:8], "Another ending"]
    tale = ["A short tale of two cats", "who lived in a boat"]
    texts = {1: story, 2: story, 3: near, 4: story, 5: tale}
    rows = [(k, f"http://a.example/n/{k}", site.format("".join(f"<p>{x}</p>" for x in lines))) for k, lines in texts.items()]
    rows += [(k, f"http://b.example/{k}", "<p>Only text</p>") for k in (6, 7)]
    found = {r.page_id: r.text for r in html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: "\n".join(lines) for k, lines in texts.items()} | {6: "Only text", 7: "Only text"}


def test_unshared_lines_are_what_the_common_subsequence_leaves():
    assert html_extract.unshared([1, 2, 3, 4], [1, 3, 4]) == [1]
    assert html_extract.unshared([1, 2], []) == [0, 1]
    assert html_extract.unshared([], [1]) == []


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    vectors = [*base, *(base[:30] + rng.normal(size=(30, 16)) * 0.17), *base[:10], *([base[0]] * 40)]
    rows = [(k, [float(x) for x in v], k % 2 if k < 60 else (k - 60) % 2) for k, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [], 1)]
    sound = [r for r in rows if r[0] < 900]
    x = np.array([r[1] for r in sound])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in sound])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(len(sound))
    for _ in sound:
        group = np.minimum(group, np.where(linked, group[None, :], len(sound)).min(axis=1))
    expected = {r[0]: (int(linked[k].sum()), int(group[k])) for k, r in enumerate(sound)} | {k: (0, k) for k in range(900, 906)}
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected


def test_links_within_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3_000, 64))
    vectors[::3] = vectors[0] + rng.normal(size=(1_000, 64)) * 0.12
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = x @ x.T >= 0.98
    np.fill_diagonal(linked, False)
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(rows).collect()}
    assert linked.sum() > 500_000
    assert [found[k].n_links for k in range(3_000)] == linked.sum(axis=1).tolist()
    assert {found[k].component_id for k in range(0, 3_000, 3)} == {0}


def test_only_the_article_decides_what_is_dropped():
    lines = html_extract.text_lines
    assert lines('<div class="layout with-sidebar"><article><p>Story</p></article><div class="sidebar">Links</div></div>') == ["Story"]
    assert lines('<form><div class="sidebar"><main><p>Story</p><form>Search</form></main></div></form>') == ["Story"]
    assert lines('<article><p>Story</p></article><article class="comment"><p>First!</p></article>') == ["Story"]
    assert lines('<article><p>Story</p></article><div id="comments"><article><p>First!</p></article></div>') == ["Story"]
    assert lines('<aside><article>Teaser</article></aside><article class="post">Story<p class="ad">Buy</p><p class="loading address">End</p></article>') == ["Story", "End"]
    assert lines('<p>Plain</p><div class="comments">First!</div>') == ["Plain"]


def test_long_pages_are_aligned_in_halves():
    pick = np.random.default_rng(3)
    for _ in range(40):
        a, b = (pick.integers(0, 6, pick.integers(0, 40)).tolist() for _ in "ab")
        whole, halved = html_extract.unshared(a, b), html_extract.unshared(a, b, table=20)
        kept = [a[k] for k in range(len(a)) if k not in set(halved)]
        rest = iter(b)
        assert len(whole) == len(halved) and all(x in rest for x in kept)


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_extract.extract_text(pages).collect() == url_filter.judge(pages, {"com/": "allow"}).collect() == []
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_links_within_large_groups_are_found(spark):
    """Recall and work on made-up vectors, a third of them in one loose group of near copies."""
    rng = np.random.default_rng(7)
    base = rng.normal(size=(2_000, 32))
    group = base[0] + rng.normal(size=(1_000, 32)) * 0.11 * np.linalg.norm(base[0]) / np.sqrt(32)
    vectors = np.concatenate([base, group, base[1:500] + rng.normal(size=(499, 32)) * 0.19])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert all(found[k] <= n for k, n in enumerate(links))
    assert links.sum() > 100_000 and sum(found.values()) >= 0.97 * links.sum()
    assert sum(found[k] for k in range(3_000, 3_499)) >= 0.97 * links[3_000:].sum() > 0
    # far fewer vectors meet than pairs exist
    described = embedding_dedup.describe(table.where("vec_id < 2000"), embedding_dedup.choose_pivots(table, 0.98))
    lists = described.selectExpr("explode(pivots) as pivot").groupBy("pivot").count()
    assert lists.selectExpr("sum(count * count)").first()[0] < 2_000**2 / 10
