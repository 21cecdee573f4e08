"""URL filter, main-text extraction and vector search."""

import random
import time
from fnmatch import fnmatchcase

import pyarrow as pa
import pytest

from roadwatch.llm import vector_search
from roadwatch.llm.html_extract import extract_main_text, learn_tag_weights, main_text, tag_weights
from roadwatch.llm.url_filter import GlobAutomaton, judge_urls
from roadwatch.llm.vector_search import SparseRows, block_scores, exact_top_k


def test_automaton_equals_glob_matching():
    rng = random.Random(3)
    word = lambda n, letters: "".join(rng.choice(letters) for _ in range(rng.randrange(n)))
    patterns = tuple(word(12, "ab*?") for _ in range(60)) + ("*", "", "a" * 70 + "*b", "*" + "ab" * 40)
    texts = [word(14, "ab") for _ in range(200)] + ["", "a" * 70 + "xxb", "b" + "ab" * 40]
    found = GlobAutomaton(patterns).matches([t.encode() for t in texts])
    assert found.tolist() == [[fnmatchcase(t, p) for p in patterns] for t in texts]


def test_url_verdicts(spark):
    urls = {
        "HTTP://WWW.Example.ORG/es/1?x=/en/1": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://a.com?q=/de/": ("a.com", "", None, "allow"),
        "http://a.com/x.org/de/#://b.com/de/": ("a.com", "/x.org/de/", None, "allow"),
        "http://spam-farm.net/": ("spam-farm.net", "/", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, judged int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(pages.where("false")).count() == 0


def test_unwanted_hosts_by_category(spark):
    # Made-up hosts, but for some harmless ones whose names hold an unwanted word.
    unwanted = ("free-bets.example.net", "www.best-betting.info", "play-poker.net", "lucky.casino", "adult-videos.net", "x.sex-chat.info",
                "hotporn.net", "buy-cialis.net", "canadian-pharmacy-24.info", "slim-pills.net", "ads.news.net", "x.doubleclick.net",
                "payday-loans-now.info", "spamlinks.net")
    harmless = ("www.bet.net", "alphabet.net", "tibet-travel.net", "spokers.net", "essex.ac.uk", "middlesex.edu", "adult-education.net",
                "young-adult-books.net", "adulthood.net", "specialist-care.net", "socialist.net", "pharmacy.college.edu", "loads.net",
                "downloads-server.net", "parcel-tracking.net", "www.spamhaus.net", "pornichet.fr", "time-slots.net", "milford.nz")
    pages = spark.createDataFrame([(f"https://{host}/casino-porn-ads.html",) for host in unwanted + harmless], "url string")
    got = {r.host: (r.rule, r.verdict) for r in judge_urls(pages, id_col="url").collect()}
    assert got == {h: (None, "block") for h in unwanted} | {h: (None, "allow") for h in harmless}


def test_main_text_of_pages(spark):
    marked = ("<html><head><title>t</title><script>if (a</p>b) x</script></head><body><nav><a href=/>Home page</a></nav>"
              "<div class='ad'>Buy this</div><article><h1>A &amp; B</h1><p>First  <b>bold</b>\ntext<br>here.<p>Second one."
              "</article><section id=comments><p>Great read, thanks for posting all of this here</section><footer>&copy; us</footer></body>")
    text = "A & B\nFirst bold text here.\nSecond one."
    plain = marked.replace("<article>", "<div>").replace("</article>", "</div>")
    pages = spark.createDataFrame([(1, marked), (2, plain), (3, None), (4, ""), (5, "<p"), (6, "just words"), (7, "<nav>x" * 99)],
                                  "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {1: text, 2: text, 3: "", 4: "", 5: "", 6: "just words", 7: ""}
    none = pages.where("false")
    assert extract_main_text(none).count() == 0 and learn_tag_weights(none)["p"] > learn_tag_weights(none)["nav"]


def test_main_text_in_nested_blocks(spark):
    # Made-up pages whose article has blocks of its own, marked and not.
    text = "A title of six words here\n" + "\n".join(f"Paragraph {i} " + "says a little more " * 4 + "." for i in range(3))
    blocks = "".join(f"<div class=text><div>{line}</div></div>" for line in text.split("\n")[1:])
    body = f"<h1>A title of six words here</h1>{blocks}"
    links = "<div><a href=/>Home</a> <a href=/b>About</a></div>"
    pages = spark.createDataFrame(
        [(1, f"<body>{links}<div>{'Other news of today. ' * 8}</div><article>{body}</article><div>All rights</div></body>"),
         (2, f"<body>{links}<div id=content>{body}</div><div>All rights</div></body>")], "page_id long, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {1: text, 2: text}


def test_main_text_in_elements_named_like_asides(spark):
    # Made-up pages; the names are common in page templates.
    story = "".join(f"<p>Paragraph {i} {'says a little more ' * 4}.</p>" for i in range(3))
    text = "\n".join(["A title here", *(f"Paragraph {i} " + "says a little more " * 4 + "." for i in range(3))])
    aside = "<div class='site-footer'>All rights</div><div id=sidebar>Other news of today</div><div class=cookie-banner>We use cookies</div>"
    title = "<div class='entry-header'><h1>A title here</h1></div>"
    pages = [
        f"<body><div class='layout has-sidebar'>{title}{story}{aside}</div></body>",
        f"<body><article>{title}{story}</article>{aside}</body>",
        f"<body><article><header><h1>A title here</h1></header>{story}<div class=share>Tell a friend</div></article>{aside}</body>",
        f"<body><div class=header><h1>A title here</h1>{story}</div>{aside}</body>",
        f"<body><form id=page><h1>A title here</h1>{story}{aside}</form></body>",
    ]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    assert {r.page_id: r.text for r in extract_main_text(rows).collect()} == dict.fromkeys(range(len(pages)), text)


@pytest.mark.parametrize("html, text", [
    ('<article>One <a href="x>two</a> three <p class="y">four</article>', "One two three\nfour"),
    ("<article>One <a title=it's>two</a> it's</article>", "One two it's"),
    ('<p title="a > b">One</p><p id="x"class="y">two</p>', "One\ntwo"),
    ("<article>One two</article><p class='cut", "One two"),
])
def test_broken_tags_leave_no_markup(html, text):
    assert main_text(html, tag_weights({})) == text


def test_long_comments_never_stay():
    # Made-up pages with far more comments than article.
    comments = "<p>Great read, thanks for posting all of this here.</p>" * 30
    weights = tag_weights({})
    for page in (f"<p>A short post.</p><div id=comments>{comments}</div>",
                 f"<article><p>A short post.</p></article><section class='post-comments'>{comments}</section>",
                 f"<article><p>A short post.</p></article><ol class=comment-list><article class=comment>{comments}</article></ol>"):
        assert main_text(page, weights) == "A short post."


@pytest.mark.parametrize("piece", ["<a ", '<a href="', "<a href='x\" ", "<a =", "<!--", "<", "<a>", "<div class=comments>", "<script>"])
def test_time_is_linear_in_hostile_pages(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)), tag_weights({}))
    assert time.process_time() - start < 20


def test_top_vectors_equal_full_comparison(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, 0.001]) for _ in range(6)]) for i in range(300)]
    rows += [(7, rows[7][1]), (400, None), (500, [1.0, None]), (600, [float("nan")]), (700, [float("inf")]), (None, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = [(i, [int(x * 1024 // 1) for x in v]) for i, v in rows[:301]]
    want = []
    for place, (i, v) in enumerate(whole):
        if i % 100 == 0 or i == 7:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j) for other, (j, w) in enumerate(whole) if other != place)
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scored[:10], 1)]
    got = exact_top_k(vectors, "vec_id % 100 = 0 OR vec_id = 7").select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert exact_top_k(vectors.where("vec_id < 3"), "vec_id = 0").count() == 2
    assert exact_top_k(vectors.where("false"), "true").count() == 0


def test_many_vectors_are_searched_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40, raising=False)
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(rng.choice([3, 8]))]) for i in range(200)]
    found = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 2 = 0", k=3)
    whole = [[int(x * 1024 // 1) for x in v] for _, v in rows]
    want = []
    for i in range(0, 200, 2):
        scored = sorted((-sum(a * b for a, b in zip(whole[i], w)), j) for j, w in enumerate(whole) if j != i)
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scored[:3], 1)]
    assert sorted(map(tuple, found.collect())) == want
    # The queries meet every vector, so together these copies outgrow any one machine.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("share, largest", [(0.05, 9), (0.6, 9), (1, 9), (0.3, 2 ** 30)])
def test_scores_of_sparse_and_full_vectors(share, largest):
    rng = random.Random(3)
    rows = [[rng.randint(-largest, largest) if rng.random() < share else 0 for _ in range(5)] for _ in range(600)]
    block = pa.table({"row_id": range(600), "id": range(600), "vector": pa.array(rows, pa.list_(pa.int64()))})
    queries = SparseRows(block.slice(0, 300))
    got = [row.tolist() for some in block_scores(queries, SparseRows(block)) for row in some]
    assert got == [[sum(a * b for a, b in zip(v, w)) for w in rows] for v in rows[:300]]
