"""Page text and nearest neighbours on small made-up tables."""

import math
import random
import time

import numpy as np
import pytest

from satstream.llm import neighbours, page_text


def test_only_the_article_is_kept():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies, a lot.</div>
    <article><header><h1>The  title</h1><p>By someone</p></header><p>First &amp; best,
    <b>bold<br>text. More of it, and more.<p>Second paragraph, which is longer than the first. It goes on.<script>var a="</p>";</script>
    <div class="ad">Buy now!</div><form><input><label>Mail</label></form><section id="comments"><p>Nice post, thank you. Really.</p></section></article>
    <aside>Other things</aside><footer>&copy; me</footer></body></html>"""
    assert page_text.main_text(page) == "The title First & best, bold text. More of it, and more. Second paragraph, which is longer than the first. It goes on."


def test_paths_decide_where_no_article_is_marked():
    body = "".join(f"<div><p>Sentence {i} is long enough, with words, and ends here. So does this one.</p></div>" for i in range(4))
    page = f"<body><table><tr><td>a<td>b<td>c</table><h2>Head</h2>{body}<ul><li>x<li>y</ul>"
    text = page_text.main_text(page)
    assert text.startswith("Head Sentence 0") and text.endswith("So does this one.")


def test_short_parts_of_an_article_stay():
    long = "<p>" + "A sentence of the article that is about sixty characters long. " * 8 + "</p>"
    parts = "<h2>You need</h2><ul><li>2 eggs<li><b>flour</b></ul><table><tr><td>Energy<td>90 kJ</table><figure><img><figcaption>The dough</figcaption></figure>"
    menu = "<ul><li><a href='/'>Home</a><li><a href='/b'>Blog</a></ul>"
    for page in (f"<body>{menu}<article>{long}{parts}{long}</article>", f"<body>{menu}<div>{long}{parts}{menu}{long}</div><table><tr><td>x</table>"):
        text = page_text.main_text(page)
        assert "long. You need 2 eggs flour Energy 90 kJ The dough A sentence" in text
        assert text.startswith("A sentence") and text.endswith("long.") and "Blog" not in text


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "plain text", "x"), (4, "<p>open <b>ended", "x"), (5, "<" * 50, "x")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages, without=("html",)).collect()}
    assert (found[1], found[2], found[3], found[4]) == ("", "", "plain text", "open ended") and len(found) == 5
    assert page_text.extract_text(pages.where("page_id > 9")).count() == 0


def test_neighbours_are_nearly_all_found(spark):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]  # one vector many times
    bad = [(400, None), (401, [0.0] * 8), (402, [math.nan] + [1.0] * 7), (403, [math.inf] + [1.0] * 7), (404, [None] + [1.0] * 7), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").repartition(3)
    found = {}
    for r in neighbours.nearest(vectors, vectors["vec_id"] % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    assert set(found) == {i for i, _ in rows if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        vector = rows[query][1]
        best = sorted((math.dist(vector, v), i) for i, v in rows if i != query)[:10]
        hits += len({i for _, i in best} & {i for _, i in near.values()})
        assert all(math.isclose(score, math.dist(vector, rows[i][1]), abs_tol=1e-12) for score, i in near.values())
        assert sorted(near) == list(range(1, 11))
    assert hits >= 0.95 * 10 * len(found)
    assert [i for _, i in sorted(found[320].values())] == [7, *range(300, 309)]


def test_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest(vectors, vectors["vec_id"] == 0).collect()] == [(0, 1, 1, math.sqrt(5))]
    assert neighbours.nearest(vectors.where("vec_id > 5"), vectors["vec_id"] == 0).count() == 0


@pytest.mark.parametrize("size", [8, 10])
def test_neighbours_beyond_a_small_group(spark, size):
    chance = np.random.default_rng(size)
    points = np.repeat(chance.standard_normal((3000 // size, 16)), size, axis=0)
    points = points + 0.02 * chance.standard_normal(points.shape)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(points.tolist())], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(vectors, vectors["vec_id"] % 10 == 0).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query, near in found.items():
        far = ((points - points[query]) ** 2).sum(axis=1)
        far[query] = np.inf
        hits += len(set(near) & set(np.argsort(far)[:10].tolist()))
        assert len(near) == 10
    assert len(found) == len(range(0, len(points), 10)) and hits >= 9 * len(found)


def made_up_page(name, tag="div"):
    """A page whose elements have no telling tags; `name` makes their class names."""
    paragraph = "<p>The boat left the harbour early, before the wind rose. Nobody saw it go, and nobody asked.</p>"
    part = lambda what, text: f'<{tag} class="{name(what)}">{text}</{tag}>'
    return "<body>" + part("menu", "<a href='/'>Home</a> <a href='/b'>Blog</a>") + part("ad", "Buy now") + part("story", paragraph * 5) + part("footer", "All rights reserved") + "</body>"


def test_figures_decide_where_names_say_nothing():
    story = " ".join(["The boat left the harbour early, before the wind rose. Nobody saw it go, and nobody asked."] * 5)
    scrambled = made_up_page(lambda what: "x" + str(len(what)))
    assert page_text.main_text(scrambled) == page_text.main_text(made_up_page(str)) == story
    everything = page_text.main_text(scrambled, threshold=0)
    assert everything == f"Home Blog Buy now {story} All rights reserved"


@pytest.mark.parametrize("piece", ["<div>", "<a ", "<p><b>x</p></div>", "<div>x</span></i></section>"])
def test_time_grows_with_the_length_of_a_broken_page(piece):
    def seconds(count):
        start = time.process_time()
        page_text.main_text(piece * count)
        return time.process_time() - start

    seconds(100)
    assert seconds(32000) < 20 * max(seconds(4000), 0.02)  # eight times the length; squares would give 64
