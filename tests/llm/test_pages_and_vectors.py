"""Operators on pages, URLs and vectors, on small made-up rows."""

import time

import numpy as np
import pytest

from feedlearn.llm.html_text import LABELLED_PAGES, TreeModel, looks, main_text, read_page, train_tree_model, extract_main_text
from feedlearn.llm.urls import judge_urls
from feedlearn.llm.vectors import link_vectors


def test_rules_fit_hosts_subdomains_and_paths(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("com", "/", "block"), ("com", "/", "allow")]
    urls = {
        "http://a.org/x/1": ("a.org/x/", "block"),
        "HTTPS://B.A.ORG/x/yes?x#y": ("a.org/x/y", "allow"),
        "http://ba.org/x/1": ("org/", "allow"),
        "http://a.org": (None, "allow"),
        "http://b.com/": ("com/", "block"),
        "a.com/": (None, "allow"),
        None: (None, "allow"),
        "": (None, "allow"),
    }
    rows = [(i, url, "clash") for i, url in enumerate([*urls, "http://a.org/x/1"])]
    got = judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, host string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        sweeps=3,
    ).collect()
    assert len(got) == len(rows)
    assert all((r.rule, r.verdict) == urls[r.url] for r in got)


def test_messages_give_the_marginals_of_all_labellings():
    page = read_page("<body><div class=menu><p>x</p></div><div><p>yes</p><ul><li>z</ul></div></body>")
    facts, rng = looks(page), np.random.default_rng(0)
    model = TreeModel(rng.normal(size=1 << 12), rng.normal(size=4))
    odds, _ = model.infer(page, facts)
    n, mass, ones = len(facts), 0.0, np.zeros(len(facts))
    for code in range(1 << n):
        y = [(code >> i) & 1 for i in range(n)]
        score = sum(model.weights[f].sum() * label for f, label in zip(facts, y, strict=True))
        score += sum(model.pair[2 * y[page.parent[i]] + y[i]] for i in range(1, n))
        mass += np.exp(score)
        ones += np.exp(score) * np.array(y)
    assert 1 / (1 + np.exp(-np.array(odds))) == pytest.approx(ones / mass)


def test_article_is_found_without_its_mark():
    model = train_tree_model([])
    text = main_text(LABELLED_PAGES[0].replace('role="main"', ""), model)
    assert text.startswith("A long day\nIt rained") and "cookie" not in text and "liked" not in text


@pytest.mark.parametrize(
    ("before", "text"),
    [
        ('<svg class="x"/>', ""),
        ("<svg><title/><path d='M0'/><g></svg>", ""),
        ("<div><button>Menu</div>", "Menu"),
        ("<button>Menu", "Menu"),
        ("<select><option>One<option>Two</select>", ""),
        ("<object><object>a</object>b</object>", ""),
        ("<script>'<p>'</script>", ""),
    ],
)
def test_only_closed_elements_hide_text(before, text):
    page = read_page(f"<body>{before}<article><p>Yes <button><a>Share</a></button>it is</p></article></body>")
    assert "".join(piece for _, piece, _ in page.pieces) == f"{text}Yes it is"
    assert page.linked == [0] * len(page.tag)


def test_pages_of_all_kinds_give_a_row(spark):
    html = "<nav><a href=/>No</a></nav><article><h1>A &amp; B</h1><p>one\n  two<script>'</p>'</script><p>3 &lt; 4</article>"
    rows = [(1, html), (2, None), (3, ""), (4, "<p"), (1, html)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got)[:2] == [(1, "A & B\none two\n3 < 4")] * 2
    assert len(got) == 5


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    near = [c + rng.normal(size=16) * 0.1 for c in centres for _ in range(5)]
    vectors = [v.tolist() for v in near] + [near[0].tolist()] * 3 + [None, [], [0.0] * 16, [float("nan")] * 16, [1.0], [None] * 16]
    rows = list(enumerate(vectors))
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = np.array(vectors[:203])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    first = np.arange(203)
    for _ in range(20):
        first = np.where(linked, first, 999).min(axis=1)
    for i in range(len(rows)):
        want = (int(linked[i].sum()) - 1, int(first[i])) if i < 203 else (0, i)
        assert (got[i].n_links, got[i].component_id) == want


def test_links_of_uneven_vectors_are_found_and_count_for_both_ends(spark):
    rng = np.random.default_rng(4)
    scale = np.arange(1, 65) ** -0.7
    centres = rng.normal(size=(1500, 64)) * scale
    x = np.repeat(centres, 2, axis=0)
    x[1::2] += rng.normal(size=(1500, 64)) * scale * 0.42
    got = link_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")).toArrow().sort_by("vec_id")
    x /= np.linalg.norm(x, axis=1)[:, None]
    wanted = (x @ x.T >= 0.9).sum(axis=1) - 1
    links, component = got.column("n_links").to_numpy(), got.column("component_id").to_numpy()
    assert (links <= wanted).all() and links.sum() >= 0.99 * wanted.sum() > 1000
    assert ((links > 0) == (np.bincount(component, minlength=len(x))[component] > 1)).all()


@pytest.mark.parametrize("probe_rows", [1, 2048])
def test_rare_links_of_uneven_vectors_are_found(spark, probe_rows):
    rng = np.random.default_rng(6)
    scale = np.arange(1, 385) ** -0.6
    x = rng.normal(size=(4000, 384)) * scale
    x[1:600:2] = x[0:600:2] + rng.normal(size=(300, 384)) * scale * 0.43
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    links = link_vectors(rows, probe_rows=probe_rows).toArrow().sort_by("vec_id").column("n_links").to_numpy()
    x /= np.linalg.norm(x, axis=1)[:, None]
    wanted = (x @ x.T >= 0.9).sum(axis=1) - 1
    assert (links <= wanted).all() and links.sum() >= 0.99 * wanted.sum() > 100


def test_no_vectors_give_no_rows(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []


def test_deep_pages_take_time_in_proportion():
    deep = "<div>" * 100_000 + "Yes" + "</section>" * 100_000
    started = time.monotonic()
    page = read_page(deep)
    assert len(page.tag) == 100_001 and page.pieces == [(100_000, "Yes", True)]
    assert time.monotonic() - started < 20
