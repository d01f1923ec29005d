"""Periodic runs against a brute-force search, on small made-up texts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlearn.llm.periodic_runs import collapse_runs, find_runs, lyndon_repeats


def runs_by_hand(words: list) -> list[tuple[int, int, int]]:
    def repeats(start: int, end: int, period: int) -> bool:
        return words[start : end - period] == words[start + period : end]

    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period) and not any(repeats(start, i, q) for q in range(1, period)):
                    found.append((start, i - start, period))
                start = i - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@st.composite
def texts(draw):
    """Words with stretches that repeat, some of them inside each other."""
    out = draw(st.lists(st.integers(0, 2), max_size=9))
    for _ in range(draw(st.integers(1, 4))):
        part = draw(st.lists(st.integers(0, 3), min_size=1, max_size=9))
        out += part * draw(st.integers(1, 9)) + part[: draw(st.integers(0, 8))]
        if draw(st.booleans()):
            out += out[-draw(st.integers(1, 40)) :] * draw(st.integers(1, 4))
    return out


@given(texts())
@settings(max_examples=500, deadline=None)
def test_runs_equal_a_search_of_all_periods(text):
    assert find_runs(np.array(text)) == runs_by_hand(text)


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_lyndon_repeats_are_longest_lyndon_words(text):
    kinds = sorted(set(text))
    text = [kinds.index(x) for x in text]
    longest = [max(k for k in range(1, len(text) - i + 1) if all(text[i : i + k] < text[i + j : i + k] for j in range(1, k))) for i in range(len(text))]
    found = {}
    for start, length, times in lyndon_repeats(text):
        assert [longest[start + k * length] for k in range(times)] == [length] * times
        assert text[start : start + length] * times == text[start : start + times * length]
        found |= {start + k * length: length for k in range(times - 1)}
    squares = {i: k for i, k in enumerate(longest) if text[i : i + k] == text[i + k : i + 2 * k] and longest[i + k] == k}
    assert found == squares


def some_texts() -> list[str | None]:
    rng = random.Random(2)
    plain = [f"w{i}" for i in range(60)]
    loop = lambda n, times, more=0: (part := rng.choices(plain, k=n)) * times + part[:more]
    texts = [[*rng.choices(plain, k=20), *loop(n, times, more), *rng.choices(plain, k=5)] for n, times, more in [(1, 24, 0), (1, 23, 0), (8, 3, 0), (8, 2, 7), (9, 3, 4), (40, 3, 39), (5, 30, 2)]]
    texts += [loop(3, 9) + loop(7, 4), loop(200, 5, 100), rng.choices(plain, k=5000), [*rng.choices(plain, k=3000), *loop(700, 4)]]
    spaces = [" ", "\n", "\t\t", " \r\n", "\v", "\f"]
    return [None, "", " \n ", "é", "x " * 30, *("".join(w + rng.choice(spaces) for w in t) for t in texts), " ".join("ab" * 12), "no break " * 25]


@pytest.mark.parametrize("parts", [1, 3])
def test_collapsed_texts_equal_those_made_by_hand(spark, parts):
    rows = [(i, text, "clash", i) for i, text in enumerate([*some_texts(), some_texts()[8]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(parts)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words = (text or "").replace(" ", "?").split()
        runs = runs_by_hand(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].n_words == len(words)
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed.replace(" ", "?") == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_an_empty_table_gives_none(spark):
    assert collapse_runs(spark.createDataFrame([], "text string"), keep=[]).collect() == []
