"""Lines that many documents have, against a brute-force version on small made-up rows."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from feedlearn.llm import repeated_lines
from feedlearn.llm.perfect_hash import PerfectHash
from feedlearn.llm.repeated_lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, kept string, lines string"


def some_texts() -> list[str | None]:
    rng = random.Random(3)
    shared = ["Terms and conditions apply here", "  Ünïcode büt löng enöugh \t", "exactly twenty chars", "nineteen characters", "é" * 19]
    lines = ["", " ", "\r", "short", *shared, *(s.upper() for s in shared), *(f"a line that only text {i} has" for i in range(30))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 12))) for _ in range(60)]
    return [None, "", "\n", "\n\n", shared[0], *texts, *texts[:4], "\n".join(rng.choices(lines, k=20_000)), shared[0] + "\n"]


def by_hand(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(list)
    for doc, text in rows:
        for k in {key(line) for line in (text or "").split("\n")} if doc is not None else ():
            holders[k].append(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines if doc is None or len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])
        ]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("frequent", [1 << 16, 8])
def test_equals_a_count_by_hand(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_lines, "_FREQUENT", frequent)  # few frequent lines: shards answer for most
    monkeypatch.setattr(repeated_lines, "_SHARD_ROWS", 100)
    rows = [*enumerate(some_texts()), (None, some_texts()[5]), (None, None), (7, some_texts()[9]), (7, some_texts()[7])]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA).repartition(3)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == by_hand(rows)


def test_an_empty_table_gives_none(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_perfect_hash_gives_each_key_its_own_slot(n):
    rng = np.random.default_rng(n)
    first, second = rng.integers(0, 50, n).astype(np.uint64), np.arange(n, dtype=np.uint64)
    made = PerfectHash.from_bytes(*PerfectHash.build(first, second).to_bytes())
    assert sorted(made.slots(first, second)) == list(range(n))
