"""The Jaccard join against a comparison of all documents with all."""

from __future__ import annotations

import random
import re

import pytest

from starloom.llm import jaccard_regions


def plain(rows, width, percent):
    """Components over all pairs of shingle sets."""
    sets = []
    for _, text in rows:
        words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
        span = min(width, len(words))
        sets.append({tuple(words[i : i + span]) for i in range(len(words) - span + 1)} if words else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and rows[i][0] is not None and rows[j][0] is not None and 100 * len(a & b) >= percent * len(a | b):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    least = lambda p: min((k for (k, _), q in zip(rows, part) if q == p and k is not None), default=None)
    return sorted(((k, len(s), least(p)) for (k, _), s, p in zip(rows, sets, part)), key=str)


def joined(spark, rows, **options):
    schema = f"doc_id {'string' if isinstance(rows[0][0], str) else 'bigint'}, text string, set string, front int"
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], schema).repartition(4)
    return sorted(map(tuple, jaccard_regions.join_close_documents(docs, **options).collect()), key=str)


def edited(rng, words, share):
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in words)


@pytest.fixture(scope="module")
def rows():
    """Families of edited copies, chains of edits, shared passages and odd texts; made up for the test."""
    rng = random.Random(2)
    invent = lambda n: [f"w{rng.randint(0, 900)}" for _ in range(n)]
    texts = []
    for size in (3, 40, 90):
        origin = invent(120)
        texts += [edited(rng, origin, rng.choice([0.0, 0.01, 0.02, 0.03, 0.05])) for _ in range(size)]
    step = invent(200)
    for _ in range(12):  # each close to the next one only
        texts.append(" ".join(step))
        step = step[9:] + invent(9)
    licence = " ".join(invent(60))
    texts += [licence + " " + " ".join(invent(rng.choice([5, 12, 30, 80]))) for _ in range(60)]
    texts += [" ".join(invent(n)) for n in (1, 2, 4, 5, 6, 7, 3000)]
    texts += [None, "", " \t\n", "Word", "word", "WORD word", "É é", "é é", texts[0], texts[0].upper(), "a a a a a a a a", "a a a a a"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width,percent", [(5, 80), (2, 50), (3, 100)])
def test_equals_all_pairs(spark, rows, width, percent):
    assert joined(spark, rows, width=width, percent=percent) == plain(rows, width, percent)


def test_text_keys_repeated_keys_and_rows_without_key(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [("k2", a), ("k1", a), ("k2", b), ("k9", b), (None, a), (None, None), ("k5", None)]
    got = joined(spark, rows)
    assert got == sorted([("k2", 2, "k1"), ("k1", 2, "k1"), ("k2", 2, "k2"), ("k9", 2, "k2"), (None, 2, None), (None, 0, None), ("k5", 0, "k5")], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard_regions.join_close_documents(docs).collect() == []
