"""Spelling groups against a comparison of all words with all."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starloom.llm import spelling


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def plain(texts, shortest, least, ratio):
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            form[w] = best if counts[best] >= ratio * counts[w] else None
    root = lambda w: root(form[w]) if form.get(w) else w
    return sorted((w, form.get(w) or "", root(w), counts[w], len(near[w]), counts.get(form.get(w)) or 0) for w in counts)


@pytest.mark.parametrize("shortest", [6, 3])
def test_equals_all_pairs(spark, shortest):
    # Invented words over few letters, so that many are one letter apart.
    rng = random.Random(shortest)
    words = ["".join(rng.choice("abé×") for _ in range(rng.randint(2, 8))) for _ in range(250)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "Aaaaaaa", "Éaaaaaa", "éaaaaaa", "harbour", "harbor", "x" * 5000, "x" * 5001]
    texts = [" ".join(rng.choices(words, weights=[1 + 400 // (i + 1) for i in range(len(words))], k=60)) for _ in range(120)]
    texts += [None, "", "12 ...", "harbour-harbour_harbor’harbour", texts[0], "中aaaaaa中", *[f"{'x' * 5000} {'x' * 5001}"] * 5]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, word string, n int").repartition(4)
    got = spelling.group_spellings(docs, shortest=shortest).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got) == plain(texts, shortest, 5, 5)
    assert any(r.form for r in got)


def test_forms_lead_to_one_root(spark):
    chain = {"lantern": 700, "lanterm": 130, "lantrm": 25, "lntrm": 5, "velvet": 5}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in chain.items()], "text string")
    got = {r.word: (r.form, r.root) for r in spelling.group_spellings(docs, shortest=5).collect()}
    assert got == {"lantern": (None, "lantern"), "lanterm": ("lantern", "lantern"), "lantrm": ("lanterm", "lantern"), "lntrm": ("lantrm", "lantern"), "velvet": (None, "velvet")}


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).collect() == []


def test_longer_grams_replace_frequent_ones():
    assert spelling.decompose("abcd", set(), 5) == (["\x01a", "ab", "bc", "cd", "d\x01"], 2)
    grams, changed = spelling.decompose("abcd", {"ab", "abc"}, 5)
    assert grams == ["\x01a", "abcd", "bc", "cd", "d\x01"] and changed == 3
