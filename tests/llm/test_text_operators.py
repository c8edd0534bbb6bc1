"""Text operators against plain Python versions, on small rows made up here."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import (
    batches, decontaminate, fingerprints, language_id, markov_model, near_duplicates, packing,
    personal_data, quality, repeated_passages, sharding,
)

SCHEMA = "doc_id bigint, text string, score string, shard string, spans string, items string"


def sentence(rng, n):
    return " ".join(rng.choice("stone river cloud ember willow harbor lantern meadow copper thistle".split()) + str(rng.randint(0, 9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, edits, shared passages, null, empty and very long texts; made up for the test."""
    rng = random.Random(4)
    base = [sentence(rng, 60) for _ in range(8)]
    edited = base[0].split()
    edited[30] = "changed"
    return [
        *base, base[0], " ".join(edited), base[1][:200] + " " + sentence(rng, 30), None, "", "  \n ", "word",
        sentence(rng, 6000), "ééé " * 40 + base[2][100:], "aaaa" * 100, "aaaa" * 90,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns that have the names of results."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_passages(spark, docs, empty, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    items = [("a", " ".join(texts[3].split()[5:25])), ("b", "WORD"), ("c", None), (None, texts[4][:150]), ("d", " ".join(texts[3].split()[20:40]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(item)
    for block_bytes in (1 << 20, 200):  # in one pass, and in several
        found = decontaminate.find_benchmark_passages(docs, benchmark, block_bytes=block_bytes)
        for r in found.select("doc_id", "n_words", decontaminate.words_hit().alias("hit"), "items").collect():
            w, hit, held = words(texts[r.doc_id]), set(), set()
            for window, owners in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        held |= owners - {None}
            assert (r.n_words, r.hit, r["items"]) == (len(w), len(hit), sorted(held))
    assert decontaminate.find_benchmark_passages(empty, benchmark).count() == 0


def linked(texts, width=5, percent=80):
    """Shingle sets, and the smallest index reachable from each text, by comparing all pairs."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


def test_near_duplicates(docs, empty, texts):
    sets, group = linked(texts)
    got = {r.doc_id: r for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.where("doc_id < 3")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert near_duplicates.link_near_duplicates(empty).count() == 0


def test_removing_near_duplicates_does_not_shuffle_texts(docs, spark, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_duplicates.drop_near_duplicates(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_near_duplicates_among_many_edited_copies(spark):
    """Copies of one text, made up here, with up to 12 edits: some stay linked, some only with each other."""
    rng = random.Random(9)
    origin = sentence(rng, 150).split()
    copies = []
    for i in range(240):
        words = list(copies[-1].split() if i % 8 == 7 else origin)
        for at in rng.sample(range(150), 1 if i % 8 == 7 else rng.randint(1, 12)):
            words[at] = sentence(rng, 1)
        copies.append(" ".join(words))
    group = linked(copies, width=4)[1]
    assert 20 < len(set(group)) < 220 and any(group.count(g) in (2, 3) for g in set(group))
    rows = spark.createDataFrame(list(enumerate(copies)), "doc_id bigint, text string")
    got = dict(near_duplicates.link_near_duplicates(rows, width=4).select("doc_id", "component_id").collect())
    assert [got[i] for i in range(len(copies))] == group


def test_repeated_passages(docs, empty, texts):
    seen = set()
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = bytearray(len(data))
        own = {data[j : j + 50] for j in range(len(data) - 49)}
        for j in range(len(data) - 49):
            if data[j : j + 50] in seen:
                removed[j : j + 50] = b"\1" * 50
        seen |= own
        assert bytes(got[i].kept_bytes) == bytes(c for c, r in zip(data, removed) if not r), i
        assert got[i].span_starts == [m.start() for m in re.finditer(b"\1+", bytes(removed))]
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("seed", range(12))
def test_passage_family_in_any_order(seed):
    """Periodic texts with zero bytes, batches out of order, any choice of frequent starts."""
    rng = random.Random(seed)
    pool = [bytes(rng.choice(b"ab\0c") for _ in range(rng.randint(30, 200))) for _ in range(6)]
    texts = [b"".join(rng.choice(pool)[rng.randint(0, 20) :] for _ in range(rng.randint(0, 5))) + b"a" * rng.choice([0, 70]) for _ in range(12)]
    frequent = np.random.default_rng(seed).random(1 << repeated_passages.BUCKET_BITS) < seed / 11
    family, left = repeated_passages.LogarithmicFamily(), []
    order = rng.sample(range(12), 12)
    for i in range(0, 12, 3):
        some = np.array(order[i : i + 3])
        chosen = [texts[d] for d in some]
        whose, places, _ = repeated_passages.sampled(chosen, frequent)
        for batch in repeated_passages.suffixes(some, some, chosen, [places[whose == j] for j in range(3)]):
            left += family.add(batch)
    removed = [bytearray(len(t)) for t in texts]
    for samples in [*left, *family.close()]:
        for row, span in zip(*samples.spans()):
            start, end = int(span) >> 32, int(span) & 0xFFFFFFFF
            removed[row][start:end] = b"\1" * (end - start)
    seen = set()
    for text, got in zip(texts, removed):
        passages = [text[j : j + 50] for j in range(len(text) - 49)]
        want = bytearray(len(text))
        for j in (j for j, p in enumerate(passages) if p in seen):
            want[j : j + 50] = b"\1" * 50
        seen.update(passages)
        assert got == want


def test_packing_places_every_token_once(docs, empty, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, with_ids=True).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY
    assert packing.pack(empty, path).count() == 0


def test_added_tokens_within_a_text_have_their_own_id():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    # Texts made up for the test.
    for text in ("a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>\n y  <|endoftext|>  z ", "<|endoftext", "a  b <|endoftext|>"):
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]


def test_packing_plan_is_tight():
    rng = random.Random(2)
    counts = {rng.randint(1, 2048): rng.randint(1, 50) for _ in range(300)}
    runs, sequences = packing.plan(dict(counts))
    placed = {n: sum(r[4] for r in runs if r[0] == n) for n in counts}
    assert placed == counts
    assert sequences <= 1.1 * sum(n * c for n, c in counts.items()) / 2048


def test_shards_are_even_and_numbered(spark, docs, empty):
    rng = random.Random(1)
    rows = [(i, "same" * 50 if i % 3 == 0 else sentence(rng, 40)) for i in range(3000)]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id bigint, text string"), 8).collect()
    sizes = [sum(len(r.text) + 1 for r in got if r.shard == s) for s in range(8)]
    assert max(sizes) < 1.05 * min(sizes)
    for s in range(8):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(docs).count() == docs.count()
    assert sharding.shard_by_bytes(empty).count() == 0


def test_fingerprints_agree_for_equal_texts(docs, texts):
    words = fingerprints.lexicon(docs)
    rows = {r.doc_id: r for r in fingerprints.fingerprint(docs, ["doc_id"], "text", words).collect()}
    assert len(rows) == len(texts) and rows[0].codes == rows[8].codes and rows[0].codes != rows[1].codes


def test_texts_without_common_terms_have_fingerprints_of_their_own(spark):
    texts = [f"river stone {i}" for i in range(4)] + ["That it.", "That it.", "Unseen", "", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").fillna("")
    words = fingerprints.lexicon(rows.where("doc_id < 4"))
    codes = [r.codes for r in fingerprints.fingerprint(rows, ["doc_id"], "text", words).orderBy("doc_id").collect()]
    assert codes[4] == codes[5] and codes[7] == codes[8] == codes[9]
    pairs = spark.createDataFrame([(codes[a], codes[b]) for a, b in ((4, 6), (4, 7), (6, 7))], "a array<int>, b array<int>")
    assert all(r[0] < 0.1 for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())


def test_messages_settle_along_many_neighbours(spark):
    """Probabilities in a long row of numbers equal those of exact recursions."""
    text = "+1 407 555 0199, " + " ".join(str(10 + i) for i in range(60))
    rows = spark.createDataFrame([(1, text), (2, "call +44 20 7946 0018 or 77 88")], "doc_id bigint, text string")
    field = personal_data.fit(rows)
    tokens = personal_data.tokens_of(text, personal_data.certain_spans(text))
    assert len(tokens.skip) == 0
    n, states = len(tokens.places), len(personal_data.KINDS) + 1
    own = np.array([np.eye(states)[label] + 1e-9 if label else field.shapes[s] for s, label in zip(tokens.shapes, tokens.labels)])
    linked = {b for _, b in tokens.chain.tolist()}
    ahead, back = [own[0]], [np.ones(states)]
    for i in range(1, n):
        ahead.append(own[i] * (ahead[-1] @ field.chain if i in linked else ahead[-1].sum()))
        ahead[-1] = ahead[-1] / ahead[-1].sum()
    for i in range(n - 1, 0, -1):
        back.append(field.chain @ (own[i] * back[-1]) if i in linked else np.ones(states))
        back[-1] = back[-1] / back[-1].sum()
    exact = np.array(ahead) * np.array(back[::-1])
    exact /= exact.sum(axis=1, keepdims=True)
    assert np.allclose(field.probabilities([tokens])[0], exact, atol=0.01)


def test_letters_beyond_the_first_thousands_stay_apart():
    letters = "".join(chr(c) for c in range(0x110000) if chr(c).isalpha() and chr(c) == chr(c).lower())
    assert len(letters) > 100_000
    table = language_id._alphabet(letters)
    texts = [letters[-1] + "a", letters[-2] + "a", "ab", None]
    symbols, starts = language_id._symbols(texts, table)
    own = [symbols[a:b].tolist() for a, b in zip(starts, starts[1:])]
    assert own[0] != own[1] and [len(o) for o in own] == [6, 6, 5, 3]


def test_personal_data(docs, empty, spark):
    # Addresses and numbers made up for the test.
    text = "Ann ann.lee@mail.example.com or +1 (555) 555-0134, 10.0.0.7, 999.1.1.1; card 4111 1111 1111 1111 but not 4111 1111 1111 1112."
    assert personal_data.certain_spans(text) == [
        ("email", 4, 28), ("ip", 51, 59), ("card", 77, 96), ("phone", 32, 49),
    ]
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    assert {tuple(r.spans) for r in found.collect()} == {()}
    repeated = spark.createDataFrame([(1, "Call +1 (555) 555-0134 today. Again: 555-0134 is the number.")], "doc_id bigint, text string")
    field = personal_data.fit(repeated)
    assert personal_data.mask_personal_data(repeated, field).first().text == "Call <PHONE> today. Again: <PHONE> is the number."
    assert personal_data.mask_personal_data(empty, field).columns == empty.columns


def masked(field, *texts):
    """The texts with the found spans replaced by their kind."""
    out = []
    for text, spans in zip(texts, personal_data.all_spans(list(texts), field)[1]):
        for kind, start, end in sorted(spans, key=lambda s: -s[1]):
            text = text[:start] + f"<{kind.upper()}>" + text[end:]
        out.append(text)
    return out


def test_numbers_without_a_certain_span_in_their_text(spark):
    # Numbers made up for the test.
    rows = [(f"Call +1 ({200 + i}) 555-{1000 + i} before {1990 + i % 30}, rated {i % 9} of 10.",) for i in range(200)]
    field = personal_data.fit(spark.createDataFrame(rows, "text string"))
    assert masked(field, "Call 555-0134.", "Ask (407) 555-7710 now", "In 1999 we sold 12 (+1).") == ["Call <PHONE>.", "Ask <PHONE> now", "In 1999 we sold 12 (+1)."]


def test_repeats_are_found_however_large_the_sample(spark):
    # Numbers made up for the test.
    text = "Call +15550100123 today. Again: 15550100123, and 15550100123."
    for others in (1, 1000):
        rows = [(text,)] + [(f"Part {20000000000 + i} is out.",) for i in range(others)]
        field = personal_data.fit(spark.createDataFrame(rows, "text string"))
        assert masked(field, text) == ["Call <PHONE> today. Again: <PHONE>, and <PHONE>."]


def test_repeats_written_in_other_groups_of_digits(spark):
    # Numbers made up for the test.
    rows = [("Call +1 (407) 555-7710.",)] + [(f"In {1900 + i % 120} there were {i} and {i % 900 + 100}, ({i % 900 + 100}) or 555-{1000 + i}",) for i in range(1000)]
    field = personal_data.fit(spark.createDataFrame(rows, "text string"))
    for form in ("407 555 7710", "(407) 555-7710", "4075557710", "555 7710"):
        assert masked(field, f"Call +1 (407) 555-7710 or {form} today, 120 times.") == ["Call <PHONE> or <PHONE> today, 120 times."]


def test_languages_and_quality_on_held_out_texts(spark, docs, empty):
    rng = random.Random(9)
    kinds = {"xx": ["lo", "mi", "ra"], "yy": ["sch", "ung", "tz"]}
    make = lambda lang: " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(30))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["xx", "yy"] * 60)] + [(999, "123 ...", None), (998, None, "xx")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit(table.where("doc_id < 80"))
    for r in language_id.identify(table, model).where("doc_id >= 80").collect():
        assert r.lang_pred == (r.lang if r.doc_id < 900 else "und")
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit(empty.withColumn("lang", F.lit("a")))).collect()} == {"und"}

    poor = table.where("doc_id < 120").withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.upper("text")).otherwise(F.col("text")))
    labels = poor.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    fitted = quality.fit(poor, labels.where("doc_id < 80"))
    for r in quality.score_quality(poor, fitted).where("doc_id >= 80").collect():
        assert (r.score >= 0.5) == (r.doc_id % 4 != 0)
    assert quality.fit(empty, labels) is None
    assert quality.score_quality(docs, fitted).count() == docs.count()


def test_forward_recursion_sums_over_all_state_paths():
    from itertools import product

    rng = np.random.default_rng(0)
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(shape))
    model = markov_model.Markov(share(2, 3), share(3, 3), share(3, 5))
    sequences = [np.array(s) for s in ([0, 4, 2, 2], [1], [3, 3])]
    for sequence, got in zip(sequences, markov_model.log_likelihoods(model, sequences)):
        total = 0
        for path in product(range(3), repeat=len(sequence)):
            chance = model.start[0][path[0]]
            for a, b in zip(path, path[1:]):
                chance *= model.move[a, b]
            total += chance * np.prod([model.emit[s, c] for s, c in zip(path, sequence)])
        assert np.isclose(got, np.log(total))


def test_expected_counts_of_long_texts():
    """Against the textbook recursions over each whole sequence, one token at a time."""
    rng = np.random.default_rng(4)
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(shape) ** 4)
    n = markov_model.STATES
    model = markov_model.Markov(share(1, n), share(n, n), share(n, 6))
    lengths = np.array([1, 256, 257, 3, 512, 1100, 513, 700])
    sequences = [rng.integers(0, 6, k) for k in lengths]
    start, move, emit = np.zeros(n), np.zeros((n, n)), np.zeros((n, 6))
    for own in sequences:
        ahead = [model.start[0].astype(np.longdouble) * model.emit[:, own[0]]]
        for c in own[1:]:
            ahead.append(ahead[-1] @ model.move * model.emit[:, c])
        back = [np.ones(n, np.longdouble)]
        for c in own[:0:-1]:
            back.append(model.move @ (model.emit[:, c] * back[-1]))
        back.reverse()
        total = ahead[-1].sum()
        for t, c in enumerate(own):
            emit[:, c] += ahead[t] * back[t] / total
            if t:
                move += np.outer(ahead[t - 1], model.emit[:, c] * back[t]) * model.move / total
        start += ahead[0] * back[0] / total
    got = markov_model.expected_counts(model, np.concatenate(sequences), lengths)
    assert np.allclose(got[0][0], start) and np.allclose(got[1], move) and np.allclose(got[2], emit)


def test_samples_of_texts_hold_each_text_once(spark):
    rows = [(f"text {i}", "a") for i in range(300)] + [(f"copied {i}", "a") for i in range(8) for _ in range(400)] + [("text 1", "b")]
    table = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    got = [tuple(r) for r in batches.distinct_sample(table, "text", 100, ["lang"]).collect()]
    assert len(set(got)) == len(got) == 101 and ("text 1", "b") in got
    everything = batches.distinct_sample(table, "text", 1000).collect()
    assert sorted(r.text for r in everything) == sorted({t for t, _ in rows})


def test_languages_are_fitted_on_distinct_texts(spark, monkeypatch):
    rng = random.Random(3)
    words = {"xx": ["lo", "mi", "ra"], "yy": ["sch", "ung", "tz"]}
    rows = [("".join(rng.choices(words[lang], k=60)), lang) for lang in words for _ in range(30)]
    table = spark.createDataFrame(rows, "text string, lang string")
    copied = table.union(spark.createDataFrame(rows[:3] * 500, table.schema))
    monkeypatch.setattr(language_id, "TEXTS_PER_LANGUAGE", 20)
    models = [language_id.fit(t) for t in (table, copied)]
    for order in range(1, language_id.ORDER + 1):
        assert np.array_equal(*(m.probs[order].values for m in models))


def test_every_training_step_counts_all_texts(spark):
    rng = random.Random(6)
    texts = [sentence(rng, rng.randint(1, 150)) for _ in range(60)]
    scores = []
    for first in (0, 1000):  # which id a text has changes nothing
        rows = spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
        scores.append([r.score for r in markov_model.score_texts(rows, F.lit(True)).orderBy("doc_id").collect()])
    assert np.allclose(*scores, atol=1e-3)

    vocabulary = markov_model.summarize(markov_model.count_words(rows))
    codes = markov_model.Codes(vocabulary)
    sequences = [np.array([codes[w][0] for w in [*t.encode().split(), markov_model.END]]) for t in texts]
    model = markov_model.first_guess(vocabulary.class_counts)
    for _ in range(markov_model.STEPS):
        counts = markov_model.expected_counts(model, np.concatenate(sequences), np.array(list(map(len, sequences))))
        model = markov_model.Markov.of_counts(*counts, vocabulary.class_counts)
    trained = markov_model.train(rows, vocabulary)
    assert np.allclose(trained.move, model.move, atol=1e-3) and np.allclose(trained.emit, model.emit, atol=1e-3)


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(1)
    bags = [rng.random((n, 4)) for n in (1, 3, 2)]
    labels = np.array([1.0, 0.0, 1.0])
    model = quality.fit_bags(bags, labels, steps=1)
    x, starts = np.concatenate(bags), np.array([0, 1, 4])

    def loss():
        p = model.forward(x, starts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(x, starts, labels).items():
        place = (0,) * gradient.ndim
        before = model.weights[name][place]
        model.weights[name][place] = before + 1e-6
        up = loss()
        model.weights[name][place] = before - 1e-6
        assert np.isclose((up - loss()) / 2e-6, gradient[place], atol=1e-6), name
        model.weights[name][place] = before
