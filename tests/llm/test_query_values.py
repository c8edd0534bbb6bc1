"""Columns of the text queries against plain Python, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from starloom.llm import queries

WORDS = "stone river Cloud ember willow harbor lantern meadow copper thistle é中".split()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    made = {3 * i: " ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for i in range(40)}
    return made | {200: made[3], 201: None, 202: "", 203: "x" + made[6] + made[9]}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{path}/documents.parquet")
    return path


def test_what_is_left_of_documents(spark, folder, texts):
    got = {r.doc_id: r for r in queries.repeated_passage_removal(spark, folder).collect()}
    assert got.keys() == texts.keys()
    seen = set()
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        passages = [data[j : j + 50] for j in range(len(data) - 49)]
        gone = {k for j, p in enumerate(passages) if p in seen for k in range(j, j + 50)}
        seen.update(passages)
        kept = bytes(c for j, c in enumerate(data) if j not in gone)
        spans = sum(j - 1 not in gone for j in gone)
        row = got[key]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(gone), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_edited_texts_of_fingerprints(spark, folder, texts):
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    keys = sorted(texts, reverse=True)
    for key, following in zip(keys, keys[1:] + keys[:1]):
        text, other = texts[key] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert got[key].n_chars == len(text)
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[key].near_edited <= 1 and 0 <= got[key].near_next <= 1
    assert got[200].fingerprint == got[3].fingerprint


def test_sizes_and_slots_of_shards(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    slots = {}
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(rows) == len(texts) and set(slots) <= set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_base_scores_of_texts(spark, folder, texts):
    lower = {k: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for k, t in texts.items()}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", t), None] for k, t in lower.items()}
    held_out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    counts = Counter(t for k in texts if not held_out[k] for t in tokens[k])
    total = sum(counts.values())
    for row in queries.text_likelihoods(spark, folder).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[row.doc_id], len(own), total)
        assert row.n_known == sum(counts[t] > 0 for t in own)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_spans_of_personal_data_by_kind(spark, tmp_path):
    # Addresses and numbers are made up for the test.
    mails = "write to ann@shop.example or bob@shop.example, card 4111 1111 1111 1111"
    numbers = "call +49 30 1234567 from 10.0.0.7"
    docs = [(1, mails), (2, numbers), (3, "no data"), (4, None)]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    counts = {k: (r.n_email, r.n_ip, r.n_card, r.n_phone) for k, r in got.items()}
    assert counts == {1: (2, 0, 1, 0), 2: (0, 1, 0, 1), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}
    base = "email:9:25,email:29:45,card:52:71"
    assert got[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
