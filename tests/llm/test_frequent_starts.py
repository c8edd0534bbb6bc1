"""Starts of passages are counted in all texts."""

from __future__ import annotations

import random

import numpy as np

from starloom.llm.repeated_passages import BUCKET_BITS, frequent_starts, hashed_starts


def test_start_frequent_in_one_text_only(spark):
    rng = random.Random(4)
    line = b"a common line of sixty letters that comes again and again..."
    texts = [(i, bytearray(rng.randbytes(2_000))) for i in range(20)] + [(20, bytearray(line * 500))]
    frequent = frequent_starts(spark.createDataFrame(texts, "row bigint, text binary"))
    buckets = hashed_starts(line * 2, len(line)) >> np.uint64(64 - BUCKET_BITS)
    assert frequent[buckets.astype(np.int64)].all()
    assert frequent.sum() <= len(line)
