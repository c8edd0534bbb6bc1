"""Language identification with interpolated Kneser-Ney character models.

One model per language is fitted on a bounded sample of labelled texts. Their n-gram
probabilities lie side by side in hash arrays sorted by key, so one search per character
serves every language. A text gets the language whose model needs the fewest nats per
character; a language is ``accepted`` only if that cross-entropy is one that texts of the
language reach, a limit calibrated on texts kept out of the fit.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import distinct_sample, map_text

ORDER = 4
#: Bounds of the training sample: texts and characters per language.
TEXTS_PER_LANGUAGE = 800
CHARS_PER_LANGUAGE = 1_500_000
#: Share of a language's own texts that the calibrated limit accepts.
ACCEPTED_SHARE = 0.995
#: Neighbouring characters share evidence, so a text counts as this many at most.
EVIDENCE_CHARS = 40
UNKNOWN = "und"

#: Letters with a higher number than this take two symbols.
WIDE = 1 << 15

_LOW = np.uint64(16)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _alphabet(letters: str) -> np.ndarray:
    """Number of every code point: 0 for non-letters, 1 for letters outside ``letters``."""
    table = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000).astype(np.uint32)
    for i, c in enumerate(letters):
        for form in {c, c.upper()}:
            if len(form) == 1:
                table[ord(form)] = i + 2
    return table


def _symbols(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts in a row, three boundaries before each, and where each starts."""
    lead = "\0" * (ORDER - 1)
    joined = "".join(lead + (t or "") for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(t or "") + ORDER - 1 for t in texts), np.int64, len(texts))
    starts = np.concatenate(([0], np.cumsum(lengths)))
    symbols = table[codes]
    # A run of non-letters is one boundary.
    keep = (symbols != 0) | (codes == 0)
    keep[1:] |= symbols[:-1] != 0
    places = np.concatenate(([0], np.cumsum(keep)))[starts]
    symbols = symbols[keep]
    wide = symbols >= WIDE
    if wide.any():
        begins = np.concatenate(([0], np.cumsum(1 + wide)))
        high, low = WIDE + symbols // WIDE, WIDE + symbols % WIDE
        symbols = np.repeat(np.where(wide, high, symbols), 1 + wide)
        symbols[begins[1:][wide] - 1] = low[wide]
        places = begins[places]
    return symbols.astype(np.uint16), places


def _grams(symbols: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each position from ``order - 1`` on, 16 bits a symbol."""
    n = len(symbols) - order + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(order):
        out = (out << _LOW) | symbols[i : i + n].astype(np.uint64)
    return out


def _suffix(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64((1 << (16 * (order - 1))) - 1)


class HashArray:
    """Values of n-grams in arrays sorted by a one-to-one hash of the n-gram."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        keys = grams * _SPREAD
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.values = np.concatenate((values[order], np.zeros((1, *values.shape[1:]), values.dtype)))
        bits = max(4, int(len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        edges = np.arange(1 << bits, dtype=np.uint64) << self.shift
        self.first = np.searchsorted(self.keys[:-1], edges).astype(np.int32)
        self.longest = int(np.diff(np.append(self.first, len(keys))).max(initial=0))

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = grams * _SPREAD
        at = self.first[keys >> self.shift]
        for _ in range(self.longest):
            behind = self.keys[at] < keys
            if not behind.any():
                break
            at = at + behind
        found = self.keys[at] == keys
        found &= at < len(self.keys) - 1
        return at, found


@dataclass
class Model:
    """Log probabilities and back-off weights by order; one column per language."""

    languages: list[str]
    letters: str
    probs: dict[int, HashArray]
    weights: dict[int, HashArray]
    limits: np.ndarray

    def log_prob(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        at, found = self.probs[order].find(grams)
        out = self.probs[order].values[at]
        if order > 1 and not found.all():
            missed = grams[~found]
            seen_at, seen = self.weights[order].find(missed >> _LOW)
            weight = np.where(seen[:, None], self.weights[order].values[seen_at], 0)
            out[~found] = weight + self.log_prob(_suffix(missed, order), order - 1)
        elif order == 1:
            out[~found] = np.log(1e-5)
        return out

    def cross_entropy(self, texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nats per symbol under each language, and the symbols, of each text."""
        symbols, starts = _symbols(texts, table)
        total = np.zeros((len(texts), len(self.languages)))
        counts = np.diff(starts) - (ORDER - 1)
        step = 1 << 19
        grams = _grams(symbols, ORDER)
        owner = np.repeat(np.arange(len(texts)), counts)
        inside = np.ones(len(symbols), bool)
        for gap in range(1, ORDER):  # the last starts of a text reach into the next one
            inside[starts[1:] - gap] = False
        grams = grams[inside[: len(grams)]]
        for i in range(0, len(grams), step):
            part, who = self.log_prob(grams[i : i + step]), owner[i : i + step]
            cuts = np.flatnonzero(np.diff(who, prepend=-1))
            total[who[cuts]] -= np.add.reduceat(part, cuts, axis=0, dtype=np.float64)
        return total / np.maximum(counts, 1)[:, None], counts


def fit_language(texts: list[str], letters: str) -> dict:
    """Interpolated Kneser-Ney tables of one language: grams, log probabilities, back-offs."""
    symbols, starts = _symbols(texts, _alphabet(letters))
    grams, counts = np.unique(_grams(symbols, ORDER), return_counts=True)
    levels = {ORDER: (grams, counts)}
    for order in range(ORDER - 1, 0, -1):  # lower orders count the distinct symbols before a gram
        levels[order] = np.unique(_suffix(levels[order + 1][0], order + 1), return_counts=True)
    out, lower = {}, None
    for order in range(1, ORDER + 1):
        grams, counts = levels[order]
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = min(0.95, max(0.1, once / max(once + 2 * twice, 1)))
        contexts, which = np.unique(grams >> _LOW, return_inverse=True)
        total = np.bincount(which, counts)
        weight = discount * np.bincount(which) / total
        if order == 1:
            below = np.full(len(grams), 1 / (len(letters) + 2))
        else:
            at = np.searchsorted(levels[order - 1][0], _suffix(grams, order))
            below = lower[at]
        lower = (counts - discount) / total[which] + weight[which] * below
        out[order] = (grams, np.log(lower), contexts, np.log(weight))
    return out


def _combine(languages: list[str], letters: str, fitted: list[dict], limits: np.ndarray) -> Model:
    """One model of all languages: what a language never saw gets its backed-off value."""
    singles = [
        Model([name], letters, {o: HashArray(t[o][0], t[o][1][:, None]) for o in t}, {o: HashArray(t[o][2], t[o][3][:, None]) for o in t}, limits)
        for name, t in zip(languages, fitted)
    ]
    probs, weights = {}, {}
    for order in range(1, ORDER + 1):
        grams = np.unique(np.concatenate([t[order][0] for t in fitted]))
        values = np.concatenate([m.log_prob(grams, order) for m in singles], axis=1).astype(np.float32)
        probs[order] = HashArray(grams, values)
        contexts = np.unique(np.concatenate([t[order][2] for t in fitted]))
        columns = []
        for m in singles:
            at, found = m.weights[order].find(contexts)
            columns.append(np.where(found, m.weights[order].values[at, 0], 0))
        weights[order] = HashArray(contexts, np.stack(columns, axis=1).astype(np.float32))
    return Model(languages, letters, probs, weights, limits)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model | None:
    """Fit the models on a bounded sample of rows with a text and a language.

    Copies of a text count once. Each language is fitted in a task of its own; the driver
    gets the finished tables, whose size the sample bounds. None if no row has both a text
    and a language.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = distinct_sample(rows, "text", TEXTS_PER_LANGUAGE, ["lang"])
    so_far = F.sum(F.length("text")).over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text").rowsBetween(Window.unboundedPreceding, -1))
    sample = sample.withColumn("_before", F.coalesce(so_far, F.lit(0))).where(F.col("_before") < CHARS_PER_LANGUAGE).drop("_before")

    def fit_rows(shared: str):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            texts = sorted(rows["text"])
            kept_out = texts[::5] if len(texts) >= 10 else []
            fitted = fit_language([t for i, t in enumerate(texts) if i % 5 or not kept_out], shared)
            name = rows["lang"].iloc[0]
            alone = _combine([name], shared, [fitted], np.zeros(1))
            own, counts = alone.cross_entropy(kept_out or texts, _alphabet(shared))
            own = own[counts > 20, 0]
            limit = float(np.quantile(own, ACCEPTED_SHARE)) * 1.05 if len(own) else float("inf")
            return pd.DataFrame({"lang": [name], "tables": [pickle.dumps(fitted)], "limit": [limit]})

        return run

    characters = sample.select(F.explode(F.array_distinct(F.split(F.lower("text"), ""))).alias("c")).distinct()
    letters = "".join(sorted(r["c"] for r in characters.collect() if len(r["c"]) == 1 and r["c"].isalpha()))
    models = sample.groupBy("lang").applyInPandas(fit_rows(letters), "lang string, tables binary, limit double").collect()
    if not models:
        return None
    models.sort(key=lambda r: r["lang"])
    return _combine([r["lang"] for r in models], letters, [pickle.loads(r["tables"]) for r in models], np.array([r["limit"] for r in models]))


def identify(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``accepted``.

    A text that is null or has no letter gets ``und`` with score 0, as does every text
    when there is no model. Whole texts are read, whatever their length.
    """
    def start():
        table = _alphabet(model.letters) if model else None

        def work(texts):
            if model is None:
                return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts), bool)
            nats, counts = model.cross_entropy(texts, table)
            best = nats.argmin(axis=1)
            least = nats[np.arange(len(texts)), best]
            odds = np.exp(-(nats - least[:, None]) * np.minimum(counts, EVIDENCE_CHARS)[:, None])
            letters = np.fromiter((t is not None and any(map(str.isalpha, t)) for t in texts), bool, len(texts))
            names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            return names, np.where(letters, 1 / odds.sum(axis=1), 0.0), np.where(letters, least, 0.0), letters & (least <= model.limits[best])

        return work

    fields = {"lang_pred": "string", "score": "double", "cross_entropy": "double", "accepted": "boolean"}
    return map_text(docs, fields, start, text)
