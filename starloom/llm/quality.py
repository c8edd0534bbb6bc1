"""Score document quality with attention over passages.

Labels are known for documents, not passages. Every passage is encoded as a vector of
surface measures and a hidden layer; a gated attention unit learns how much each passage
weighs in its document, and the weighted sum is classified. One poor passage can thus
decide the score of a long document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import bounded_sample, map_text

PASSAGE_WORDS = 100
#: Labelled documents the model is fitted on, at most.
TRAINING_DOCUMENTS = 6000
HIDDEN = 16
STEPS = 400

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in STOPS)
OTHERS = bytes(range(128, 256))
MEASURES = 12


def measure(words: list[bytes]) -> tuple[float, ...]:
    """Surface measures of one passage."""
    joined = b" ".join(words)
    size, count = len(joined), len(words)
    share = [(size - len(joined.translate(None, kind))) / size for kind in (UPPER, DIGITS, STOPS, SYMBOLS, OTHERS)]
    lengths = list(map(len, words))
    pairs = len(set(zip(words, words[1:])))
    return (
        *share,
        len(set(words)) / count,
        pairs / max(count - 1, 1),
        size / count / 10,
        min(max(lengths), 100) / 20,
        lengths.count(1) / count,
        len(set(joined)) / 50,
        min(count / PASSAGE_WORDS, 1.0),
    )


def passages(text: bytes | None) -> list[tuple[float, ...]]:
    """Measures of every passage; a text without words is one passage of zeros."""
    words = (text or b"").split()
    return [measure(words[i : i + PASSAGE_WORDS]) for i in range(0, len(words), PASSAGE_WORDS)] or [(0.0,) * MEASURES]


@dataclass
class AttentionModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags of rows; ``starts`` has the first row of each bag."""
        w = self.weights
        sizes = np.diff(np.append(starts, len(x)))
        hidden = np.tanh(x @ w["encode"] + w["bias"])
        view = np.tanh(hidden @ w["view"])
        gate = 1 / (1 + np.exp(-(hidden @ w["gate"])))
        raw = (view * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, starts, axis=0)
        score = 1 / (1 + np.exp(-(pooled @ w["out"] + w["shift"])))
        return {"hidden": hidden, "view": view, "gate": gate, "attention": attention, "pooled": pooled, "score": score, "sizes": sizes}

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        bags = [passages(t) for t in texts]
        starts = np.cumsum([0, *map(len, bags)])[:-1]
        x = (np.array([p for b in bags for p in b]) - self.mean) / self.scale
        return self.forward(x, starts)["score"]

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, f = self.weights, self.forward(x, starts)
        error = (f["score"] - labels) / len(labels)
        spread = np.repeat(error, f["sizes"])
        # Attention gains from passages that lie beyond the pooled vector in the direction of the label.
        lead = ((f["hidden"] - np.repeat(f["pooled"], f["sizes"], axis=0)) @ w["out"]) * f["attention"] * spread
        both = lead[:, None] * w["attend"]
        to_view = both * f["gate"] * (1 - f["view"] ** 2)
        to_gate = both * f["view"] * f["gate"] * (1 - f["gate"])
        to_hidden = (spread * f["attention"])[:, None] * w["out"] + to_view @ w["view"].T + to_gate @ w["gate"].T
        to_hidden *= 1 - f["hidden"] ** 2
        return {
            "encode": x.T @ to_hidden,
            "bias": to_hidden.sum(axis=0),
            "view": f["hidden"].T @ to_view,
            "gate": f["hidden"].T @ to_gate,
            "attend": (f["view"] * f["gate"]).T @ lead,
            "out": f["pooled"].T @ error,
            "shift": error.sum(keepdims=True),
        }


def fit_bags(bags: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> AttentionModel:
    """Fit by Adam on all bags at once."""
    rng = np.random.default_rng(seed)
    starts = np.cumsum([0, *map(len, bags)])[:-1]
    x = np.concatenate(bags)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    shapes = {"encode": (x.shape[1], HIDDEN), "bias": HIDDEN, "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": HIDDEN, "out": HIDDEN, "shift": 1}
    model = AttentionModel(mean, scale, {k: rng.normal(0, 0.3, s) * (k not in ("bias", "shift")) for k, s in shapes.items()})
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        for k, g in model.gradients(x, starts, labels).items():
            g = g + 1e-4 * model.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            model.weights[k] = model.weights[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> AttentionModel | None:
    """Fit on at most TRAINING_DOCUMENTS labelled documents; None without any label.

    Rows with a null key or label are left out. A document with several labels counts
    once for each.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
    sample = bounded_sample(known, F.col("_key"), TRAINING_DOCUMENTS)
    chosen = docs.select(F.col(key), F.col(text)).join(F.broadcast(sample), F.col(key) == F.col("_key")).select("_key", "_label", F.col(text).alias("text"))

    def start():
        return lambda texts: ([np.array(passages(t), np.float32).ravel() for t in texts],)

    rows = map_text(chosen, {"measures": "array<float>"}, start, binary=True).select("_key", "_label", "measures").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (str(r["_key"]), r["_label"], r["measures"]))
    return fit_bags([np.array(r["measures"]).reshape(-1, MEASURES) for r in rows], np.array([r["_label"] for r in rows]))


def score_quality(docs: DataFrame, model: AttentionModel | None, text: str = "text") -> DataFrame:
    """Add ``score``, 0 to 1: how likely the document is labelled good.

    Every passage of the whole text counts. A null or blank text is scored as one empty
    passage; without a model every score is 0.5.
    """
    def start():
        return lambda texts: (model.score(texts) if model else np.full(len(texts), 0.5),)

    return map_text(docs, {"score": "double"}, start, text, binary=True)
