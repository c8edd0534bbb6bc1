"""Find personal data with patterns and a skip-chain conditional random field.

Patterns give the certain spans: e-mail addresses, IP addresses, payment cards and phone
numbers. The random field then labels the other tokens that hold a digit or an @, in every
text. Its potentials join a token to its neighbour and to tokens with the same characters
or final digits, however far away, so a number that is a phone number in one place is also
found where it is written in a form that no pattern covers. Sum-product message passing
over these loops gives each token's probabilities; tokens within certain spans keep their
label. Neighbouring tokens of one number make one span.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import distinct_sample, map_text

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?:[^\s0-9@]*[0-9@])\S*")
HINT = re.compile(r"[0-9@]")

#: Documents from which the field's potentials are counted, at most.
TRAINING_DOCUMENTS = 20_000
#: Numbers are the same if they end with this many equal digits.
ALIKE = 7
#: No number of personal data is longer.
LONGEST = 19
#: Chance of each kind for a token whose shape was never seen in it, however often elsewhere.
RARE = 0.01
#: A token outside the certain spans is taken at this probability or more.
CONFIDENT = 0.9
#: Messages are passed until none changes by more than this. After so many rounds they take
#: ever smaller steps, which ends any swinging between two states.
SETTLED = 1e-3
FULL_STEPS = 16


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from each @ outwards so that long words cost no more than short ones."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            out.append((start, free))
        at = text.find("@", max(at + 1, free))
    return out


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the patterns, by kind and place. Candidates that fail a check are dropped."""
    if not HINT.search(text):
        return []
    spans = [("email", a, b) for a, b in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m.group())
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            spans.append(("phone", *m.span()))
    return spans


@dataclass
class Tokens:
    """Tokens with a digit or an @, with their shape, digits and certain label (0: none)."""

    places: list[tuple[int, int]]
    shapes: list[tuple]
    digits: list[str]
    labels: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def ending_digits(digits: list[str], first: int, last: int) -> str:
    """The final digits of tokens ``first`` to ``last``, at least ``LONGEST`` if there are as many."""
    out = ""
    while last >= first and len(out) < LONGEST:
        out, last = digits[last] + out, last - 1
    return out


def repeats(words: list[str], digits: list[str], runs: list[int], labels: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of tokens that stand for the same: equal words, and parts of numbers that end alike.

    ``runs`` has the first token of the number that each token may belong to, -1 for words.
    Tokens are paired with a certain one if there is any, else with the one before.
    """
    keys = []
    for i, word in enumerate(words):
        number = ending_digits(digits, runs[i], i) if runs[i] >= 0 else ""
        keys.append((number[-ALIKE:], number) if len(number) >= ALIKE else (word, "") if len(word) >= ALIKE else None)
    known: dict[str, int] = {}
    for i in np.flatnonzero(labels).tolist():
        if keys[i]:
            known.setdefault(keys[i][0], i)
    pairs, last = set(), {}
    for i in np.flatnonzero(labels == 0).tolist():
        if not keys[i]:
            continue
        key, own = keys[i]
        other = known.get(key, last.get(key))
        last[key] = i
        if other is None:
            continue
        if not own:
            pairs.add((other, i))
            continue
        there, equal = keys[other][1], ALIKE
        while equal < min(len(own), len(there)) and own[-equal - 1] == there[-equal - 1]:
            equal += 1
        # Pair the tokens that hold the same digits, from the last one backwards.
        at, passed, held = i, 0, len(digits[other])
        while passed < equal and (passed + len(digits[at]) <= equal or equal == len(there)):
            while held <= passed:
                other -= 1
                held += len(digits[other])
            if other != at:
                pairs.add((other, at))
            passed, at = passed + len(digits[at]), at - 1
    return sorted(pairs)


def tokens_of(text: str, spans: list[tuple[str, int, int]]) -> Tokens:
    places, shapes, words, digits = [], [], [], []
    for m in TOKEN.finditer(text):
        start, end = m.span()
        while end > start and text[end - 1] in ".,;:!?)\"'":
            end -= 1
        while start < end and text[start] in "\"'":
            start += 1
        word = text[start:end]
        own = "".join(c for c in word if c in "0123456789")
        places.append((start, end))
        letters = any(map(str.isalpha, word))
        shapes.append(("@" in word, letters, min(len(own), 20), min(word.count("."), 4), min(word.count("-"), 3), word[:1] in "+("))
        words.append(word.lower())
        digits.append(own)
    labels, within = np.zeros(len(places), np.int64), [-1] * len(places)
    order = sorted(spans, key=lambda s: s[1])
    at = 0
    for i, (start, end) in enumerate(places):
        while at < len(order) and order[at][2] <= start:
            at += 1
        if at < len(order) and order[at][1] < end:
            labels[i], within[i] = KINDS.index(order[at][0]) + 1, at
    chain, runs = [], []
    for i, (start, _) in enumerate(places):
        near = i > 0 and text[places[i - 1][1] : start].replace(")", "").isspace()
        if near:
            chain.append((i - 1, i))
        if shapes[i][0] or shapes[i][1] or not digits[i]:
            runs.append(-1)
        else:
            runs.append(runs[-1] if near and runs[-1] >= 0 and within[i - 1] == within[i] else i)
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return Tokens(places, shapes, digits, labels, pairs(chain), pairs(repeats(words, digits, runs, labels)))


@dataclass
class Field:
    """Label probabilities by token shape, and label agreement along both kinds of edge."""

    shapes: dict[tuple, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray

    def probabilities(self, texts: list[Tokens]) -> list[np.ndarray]:
        """Of each token's labels, by message passing over neighbours and repeats of all texts at once."""
        states = len(KINDS) + 1
        starts = np.cumsum([0, *(len(t.places) for t in texts)])
        if not starts[-1]:
            return [np.zeros((0, states)) for _ in texts]
        unseen = np.array([1 - RARE * len(KINDS)] + [RARE] * len(KINDS))
        nodes = np.array([self.shapes.get(s, unseen) for t in texts for s in t.shapes])
        labels = np.concatenate([t.labels for t in texts])
        fixed = labels > 0
        nodes[fixed] = np.eye(states)[labels[fixed]] + 1e-9
        nodes = np.log(nodes)
        chain, skip = (np.concatenate([getattr(t, kind) + at for t, at in zip(texts, starts)]) for kind in ("chain", "skip"))
        edges = np.concatenate((chain, skip))
        source = np.concatenate((edges[:, 0], edges[:, 1]))
        target = np.concatenate((edges[:, 1], edges[:, 0]))
        back = np.roll(np.arange(len(source)), len(edges))
        cuts = np.cumsum([len(chain), len(skip), len(chain)])
        messages = np.full((len(source), states), 1 / states)

        def gathered():
            heard = np.log(messages)
            return nodes + np.stack([np.bincount(target, heard[:, k], len(nodes)) for k in range(states)], axis=1)

        moved, rounds = np.full(min(1, len(edges)), 1.0), 0
        while moved.max(initial=0) > SETTLED:
            rounds += 1
            sent = gathered()[source] - np.log(messages[back])
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            bonds = (self.chain, self.skip, self.chain.T, self.skip.T)
            heard = np.concatenate([part @ bond for part, bond in zip(np.split(sent, cuts), bonds)]) + 1e-12
            step = min(1, FULL_STEPS / rounds) * (heard / heard.sum(axis=1, keepdims=True) - messages)
            messages, moved = messages + step, np.abs(step)
        log = gathered()
        out = np.exp(log - log.max(axis=1, keepdims=True))
        return np.split(out / out.sum(axis=1, keepdims=True), starts[1:-1])


def fit_field(counts: Counter, chain: Counter) -> Field:
    """Potentials from how often shapes and neighbours carry each label in certain spans."""
    states = len(KINDS) + 1
    shapes: dict[tuple, np.ndarray] = defaultdict(lambda: np.array([0.5] + [0.05] * len(KINDS)))
    total = np.ones(states)
    for (shape, label), n in counts.items():
        shapes[shape][label] += n
        total[label] += n
    joint = np.full((states, states), 0.1) + 0.4 * np.eye(states)
    for (a, b), n in chain.items():
        joint[a, b] += n
    share = joint / joint.sum()
    lift = share / np.outer(share.sum(axis=1), share.sum(axis=0))
    # Repeats of one string are one thing: another label is a thousand times less likely.
    skip = np.full((states, states), 0.001) + 0.999 * np.eye(states)
    skip[0, 1:] = skip[1:, 0] = 0.0005
    # Each label keeps a share of every shape, so that the size of the sample does not outweigh a repeat.
    return Field({s: (1 - RARE * states) * v / v.sum() + RARE for s, v in shapes.items()}, np.clip(lift, 0.05, 20), skip)


def fit(docs: DataFrame, text: str = "text") -> Field:
    """Count the potentials on a bounded sample of distinct texts that hold a digit or an @."""
    hinted = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))

    def start():
        def work(texts):
            out = []
            for t in texts:
                tokens = tokens_of(t, certain_spans(t))
                nodes = [f"n{tuple(map(int, s))}|{label}" for s, label in zip(tokens.shapes, tokens.labels)]
                edges = [f"c|{a}|{b}" for a, b in tokens.labels[tokens.chain].tolist()]
                out.append(nodes + edges)
            return (out,)

        return work

    sampled = map_text(distinct_sample(hinted, "text", TRAINING_DOCUMENTS), {"marks": "array<string>"}, start)
    rows = sampled.select(F.explode("marks").alias("mark")).groupBy("mark").count().collect()
    counts, chain = Counter(), Counter()
    for mark, n in rows:
        if mark[0] == "c":
            chain[tuple(map(int, mark.split("|")[1:]))] += n
        else:
            shape, label = mark[1:].split("|")
            counts[tuple(map(int, shape.strip("()").split(","))), int(label)] += n
    return fit_field(counts, chain)


def possible(kind: str, word: str, digits: str) -> bool:
    """Whether a labelled token or number can be of its kind. The pattern of IP addresses misses none."""
    if kind == "email":
        return "@" in word
    return len(digits) >= ALIKE if kind == "phone" else kind == "card" and 13 <= len(digits) <= LONGEST and luhn(digits)


def added_spans(text: str, tokens: Tokens, chances: np.ndarray) -> list[tuple[str, int, int]]:
    """Spans of tokens that the field labels although no pattern does."""
    best = chances.argmax(axis=1)
    sure = (tokens.labels == 0) & (best > 0) & (chances.max(axis=1) >= CONFIDENT)
    near = set(tokens.chain[:, 1].tolist())
    found: list[list] = []
    for i in np.flatnonzero(sure).tolist():
        kind, digits = KINDS[best[i] - 1], tokens.digits[i]
        if found and found[-1][0] == kind != "email" and found[-1][4] == i - 1 and i in near:
            held = found[-1][3]
            if len(held + digits) <= (15 if kind == "phone" else LONGEST) and min(len(held), len(digits)) < ALIKE:
                found[-1][2:] = tokens.places[i][1], held + digits, i
                continue
        found.append([kind, *tokens.places[i], digits, i])
    return [(kind, a, b) for kind, a, b, digits, _ in found if possible(kind, text[a:b], digits)]


def all_spans(texts: list[str | None], field: Field) -> tuple[list[list], list[list]]:
    """The certain spans of each text, and those together with the ones that the field adds."""
    certain = [certain_spans(t or "") for t in texts]
    tokens = [tokens_of(t or "", s) for t, s in zip(texts, certain)]
    more = [s + added_spans(t or "", k, c) for t, s, k, c in zip(texts, certain, tokens, field.probabilities(tokens))]
    return certain, more


def find_personal_data(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """Add ``certain_spans`` and ``spans``: ``kind:start:end`` in code points, by kind and place.

    ``spans`` holds the certain ones and those that the field adds. A null text has none.
    """
    def start():
        def listed(spans):
            return [f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:]))]

        def work(texts):
            certain, more = all_spans(texts, field)
            return [listed(s) for s in certain], [listed(s) for s in more]

        return work

    return map_text(docs, {"certain_spans": "array<string>", "spans": "array<string>"}, start, text)


def mask_personal_data(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """Replace each span of personal data in ``text`` by its kind in angle brackets."""
    def mask(value: str | None, spans: list[tuple[str, int, int]]) -> str | None:
        if not spans:
            return value
        out, at = [], 0
        for kind, start, end in sorted(spans, key=lambda s: s[1]):
            if start >= at:
                out += [value[at:start], f"<{kind.upper()}>"]
            at = max(at, end)
        return "".join([*out, value[at:]])

    def start():
        return lambda texts: ([mask(t, s) for t, s in zip(texts, all_spans(texts, field)[1])],)

    return map_text(docs, {text: "string"}, start, text).select(docs.columns)
