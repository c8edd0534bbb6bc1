"""Group spelling variants: words one letter apart, found through grams of variable length.

A gram starts at every letter of a word and is extended letter by letter until few words
hold it. Grams that many words hold are thus always pruned in favour of longer, rarer ones,
and only the frequent ones must be known to cut a word into its grams.

One wrong letter changes only the grams that cover it. For every word the largest number of
grams that cover one letter is therefore the most that a variant can lack. All but that many
grams are common, so it is enough to look at that many and one more: with all grams in one
order, rarest first, two variants share one of these. Their lists are merged, and each pair
found is verified by its edit distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import slices, staged

#: Code points of words: A-Z as a-z, a-z, and U+00C0 to U+00FF; all others separate words.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Marks the start and the end of a word in its grams.
EDGE = "\x01"
SHORTEST_GRAM = 2
#: A gram is frequent if it makes up more than this share of all: at most 100,000 grams are.
FREQUENT_SHARE = 1e-5
#: Counts held by a task before they are passed on.
HELD = 1_000_000


def folded(text: str) -> bytes:
    """One byte per code point: letters of words in lower case (only A-Z change), else a space."""
    return text.encode("latin-1", "replace").translate(FOLDED)


def _counted(counts: Counter, name: str, decode: bool) -> pa.RecordBatch:
    keys = [k.decode("latin-1") for k in counts] if decode else list(counts)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(counts.values(), pa.int64())], names=[name, "n"])


def count_words(docs: DataFrame, text: str, shortest: int, least: int) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences in whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for value in part.column("text").to_pylist():
                    counts.update(folded(value or "").split())
                if len(counts) > HELD:
                    yield _counted(Counter({w: n for w, n in counts.items() if len(w) >= shortest}), "word", True)
                    counts.clear()
        yield _counted(Counter({w: n for w, n in counts.items() if len(w) >= shortest}), "word", True)

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_grams(words: DataFrame, longest: int) -> set[str]:
    """Grams shorter than ``longest`` that make up more than FREQUENT_SHARE of all grams.

    The share bounds their number, whatever the number of words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for word in batch.column("word").to_pylist():
                marked = EDGE + word + EDGE
                for size in range(SHORTEST_GRAM, longest):
                    counts.update({marked[p : p + size] for p in range(len(marked) - size + 1)})
                if len(counts) > HELD:
                    yield _counted(counts, "gram", False)
                    counts.clear()
        yield _counted(counts, "gram", False)

    counted = staged(words.select("word").mapInArrow(run, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    total = counted.agg(F.sum("n")).first()[0] or 0
    return {r["gram"] for r in counted.where(F.col("n") > max(1, total * FREQUENT_SHARE)).select("gram").collect()}


def decompose(word: str, frequent: set[str], longest: int) -> tuple[list[str], int]:
    """The grams of a word, and how many of them one wrong letter can change at most."""
    marked = EDGE + word + EDGE
    end = len(marked)
    grams, starts, ends = [], [0] * (end + 1), [0] * (end + 1)
    for p in range(end - SHORTEST_GRAM + 1):
        q = p + SHORTEST_GRAM
        while q < end and q - p < longest and marked[p:q] in frequent:
            q += 1
        grams.append(marked[p:q])
        starts[p] += 1
        ends[q] += 1
    covering = most = 0
    for p in range(end):
        covering += starts[p] - ends[p]
        most = max(most, covering)
    return grams, most


def _numbered(grams: list[str]) -> list[str]:
    """Grams that a word holds repeatedly get a number, so that all differ."""
    seen: Counter = Counter()
    out = []
    for g in grams:
        out.append(g if not seen[g] else f"{g}{EDGE}{seen[g]}")
        seen[g] += 1
    return out


def near_words(words: DataFrame, longest: int) -> DataFrame:
    """Pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter.

    Each pair comes once in each direction: ``word``, ``other`` and ``other_n``.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [decompose(w, frequent.value, longest) for w in batch.column("word").to_pylist()]
            made = [pa.array([_numbered(g) for g, _ in cut], pa.list_(pa.string())), pa.array([m for _, m in cut], pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), *made], names=["word", "n", "grams", "changed"])

    cut = words.select("word", "n").mapInArrow(run, "word string, n bigint, grams array<string>, changed int")
    held = staged(cut.select("word", "n", "changed", F.explode("grams").alias("gram")).withColumn("gram", F.xxhash64("gram")), "grams")
    # A gram of a single word leads to no other one, but it counts among the rarest.
    holders = held.groupBy("gram").agg(F.count("*").alias("holders"))
    place = F.row_number().over(Window.partitionBy("word").orderBy("holders", "gram"))
    rarest = held.join(holders, "gram").withColumn("place", place).where((F.col("place") <= F.col("changed") + 1) & (F.col("holders") > 1))
    lists = staged(rarest.select("gram", "word", "n", F.length("word").alias("letters")), "lists")
    a, b = lists.alias("a"), lists.alias("b")
    near = (
        (F.col("a.gram") == F.col("b.gram"))
        & (F.col("a.word") < F.col("b.word"))
        & (F.abs(F.col("a.letters") - F.col("b.letters")) <= 1)
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    ends = lambda x, y: F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("other"), F.col(f"{y}.n").alias("other_n"))
    pairs = a.join(b, near).select(ends("a", "b").alias("one"), ends("b", "a").alias("two")).distinct()
    return pairs.select(F.explode(F.array("one", "two")).alias("end")).select("end.*")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the steps of ``forms`` (word, form) end. They must not run in circles."""
    reached = staged(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not reached.where("moved").isEmpty():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = reached.join(further, "root", "left")
        reached = staged(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return reached.select("word", "root")


def group_spellings(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Per word of ``docs``: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with at least ``shortest`` letters (2 or
    more) that occur ``least`` times or more in all texts; only A-Z are put into lower case.
    ``n_near`` counts the words one letter apart. ``form`` is the most frequent of them (of
    equals the first in code-point order) if it occurs ``ratio`` times as often as the word,
    else null; ``ratio`` must be above 1. ``root`` is where the forms of forms end. Null and
    empty texts hold no words, repeated rows count each time, and a table without words gives
    an empty result.
    """
    words = staged(count_words(docs, text, shortest, least), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words, min(shortest, 6)).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    chosen = F.col("form_n") >= ratio * F.col("n")
    found = staged(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(chosen, F.col("best.form")).alias("form"), F.when(chosen, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
