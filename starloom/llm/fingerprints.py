"""I-Match fingerprints of documents, and how alike two of them are.

Terms that very few or very many documents hold say little about identity, so only those
within a band of document frequency count. A document's distinct terms in the band are
hashed together, once for each of several random subsets of that lexicon; the exclusive
or of the terms' hashes stands for a hash of their sorted list, as it does not depend on
order. A small edit leaves most subsets of few terms untouched, so the share of equal
subset hashes tells how alike two texts are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Band of document frequency, as shares of all documents. The lower end bounds the
#: lexicon: no more than (distinct terms of a mean document) / LEAST_SHARE terms reach it.
LEAST_SHARE = 0.001
MOST_SHARE = 0.2
#: A subset takes one term in so many; each fraction is drawn DRAWS times.
FRACTIONS = (8, 32, 128, 512)
DRAWS = 16
SUBSETS = len(FRACTIONS) * DRAWS
#: Text whose neighbours one task looks up.
BUCKET_BYTES = 32 << 20
_CELLS = 256


def terms(text: Column) -> Column:
    """Distinct lower-case words; an empty text has one empty term, which no lexicon holds."""
    return F.array_distinct(F.split(F.lower(text), r"[\s\p{Punct}]+"))


def lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """Terms in the band: ``term`` (hash) and its code in each subset that has it, packed."""
    words = docs.select(F.explode(terms(F.col(text))).alias("word")).where("word != ''")
    counted = words.groupBy(F.xxhash64("word").alias("term")).agg(F.count("*").alias("n"))
    total = docs.count()
    band = counted.where((F.col("n") >= max(2, LEAST_SHARE * total)) & (F.col("n") <= max(2, MOST_SHARE * total)))
    # Four subsets share a column: exclusive or works on each 16 bits by themselves.
    code = F.pmod(F.xxhash64("term", F.lit(-1)), F.lit(65535)) + 1
    held = [F.when(F.pmod(F.xxhash64("term", F.lit(s)), F.lit(FRACTIONS[s // DRAWS])) == 0, F.shiftleft(code, 16 * (s % 4))).otherwise(F.lit(0)) for s in range(SUBSETS)]
    packed = [held[i].bitwiseOR(held[i + 1]).bitwiseOR(held[i + 2]).bitwiseOR(held[i + 3]) for i in range(0, SUBSETS, 4)]
    return band.select("term", *[p.cast("bigint").alias(f"_c{i}") for i, p in enumerate(packed)])


def fingerprint(rows: DataFrame, keys: Sequence[str], text: str, words: DataFrame) -> DataFrame:
    """One row per distinct ``keys`` with ``codes``, a hash for each subset (0: no term).

    A text without a term in any subset has hashes of all its words instead, so only texts
    with the same words are like it. Texts without words are alike.
    """
    exploded = rows.select(*keys, F.explode_outer(terms(F.col(text))).alias("_word")).withColumn("_term", F.xxhash64("_word"))
    # The lexicon's size is bounded by LEAST_SHARE whatever the number of documents.
    held = exploded.join(F.broadcast(words), F.col("_term") == F.col("term"), "left")
    hashed = held.groupBy(*keys).agg(*[F.coalesce(F.bit_xor(f"_c{i}"), F.lit(0)).alias(f"_c{i}") for i in range(SUBSETS // 4)], F.bit_xor("_term").alias("_all"))
    codes = [F.shiftrightunsigned(f"_c{s // 4}", 16 * (s % 4)).bitwiseAND(F.lit(0xFFFF)).cast("int") for s in range(SUBSETS)]
    none = reduce(Column.bitwiseOR, [F.col(f"_c{i}") for i in range(SUBSETS // 4)]) == 0
    words_only = F.transform(F.sequence(F.lit(1), F.lit(SUBSETS)), lambda s: (F.pmod(F.xxhash64("_all", s), F.lit(65535)) + 1).cast("int"))
    return hashed.select(*keys, F.when(none, words_only).otherwise(F.array(*codes)).alias("codes"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among subsets in which either text has a term; 1 for equal fingerprints."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x == y) & (x != 0)), lambda x: x))
    either = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x != 0) | (y != 0)), lambda x: x))
    return F.when(a == b, F.lit(1.0)).otherwise(same / F.greatest(either, F.lit(1)))


def as_text(codes: Column) -> Column:
    """Fingerprint as text: 4 hexadecimal digits per subset."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), 4, "0")), "")


def in_order(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``_bucket`` and ``_place``: falling key order, cut into ranges of about BUCKET_BYTES.

    Bytes are counted in equal ranges of the key, and ranges that hold more are divided.
    """
    low, high = docs.agg(F.min(key), F.max(key)).first()
    low, high = low or 0, high or 0
    width = (high - low) // _CELLS + 1
    cell = F.coalesce(F.floor((F.col(key) - low) / width), F.lit(-1)).cast("int")
    held = docs.groupBy(cell.alias("cell")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64).alias("n")).collect()
    parts, gathered, merged = [1] * _CELLS, 0, [0] * _CELLS
    sizes = {r["cell"]: r["n"] for r in held}
    for i in range(_CELLS):
        parts[i] = -(-sizes.get(i, 0) // BUCKET_BYTES) or 1
        merged[i] = merged[i - 1] if i and gathered + sizes.get(i, 0) <= BUCKET_BYTES else i
        gathered = sizes.get(i, 0) + (gathered if merged[i] != i else 0)
    at = F.greatest(cell, F.lit(0)) + 1
    lookup = lambda values: F.element_at(F.lit(values), at)
    share = F.floor((F.col(key) - low - cell * F.lit(width)) * lookup(parts) / width)
    bucket = F.when(cell < 0, F.lit(-1)).otherwise(lookup(merged).cast("bigint") * (1 << 32) + F.when(lookup(parts) > 1, share).otherwise(0))
    order = Window.partitionBy("_bucket").orderBy(F.col(key).desc_nulls_last(), text)
    return docs.withColumn("_bucket", bucket.cast("bigint")).withColumn("_place", F.row_number().over(order))


def with_next(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row in the order of ``in_order``; the first follows the last."""
    order = Window.partitionBy("_bucket").orderBy("_place")
    firsts = rows.where("_place = 1").select(F.col("_bucket").alias("_from"), F.col(value).alias("_first"))
    # One short row per bucket.
    buckets = Window.orderBy(F.col("_from").desc())
    links = firsts.select("_from").select(F.col("_from").alias("_at"), F.lead("_from").over(buckets).alias("_to"), F.max("_from").over(Window.partitionBy()).alias("_top"))
    edges = links.select("_at", F.coalesce("_to", "_top").alias("_to")).join(firsts, F.col("_to") == F.col("_from")).select(F.col("_at").alias("_bucket"), "_first")
    ahead = rows.withColumns({"_next": F.lead(value).over(order), "_inner": F.lead("_place").over(order).isNotNull()})
    joined = ahead.join(edges, "_bucket", "left")
    return joined.withColumn(name, F.when(F.col("_inner"), F.col("_next")).otherwise(F.col("_first"))).drop("_next", "_inner", "_first")
