"""Find the nearest text keys within a few slips, without comparing all pairs.

Two texts at an edit distance of d become equal when up to d characters are left out of
each. All ways to do so are listed for both sides and joined on equality, so the work grows
with the number of texts. Small distances come first: they need few such ways, and only
texts that have found nothing go on to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.config import scratch_path


def shortened(text: Column, most: int) -> Column:
    """All distinct texts that are left when up to ``most`` characters are taken out."""
    without = lambda t: F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
    step = F.array(text)
    levels = [step]
    for _ in range(most):
        step = F.array_distinct(F.flatten(F.transform(F.filter(step, lambda t: t != ""), without)))
        levels.append(step)
    return F.flatten(F.array(*levels))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _spread(texts: DataFrame, others: DataFrame, most: int) -> DataFrame:
    """Hashed shortened forms of the texts that have a partner of fitting length."""
    lengths = F.broadcast(others.select(F.length("text").alias("other_length")).distinct())
    fitting = texts.join(lengths, F.abs(F.length("text") - F.col("other_length")) <= most, "left_semi")
    # The stored texts are small files, which one task would read, but listing their forms is work for many.
    fitting = fitting.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return fitting.select("text", F.explode(shortened(F.col("text"), most)).alias("form")).select("text", F.xxhash64("form").alias("form"))


def nearest_texts(left: DataFrame, right: DataFrame, most: int) -> DataFrame:
    """For each distinct ``text`` of ``left``: the ``match``es in ``right`` at the least edit
    ``distance``, if that is ``most`` at most. Ties are all returned; NULL matches nothing.
    """
    texts, others = (_stored(df.select("text").where("text is not null").distinct(), "texts") for df in (left, right))
    found = None
    for distance in range(most + 1):
        a = _spread(texts, others, distance)
        b = _spread(others, texts, distance).withColumnRenamed("text", "match")
        near = F.levenshtein("text", "match", distance) == distance
        # Each text has hundreds of forms, so neither side is as small as its stored texts suggest.
        pairs = a.join(b.hint("merge"), "form").where(near).select("text", "match").distinct()
        pairs = _stored(pairs.withColumn("distance", F.lit(distance)), "near")
        found = pairs if found is None else found.union(pairs)
        texts = _stored(texts.join(pairs, "text", "left_anti"), "texts")
    return found
