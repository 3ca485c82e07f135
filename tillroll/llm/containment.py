"""Finding short known texts inside long ones by MinHash, in DataFrame operations only.

The known texts are partitioned by size.  For each size the long texts are cut
into overlapping windows of twice that size, so that every occurrence lies
whole in a window of its own order of magnitude and the two sets are similar
however long the text around them is.  Windows and known texts that agree in
one of several minimum hashes are compared shingle by shingle.

Only shingles that some known text has can count towards containment, so each
window is reduced to those before its minimum hashes are taken.  That leaves
nothing to do for most texts, and makes true pairs more similar, not less.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import word_list
from tillroll.session import cut_lineage

WORDS = 5
CONTAINMENT = 0.8
MISS_RATE = 0.001  # chance to miss a true pair in the least favourable window


def bands_needed(containment: float, miss_rate: float) -> int:
    """How many minimum hashes find a true pair with probability ``1 - miss_rate``.

    At worst a known text is just over half its size class, ``containment`` of
    it occurs, and the rest of a window four times its size is made up of
    pieces of other known texts.
    """
    least = containment / (1 + 4 - containment)
    return math.ceil(math.log(miss_rate) / math.log(1 - least))


def shingle_rows(texts: DataFrame, key: str, words: int) -> DataFrame:
    """``(key, at, shingle)``: a hash for each run of ``words`` words of ``(key, text)``.

    A shorter text is one run; one without words has none.  The words are a
    column of their own, so that each text is split once and not at each run.
    """
    split = texts.where(F.col(key).isNotNull()).select(key, word_list(F.col("text")).alias("found"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("found") - (words - 1), F.lit(1)))
    runs = F.when(F.size("found") > 0, F.transform(starts, lambda i: F.xxhash64(F.slice("found", i, words))))
    return split.select(key, F.posexplode(runs).alias("at", "shingle"))


def marked_shingles(known: DataFrame, words: int) -> DataFrame:
    """``(item, shingle, marks)``: which of an item's ``marks`` each of its shingles holds, as bits."""
    found = known.select("item", "marks", word_list(F.col("text")).alias("found"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("found") - (words - 1), F.lit(1)))
    runs = found.select("item", "marks", F.explode(F.transform(starts, lambda i: F.slice("found", i, words))).alias("run"))
    spaced = lambda found: F.concat(F.lit(" "), F.array_join(found, " "), F.lit(" "))
    return (
        runs.select("item", F.xxhash64("run").alias("shingle"), "run", F.posexplode("marks").alias("bit", "mark"))
        .where(F.contains(spaced(F.col("run")), spaced(word_list(F.col("mark")))))
        .groupBy("item", "shingle").agg(F.bit_or(F.expr("shiftleft(1, bit)")).alias("marks"))
    )


def find_windows(texts: DataFrame, known: DataFrame, words: int = WORDS, containment: float = CONTAINMENT,
                 miss_rate: float = MISS_RATE) -> DataFrame:
    """``(id, item, window, found, at, end, containment)``: the windows of ``texts`` that hold a known text.

    ``found`` counts the shared shingles, which lie between the words ``at``
    and ``end``.  Where ``known`` has ``marks``, an array of phrases of up to
    ``words`` words, each of them must be in a shared shingle.
    """
    parts = shingle_rows(known, "item", words)
    counted = parts.groupBy("item").agg(
        F.count_distinct("shingle").alias("size"), F.max("at").alias("last")
    ).withColumn("span", F.pow(F.lit(2), F.greatest(F.ceil(F.log2(F.col("last") + 1)), F.lit(1))).cast("int"))
    items = parts.select("item", "shingle").distinct().join(counted.select("item", "size", "span"), "item")
    if "marks" in known.columns:
        needed = known.select("item", F.expr("shiftleft(1, size(marks)) - 1").alias("needed")).distinct()
        items = items.join(needed, "item").join(marked_shingles(known, words), ["item", "shingle"], "left").fillna(0, "marks")
    else:
        items = items.withColumns({"needed": F.lit(0), "marks": F.lit(0)})
    items = cut_lineage(items, "known")
    spans = cut_lineage(items.select("shingle", "span").distinct(), "spans")

    rows = shingle_rows(texts, "id", words)
    step = F.col("span") / 2
    windows = F.sequence(F.floor(F.col("at") / step) - 3, F.floor(F.col("at") / step))
    shared = cut_lineage(rows.join(spans, "shingle").distinct(), "shared").withColumn("window", F.explode(windows))

    bands = range(bands_needed(containment, miss_rate))

    def least_hashes(df: DataFrame, *keys: str) -> DataFrame:
        least = [F.min(F.xxhash64("shingle", F.lit(b))).alias(f"b{b}") for b in bands]
        signed = df.groupBy(*keys).agg(*least)
        return signed.select(*keys, F.posexplode(F.array(*[f"b{b}" for b in bands])).alias("band", "least"))

    pairs = (
        least_hashes(shared, "id", "span", "window")
        .join(least_hashes(items, "item", "span"), ["span", "band", "least"])
        .select("id", "span", "window", "item").distinct()
    )
    return (
        pairs.join(shared, ["id", "span", "window"]).join(items, ["item", "span", "shingle"])
        .groupBy("id", "item", "window", "size", "needed")
        .agg(F.count_distinct("shingle").alias("found"), F.min("at").alias("at"), (F.max("at") + words).alias("end"),
             F.bit_or("marks").alias("marks"))
        .withColumn("containment", F.col("found") / F.col("size"))
        .where((F.col("containment") >= containment) & (F.col("marks") == F.col("needed")))
        .select("id", "item", "window", "found", "at", "end", "containment")
    )


def best_windows(windows: DataFrame) -> DataFrame:
    """``(id, item, containment, at)`` of the first window with the highest containment."""
    return (
        windows.groupBy("id", "item")
        .agg(F.max(F.struct("containment", (-F.col("at")).alias("before"))).alias("best"))
        .select("id", "item", "best.containment", (-F.col("best.before")).alias("at"))
    )


def find_contained(texts: DataFrame, known: DataFrame, words: int = WORDS, containment: float = CONTAINMENT,
                   miss_rate: float = MISS_RATE) -> DataFrame:
    """``(id, item, containment, at)``: known texts found inside longer ones.

    ``texts`` has ``(id, text)`` and ``known`` has ``(item, text)``.  An item
    is found when a window holds at least the share ``containment`` of its
    distinct shingles; ``containment`` in the result is the highest share and
    ``at`` the word where that window's first shared shingle starts.  NULL or
    empty texts match nothing, and so do rows without an id.
    """
    return best_windows(find_windows(texts, known, words, containment, miss_rate))
