"""Near-duplicate documents: an exact Jaccard join over word shingles.

A document is the set of its distinct four-word shingles.  Documents with equal
sets are one class, so thousands of copies cost one row.  The classes that can
have a partner at all are found by prefix filtering: two sets that link share a
known number of the smallest shingle hashes of each, and a set that shares too
few of its own with any other drops out.  The rest are gathered around leaders
(the smallest set among those that share a rare shingle) and searched there by
T-occurrence: how often does each set occur in the inverted lists of a query?
Following DivideSkip, short lists are merged and counted, and long lists are
only probed for sets that can still reach the required overlap.

Sets that link with their leader are connected through it, so only the others
are searched against the whole gathering.  A large gathering is dealt over many
tasks, each with a copy of the leader.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.graph import connected_components
from tillroll.llm.shingles import shingle_sets
from tillroll.session import cut_lineage
from tillroll.sources.export import read_table

WORDS = 4
PERCENT = 85  # documents link when 100 * intersection >= PERCENT * union
SPARE = 5  # further hashes compared, in percent of a set; more of them drop more sets early
TILE = 2000  # sets searched in one task
SLOTS = 1 << 23  # bits of the bitmap that tells which documents are searched


def required(size, percent: int):
    """The fewest shingles that a set of ``size`` shares with any partner."""
    return (size * percent + 99) // 100


def head_size(size, percent: int):
    """How many of a set's smallest hashes are compared."""
    return size - required(size, percent) + size * SPARE // 100 + 1


def shared_in_heads(size: Column, percent: int) -> Column:
    """The fewest hashes that the heads of a set and of any partner share."""
    partner = F.floor((size * percent + 99) / 100)
    return (F.floor(partner * SPARE / 100) + 1).cast("int")


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, head)`` of every document; no key for an empty set."""

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, heads = [], [], []
            for found in shingle_sets(batch.column("text"), words):
                n = len(found)
                sizes.append(n)
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                heads.append(found[: head_size(n, percent)].view(np.int64) if n else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(heads, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "head"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        signed, f"doc_id {kind}, n_shingles bigint, set_key binary, head array<bigint>"
    )


def with_partners(hashes: DataFrame, percent: int) -> DataFrame:
    """Keep the hashes ``(id, size, hash)`` that several sets hold, of sets that hold enough of them."""
    # Counted where the hashes lie together, so that they are shuffled once.
    sets = F.count(F.lit(1)).over(Window.partitionBy("hash"))
    held = (
        hashes.withColumn("sets", sets).where("sets > 1").groupBy("id", "size")
        .agg(F.collect_list(F.struct("sets", "hash")).alias("held"))
        .where(F.size("held") >= shared_in_heads(F.col("size"), percent))
    )
    return held


def gatherings(classes: DataFrame, percent: int) -> DataFrame:
    """``(leader, id)``: sets gathered around leaders so that any two that link meet somewhere.

    Of the hashes a set shares with others, all but the required number minus
    one are looked at, rarest first; two sets that link have one of those in
    common, and with it a leader.
    """
    hashes = classes.select("id", "size", F.explode("head").alias("hash"))
    once = with_partners(hashes, percent).select("id", "size", F.explode("held.hash").alias("hash"))
    held = with_partners(cut_lineage(once, "hashes"), percent)
    looked_at = F.slice(F.sort_array("held"), F.lit(1), F.size("held") - shared_in_heads(F.col("size"), percent) + 1)
    rare = cut_lineage(held.select("id", F.explode(looked_at["hash"]).alias("hash")), "rare")
    leaders = rare.groupBy("hash").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    return rare.join(leaders, "hash").select("leader", "id").distinct()


def occurrences(query: np.ndarray, lists: dict[int, np.ndarray], sets: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets that occur in at least ``needed`` of the query's inverted lists, with how often they do."""
    found = sorted((lists[h] for h in query.tolist() if h in lists), key=len)
    if len(found) < needed or not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    long = min(needed - 1, int(needed / (0.01 * math.log2(len(found[-1]) + 1) + 1)))
    short = found[: len(found) - long]
    counts = np.bincount(np.concatenate(short), minlength=sets)
    reached = np.flatnonzero(counts >= needed - long)
    counts = counts[reached]
    for left, one in zip(range(long, 0, -1), found[len(found) - long:]):
        alive = counts >= needed - left
        reached, counts = reached[alive], counts[alive]
        place = np.searchsorted(one, reached)
        counts = counts + (one[np.minimum(place, len(one) - 1)] == reached)
    alive = counts >= needed
    return reached[alive], counts[alive]


def links(sets: list[np.ndarray], queries: Iterable[int], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each position in ``queries``, the positions in ``sets`` that link with it."""
    hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    lists = dict(zip(hashes[starts].tolist(), np.split(owners, starts[1:])))
    sizes = np.array([len(s) for s in sets])
    for q in queries:
        near, overlap = occurrences(sets[q], lists, len(sets), required(len(sets[q]), percent))
        yield q, near[100 * overlap >= percent * (len(sets[q]) + sizes[near] - overlap)]


def spanning(pairs: Iterable[tuple[int, np.ndarray]], size: int) -> list[tuple[int, int]]:
    """Enough of the linked ``pairs`` to connect the same positions."""
    parent = list(range(size))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    kept = []
    for q, near in pairs:
        for other in near.tolist():
            a, b = top(q), top(other)
            if a != b:
                parent[a] = b
                kept.append((q, other))
    return kept


def unpacked(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.uint64) for value in table.column("shingles")]


def linked_classes(members: DataFrame, sets: DataFrame, percent: int, tile: int) -> DataFrame:
    """Links ``(src, dst)`` that connect all sets which link directly or in steps.

    ``members`` has ``(leader, id)`` and ``sets`` the packed hashes of each id.
    """
    kind = members.schema["id"].dataType.simpleString()
    tiles = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    own = F.array(F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    places = cut_lineage(
        members.join(tiles, "leader")
        .withColumn("tile", F.explode(F.when(F.col("id") == F.col("leader"), every).otherwise(own))), "places",
    )

    def with_leader(table: pa.Table) -> pa.Table:
        """Links inside one tile; a set not linked with the leader is also returned alone."""
        ids, found = table.column("id"), unpacked(table)
        first = ids.to_pylist().index(table.column("leader")[0].as_py())
        around = list(links(found, [first], percent))
        others = np.setdiff1d(np.arange(len(found)), np.append(around[0][1], first))
        pairs = spanning([*around, *links(found, others, percent)], len(found))
        src, dst = [p[0] for p in pairs], [p[1] for p in pairs]
        alone = others.tolist() if table.column("tiles")[0].as_py() > 1 else []
        return pa.table({
            "src": ids.take(pa.array(src + alone, pa.int64())),
            "dst": ids.take(pa.array(dst + [None] * len(alone), pa.int64())),
            "leader": table.column("leader").take(pa.array([0] * (len(src) + len(alone)), pa.int64())),
        })

    near = cut_lineage(
        places.join(sets, "id").groupBy("leader", "tile").applyInArrow(with_leader, f"src {kind}, dst {kind}, leader {kind}"), "links"
    )

    # Sets away from the leader of a gathering with several tiles: search them in the other tiles too.
    linked = near.where("dst IS NOT NULL").select("src", "dst")
    away = near.where("dst IS NULL").select("leader", F.col("src").alias("id"))
    if not away.limit(1).count():
        return linked
    placed = cut_lineage(places.join(away.select("leader").distinct(), "leader", "left_semi").join(sets, "id"), "members")
    queries = placed.join(away, ["leader", "id"], "left_semi").withColumnRenamed("tile", "part")
    parts = queries.select("leader", "part").distinct()
    rows = (
        queries.withColumn("tile", F.explode(every)).withColumn("asks", F.lit(True))
        .unionByName(placed.join(parts, "leader").withColumn("asks", F.lit(False)))
        .where("tile != part")
    )

    def across(table: pa.Table) -> pa.Table:
        asks = np.flatnonzero(table.column("asks").to_numpy())
        pairs = spanning(links(unpacked(table), asks, percent), table.num_rows)
        take = lambda side: table.column("id").take(pa.array([p[side] for p in pairs], pa.int64()))
        return pa.table({"src": take(0), "dst": take(1)})

    far = rows.groupBy("leader", "tile", "part").applyInArrow(across, f"src {kind}, dst {kind}")
    return linked.unionByName(far)


def slot_of(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS))


def slot_bits(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the slots of all ``id`` set."""
    slot = slot_of(F.col("id"))
    words = ids.groupBy(F.floor(slot / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int"))).alias("bits")
    ).toArrow()
    bits = np.zeros(SLOTS // 64, np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


def packed_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``(id, shingles)``: all hashes of a document's set, packed as bytes, for documents in ``ids``.

    The bitmap of the wanted ids lets most other documents be skipped where
    they are read, so their texts are not shuffled; a few more may pass.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(slot_bits(ids)))

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.value)
        for batch in batches:
            some = batch.filter(pa.array(bits[batch.column("slot").to_numpy()].astype(bool)))
            found = [s.tobytes() for s in shingle_sets(some.column("text"), words)]
            yield pa.RecordBatch.from_arrays([some.column("id"), pa.array(found, pa.binary())], names=["id", "shingles"])

    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), slot_of(F.col("doc_id")).alias("slot"), "text")
    return named.mapInArrow(packed, f"id {docs.schema['doc_id'].dataType.simpleString()}, shingles binary")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, tile: int = TILE) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Documents link when ``100 * intersection >= percent * union`` of their
    shingle sets; ``component_id`` is the smallest ``doc_id`` that links lead
    to, the document's own included.  A document with fewer than ``words``
    words has one shingle; one without words, or with a NULL text, has none and
    links with nothing.  Repeated rows are returned as often as they occur.  A
    row with a NULL ``doc_id`` keeps a NULL component and joins no others.
    Shingles are compared by 64-bit hashes.
    """
    signed = cut_lineage(signatures(docs, words, percent), "signatures")
    named = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    classes = cut_lineage(named.groupBy("set_key").agg(F.min("doc_id").alias("id")), "classes")
    heads = (
        signed.join(classes.select(F.col("id").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "head").dropDuplicates(["id"])
    )
    members = cut_lineage(gatherings(heads, percent), "gatherings")
    sets = packed_sets(docs, members.select("id"), words).dropDuplicates(["id"])
    components = connected_components(linked_classes(members, sets, percent, tile))
    found = classes.join(components, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that are the first of their group of near duplicates, in their own columns."""
    found = near_duplicates(docs, words, percent)
    # Written first, so that Spark knows its size and need not shuffle the texts while it is small.
    dropped = cut_lineage(found.where("component_id != doc_id").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
