"""Probability of texts under a context-tree weighting of bytes.

A byte is predicted bit by bit from the bytes before it.  For every context of
up to ``DEPTH`` bytes the corpus says how often each bit was 0 or 1, which
gives the estimate of Krichevsky and Trofimov.  Context-tree weighting mixes
the estimates of all depths: a context counts for more than its longer
versions when it has described the corpus better than they have.  The logarithm
of the mixed probability is the code length that an arithmetic coder would need.

The corpus is dealt into chunks.  A chunk's distinct contexts and words are
far fewer than its bytes, so these are what Spark sums over the corpus, what the
tree is built from (contexts with equal last bytes together), and what goes back
to the chunk with its probability when the chunk's texts are scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import cut_lineage
from tillroll.sources.export import read_table

DEPTH = 5  # bytes of context
CHUNK_BYTES = 32 << 20  # of text scored together
PART_GRAMS = 1 << 20  # whose part of the tree one task builds
SLICE = 1 << 20  # positions looked up at once
END = 0xFF  # never part of UTF-8: ends every text, and stands before it
END_WORD = b""  # counts the ends of texts among the words

COUNT_SCHEMA = "chunk int, word binary, gram bigint, n bigint"
SCORE_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double"


# ------------------------------------------------------------ texts as contexts


def lower_bytes(texts: pa.Array) -> list[bytes]:
    """Texts in UTF-8 with A-Z lower-cased; NULL is empty."""
    return [(text or "").encode().lower() for text in texts.to_pylist()]


def context_keys(texts: list[bytes], depth: int) -> Iterator[np.ndarray]:
    """For every byte of the texts and every end its context and itself as one number.

    The last byte of the context comes first, so that sorted numbers keep
    contexts with equal last bytes together.
    """
    gap = bytes([END]) * depth
    data = np.frombuffer(gap + b"".join([t + gap for t in texts]), np.uint8)
    ends = np.cumsum([len(t) + depth for t in texts]) + depth
    wanted = np.ones(len(data), bool)
    for k in range(1, depth):
        wanted[ends - k] = False
    for start in range(depth, len(data), SLICE):
        stop = min(len(data), start + SLICE)
        key = data[start:stop].astype(np.int64)
        for k in range(1, depth + 1):
            key |= data[start - k:stop - k].astype(np.int64) << (8 * (depth - k + 1))
        yield key[wanted[start:stop]]


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, and the place of each key among them."""
    coded = pa.array(keys).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def blocks_of(texts: list[bytes]) -> Iterator[slice]:
    """Consecutive texts of bounded size together; a longer text by itself."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if texts:
        yield slice(start, len(texts))


class ChunkCounts:
    """The distinct words and contexts of a chunk, with their number in the texts to learn from."""

    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.words: Counter[bytes] = Counter({END_WORD: 0})
        self.grams, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, texts: list[bytes], held_out: list[bool]) -> None:
        for learn in (True, False):
            chosen = [text for text, held in zip(texts, held_out) if held != learn]
            self.words[END_WORD] += learn * len(chosen)
            for block in blocks_of(chosen):
                for text in chosen[block]:
                    self.words.update(text.split() if learn else dict.fromkeys(text.split(), 0))
                found = [(keys, np.bincount(where) * learn) for keys, where in map(distinct_keys, context_keys(chosen[block], self.depth))]
                self.grams, where = np.unique(np.concatenate([self.grams, *(k for k, _ in found)]), return_inverse=True)
                self.times = np.bincount(where, np.concatenate([self.times, *(n for _, n in found)])).astype(np.int64)

    def batches(self, chunk: int) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in COUNT_SCHEMA.split(", ")]
        words, grams = len(self.words), len(self.grams)
        for keys, n in (
            ([pa.array(self.words.keys(), pa.binary()), pa.nulls(words, pa.int64())], pa.array(self.words.values(), pa.int64())),
            ([pa.nulls(grams, pa.binary()), pa.array(self.grams)], pa.array(self.times)),
        ):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), chunk, np.int32)), *keys, n], names=names)


def by_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows sorted by chunk, in pieces that each belong to one chunk."""
    for batch in batches:
        chunks = batch.column("chunk").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield int(chunks[start]), batch.slice(start, stop - start)


def count_chunks(dealt: DataFrame, depth: int) -> DataFrame:
    """The words and contexts of every chunk; ``dealt`` is sorted by chunk in each partition."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, group in groupby(by_chunk(batches), key=itemgetter(0)):
            counts = ChunkCounts(depth)
            for _, batch in group:
                counts.add(lower_bytes(batch.column("text")), batch.column("held_out").to_pylist())
            yield from counts.batches(chunk)

    return dealt.select("chunk", "text", "held_out").mapInArrow(counted, COUNT_SCHEMA)


# --------------------------------------------------------------------- the tree


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series."""
    shift = np.sum([np.log(x + k) for k in range(8)], axis=0)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def own_share(own: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """How much a context's own estimate counts beside that of its longer versions."""
    return 1 / (1 + np.exp(np.clip(longer - own, -700, 700)))


def mixed(own: np.ndarray, longer: np.ndarray) -> np.ndarray:
    return np.logaddexp(own, longer) - math.log(2)


def subtree(grams: np.ndarray, times: np.ndarray, depth: int, top: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Weight the contexts from ``depth`` up to ``top`` bytes, for each of the eight bits.

    Yields, per bit: its place among a byte's possible beginnings and its value
    for every gram, the probability of that value, and the nodes of depth
    ``top``: a gram of each, its beginning, zeros, ones and the logarithm of its
    weighted probability.
    """
    symbol = grams & 0xFF
    for bit in range(8):
        begin = (1 << bit) | (symbol >> (8 - bit))
        value = (symbol >> (7 - bit)) & 1
        chance = below = first = None
        for d in range(depth, top - 1, -1):
            context = grams >> (8 * (depth - d + 1))
            _, at, node = np.unique(context * 256 + begin, return_index=True, return_inverse=True)
            ones = np.bincount(node, times * value, len(at))
            zeros = np.bincount(node, times * (1 - value), len(at))
            own = log_estimate(zeros, ones)
            here = (np.where(value, ones[node], zeros[node]) + 0.5) / (zeros + ones + 1)[node]
            if below is None:
                chance, below = here, own
            else:
                longer = np.bincount(node[first], below, len(at))
                share = own_share(own, longer)[node]
                chance, below = share * here + (1 - share) * chance, mixed(own, longer)
            first = at
        yield begin, value, chance, (grams[first], begin[first], zeros, ones, below)


class Crown:
    """The tree's contexts of one and no byte, at most 257 * 255 nodes."""

    def __init__(self, rows: list) -> None:
        zeros, ones, longer = (np.zeros((256, 256)) for _ in range(3))
        for r in rows:
            at = (r["last"], r["begin"])
            zeros[at], ones[at], longer[at] = r["zeros"], r["ones"], r["longer"]
        self.levels = []
        for _ in range(2):
            own = log_estimate(zeros, ones)
            self.levels.append((own_share(own, longer), (ones + 0.5) / (zeros + ones + 1)))
            longer = mixed(own, longer).sum(axis=0, keepdims=True)
            zeros, ones = zeros.sum(axis=0, keepdims=True), ones.sum(axis=0, keepdims=True)

    def mix(self, last: np.ndarray, begin: np.ndarray, value: np.ndarray, chance: np.ndarray) -> np.ndarray:
        for (share, one), row in zip(self.levels, (last, 0)):
            own = np.where(value, one[row, begin], 1 - one[row, begin])
            chance = share[row, begin] * own + (1 - share[row, begin]) * chance
        return chance


def gram_scores(grams: DataFrame, depth: int) -> DataFrame:
    """The logarithm to base 10 of the probability of each gram's byte after its context.

    ``grams`` has each ``gram`` once, with its count ``n``.  Contexts that end
    in the same two bytes meet in one task, which builds their part of the tree.
    """
    parts = grams.count() // PART_GRAMS + 1
    keyed = grams.withColumn("part", F.pmod(F.hash(F.shiftright("gram", 8 * (depth - 1))), F.lit(parts)))

    def summary(group: pa.Table) -> pa.Table:
        keys, times = (group.column(c).to_numpy() for c in ("gram", "n"))
        first, *nodes = [np.concatenate(x) for x in zip(*(part[3] for part in subtree(keys, times, depth, 2)))]
        return pa.table(dict(zip(("last", "begin", "zeros", "ones", "longer"), map(pa.array, (first >> (8 * depth), *nodes)))))

    nodes = keyed.groupBy("part").applyInArrow(summary, "last bigint, begin bigint, zeros double, ones double, longer double")
    crown = nodes.groupBy("last", "begin").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")])
    top = grams.sparkSession.sparkContext.broadcast(Crown(crown.collect()))

    def scored(group: pa.Table) -> pa.Table:
        keys, times = (group.column(c).to_numpy() for c in ("gram", "n"))
        total = np.zeros(len(keys))
        for begin, value, chance, _ in subtree(keys, times, depth, 2):
            total += np.log10(top.value.mix(keys >> (8 * depth), begin, value, chance))
        return pa.table({"gram": keys, "score": total.astype(np.float32)})

    return keyed.groupBy("part").applyInArrow(scored, "gram bigint, score float")


# ---------------------------------------------------------------------- scoring


class ChunkScores:
    """What is known about the words and contexts of a chunk."""

    def __init__(self, depth: int, tokens: int, distinct: int) -> None:
        self.depth, self.tokens = depth, tokens
        self.log_total = math.log10(tokens + distinct + 1)
        self.weight: dict[bytes, float] = {}
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def learn(self, batch: pa.RecordBatch) -> None:
        word, gram, value = (batch.column(c) for c in ("word", "gram", "value"))
        known = word.is_valid()
        self.weight.update(zip(word.filter(known).to_pylist(), np.log10(value.filter(known).to_numpy() + 1.0).tolist()))
        known = gram.is_valid()
        self.parts.append((gram.filter(known).to_numpy(), value.filter(known).to_numpy()))

    def score(self, texts: list[bytes]) -> list[np.ndarray]:
        """The columns of SCORE_SCHEMA."""
        if self.parts:
            keys, values = map(np.concatenate, zip(*self.parts))
            order = np.argsort(keys)
            self.known, self.parts = (keys[order], values[order]), []
        keys, values = self.known
        rows = []
        for text in texts:
            found = [*map(self.weight.get, text.split(), repeat(0.0)), self.weight.get(END_WORD, 0.0)]
            rows.append((len(found), len(found) - found.count(0.0), sum(found) - len(found) * self.log_total))
        scores = []
        for block in blocks_of(texts):
            each = []
            for own, where in map(distinct_keys, context_keys(texts[block], self.depth)):
                each.append(values[np.searchsorted(keys, own)][where])
            starts = np.cumsum([0, *(len(t) + 1 for t in texts[block])])[:-1]
            scores.append(np.add.reduceat(np.concatenate(each), starts, dtype=np.float64))
        n_tokens, n_known, base = map(np.array, zip(*rows))
        score = np.concatenate(scores)
        bits = -score * math.log2(10) / np.array([len(t) + 1 for t in texts])
        return [n_tokens, n_known, np.full(len(texts), self.tokens), base, score, bits]


def score_texts(docs: DataFrame, depth: int = DEPTH, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every text of ``docs``, having learned from those not ``held_out``.

    One row per row of ``docs``: ``doc_id`` and ``held_out``; ``n_tokens``, the
    words between white space and one end; ``n_known``, those seen while
    learning; ``train_tokens``, the tokens learned from; ``base_score``, the
    logarithm to base 10 of the text's probability when tokens are drawn alone,
    by their frequency with one added; ``score``, the same logarithm under the
    context tree; and ``bits_per_byte``, its code length, the end counted as a
    byte.  A-Z are lower-cased.  A NULL text counts as empty; a NULL in
    ``held_out`` as false.  Repeated rows are learned from and scored as often
    as they occur.  An empty table gives an empty result.
    """
    text_size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = text_size // chunk_bytes + 1
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int").alias("chunk"), "doc_id", "text",
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
    )
    tasks = 4 * chunks  # few chunks share a task
    counts = cut_lineage(count_chunks(dealt.repartition(tasks, "chunk").sortWithinPartitions("chunk"), depth), "counts")
    words, grams = (counts.where(F.col(c).isNotNull()).select("chunk", c, "n") for c in ("word", "gram"))

    # A word occurs at most once in each chunk.
    total = F.sum("n").over(Window.partitionBy("word"))
    first = F.col("chunk") == F.min("chunk").over(Window.partitionBy("word"))
    known = cut_lineage(words.select("chunk", "word", total.alias("total"), first.alias("first")).where("total > 0"), "words")
    tokens, distinct = known.where("first").agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    summed = cut_lineage(grams.groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    scores = grams.select("chunk", "gram").join(gram_scores(summed, depth), "gram")

    # In each chunk, what is known comes before the texts.
    known = known.select("chunk", F.lit(0).alias("kind"), "word", F.col("total").cast("float").alias("value"))
    scores = scores.select("chunk", F.lit(0).alias("kind"), "gram", F.col("score").alias("value"))
    texts = dealt.withColumn("kind", F.lit(1))
    together = known.unionByName(scores, allowMissingColumns=True).unionByName(texts, allowMissingColumns=True)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(by_chunk(batches), key=itemgetter(0)):
            model = ChunkScores(depth, tokens, distinct)
            for _, batch in group:
                kind = batch.column("kind").to_numpy()
                cut = int(np.searchsorted(kind, 1))
                if cut:
                    model.learn(batch.slice(0, cut))
                if cut < len(kind):
                    rows = batch.slice(cut)
                    columns = map(pa.array, model.score(lower_bytes(rows.column("text"))))
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("held_out"), *columns], names=names)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, {SCORE_SCHEMA}"
    names = [c.split()[0] for c in schema.split(", ")]
    return together.repartition(tasks, "chunk").sortWithinPartitions("chunk", "kind").mapInArrow(scored, schema)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document; a seventh of them, by a digest of their number, is held out."""
    docs = read_table(spark, source_dir, "documents")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2))
