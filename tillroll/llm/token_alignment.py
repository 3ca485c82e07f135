"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes.  Where tokens of both end, a group of
tokens ends, and two tokens are linked when their byte ranges overlap.  How
often two token ids are linked in the corpus tells how well one stands for the
other.

1. The documents are aligned, and the alignments stored.  Every task counts the
   id pairs that are linked in its texts.
2. The distinct pairs are dealt into slices, and each slice gets a minimal
   perfect hash function: it sends n pairs to the numbers below n.  The pairs
   are kept in that order, so a pair that is not among them is recognised.
3. Each task's counts become dense vectors in that order, which are summed in
   a tree.
4. The stored alignments are read once more, and their links look up the sums.

Neither tokenizer joins signs across the start of a gap between words, so a
text is aligned word by word, and each task aligns a repeated word only once.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shingles import mix
from tillroll.session import cut_lineage
from tillroll.sources.export import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Unicode's white space, for use inside a character class.
GAP = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE_PIECE = "\u2581"
BEFORE = "x"  # stands before a word while it is cut, since the second tokenizer adds a space to a text

RUN_WORDS = 4096  # encoded at once
KEPT_BYTES = 3 << 19  # words whose alignment a task keeps before it starts afresh
BLOCK_BYTES = 1 << 20  # texts aligned and stored together
SLICES = 61  # a prime, so that slices are about equally full
FAN_IN = 16  # vectors summed by one task
TABLE_BYTES = 96 << 20  # of the pair table, sent to the executors at once

PAIR_SCHEMA = "task int, pair bigint, n bigint"
SUMMARY_COLUMNS = ["doc_id", "groups_sha256", "counts", "n_best", "count_sum"]
RESULT_COLUMNS = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
)


@dataclass
class Aligned:
    """Words as both tokenizers cut them; ``pairs`` has one entry a link, all else one a word."""

    words: list[str]
    counts: np.ndarray  # columns: tokens of the first, tokens of the second, groups, links
    pairs: np.ndarray
    names: list[str]


def ranked(ranks: bytes) -> dict[bytes, int]:
    """The byte sequences of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class Aligner:
    """Two tokenizers over the same bytes: ranks of byte sequences, and pieces."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        table = ranked(ranks)
        self.ranks = ranks
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.skip = len(self.second.encode(BEFORE))
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.piece = [
            bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace(SPACE_PIECE, " ").encode()
            for i, name in enumerate(names)
        ]
        self.size = len(names)
        if self.size * (max(table.values()) + 1) > 1 << 32:
            raise ValueError("pairs of ids of these vocabularies do not fit 32 bits")
        self.first_width = np.zeros(max(table.values()) + 1, np.int64)
        self.first_width[list(table.values())] = list(map(len, table))
        self.second_width = np.array(list(map(len, self.piece)), np.int64)
        self.label = [f"{i}{end}" for i in range(max(len(self.first_width), self.size)) for end in ",|;"]

        # Some pieces join signs with white space after them, such as line ends;
        # words are not parted where such white space follows.
        gap = GAP + SPACE_PIECE
        joined = "".join({m[0][1] for name in names for m in re.finditer(f"[^{gap}][{gap}]", name)})
        tail = f"(?:[{re.escape(joined)}][{GAP}]*[^{GAP}]*)*" if joined else ""
        self.word = re.compile(f"[{GAP}]*[^{GAP}]+{tail}|[{GAP}]+")
        self.gaps = frozenset(chr(i) for i in range(0x3001) if re.match(f"[{GAP}]", chr(i)))
        # The first tokenizer's pattern cannot match very long gaps, so they are taken out before.
        self.long_gap = re.compile(f"([{GAP}]{{100000,}}(?![^{GAP}]))")

    def words(self, text: str) -> list[str]:
        return self.word.findall(" " + text)

    def _first_ids(self, text: str) -> np.ndarray:
        if not self.long_gap.search(text):
            return self.first.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        unsplit = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=ranked(self.ranks), special_tokens={})
        coders = (self.first, unsplit)
        ids = [coders[k % 2].encode_ordinary(part) for k, part in enumerate(self.long_gap.split(text))]
        return np.fromiter(chain.from_iterable(ids), np.int64)

    def _encoded(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Encode words as one text; of words whose bytes the second tokenizer changes nothing is returned."""
        text = "".join(words)
        ids = self.second.encode(BEFORE + text)[self.skip:]
        if b"".join(map(self.piece.__getitem__, ids)) == text.encode():
            yield words, self._first_ids(text), np.array(ids, np.int64)
        elif len(words) > 1:
            half = len(words) // 2
            yield from self._encoded(words[:half])
            yield from self._encoded(words[half:])

    def align(self, words: list[str]) -> Aligned:
        """Align distinct words, those aside whose bytes a tokenizer changes."""
        whole = [w for w in words if SPACE_PIECE not in w]
        inner = [w for w in whole if w[-1] not in self.gaps]
        runs = [inner[i:i + RUN_WORDS] for i in range(0, len(inner), RUN_WORDS)]
        runs += [[w] for w in whole if w[-1] in self.gaps]  # no word can follow these
        encoded = [x for run in runs for x in self._encoded(run)]
        none = np.zeros(0, np.int64)
        words = [w for run, _, _ in encoded for w in run]
        a, b = (np.concatenate([none, *(x[k] for x in encoded)]) for k in (1, 2))
        width = np.array([len(w.encode()) for w in words], np.int64)

        ends_a, ends_b, ends = np.cumsum(self.first_width[a]), np.cumsum(self.second_width[b]), np.cumsum(width)
        mark = np.zeros(width.sum() + 1, np.uint8)
        mark[ends_a] = 1
        mark[ends_b] += 2
        at = np.flatnonzero(mark)  # every link ends at the end of a token
        ended_a, ended_b = mark[at] & 1, mark[at] >> 1
        pairs = a[np.cumsum(ended_a) - ended_a] * self.size + b[np.cumsum(ended_b) - ended_b]
        borders = at[mark[at] == 3]
        counts = np.stack([np.bincount(np.searchsorted(ends, x), minlength=len(words)) for x in (ends_a, ends_b, borders, at)])
        return Aligned(words, counts, pairs, self._names(a, b, ends_a, ends_b, borders, counts[0] + counts[1]))

    def _names(self, a, b, ends_a, ends_b, borders, n_tokens) -> list[str]:
        """Each word's groups as text: first ids, a bar, second ids, a semicolon."""
        upto_a, upto_b = (np.searchsorted(ends, borders, "right") for ends in (ends_a, ends_b))
        group_a, group_b = (np.searchsorted(borders, ends) for ends in (ends_a, ends_b))
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[upto_a - 1], sign_b[upto_b - 1] = 1, 2
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], upto_b])[group_a]] = a * 3 + sign_a
        order[np.arange(len(b)) + upto_a[group_b]] = b * 3 + sign_b
        labels = [self.label[i] for i in order.tolist()]
        stops = np.cumsum(n_tokens).tolist()
        return ["".join(labels[i:j]) for i, j in zip([0, *stops], stops)]


@lru_cache(maxsize=1)
def aligner(ranks: bytes, pieces: bytes) -> Aligner:
    """The tokenizers, built once per worker process."""
    return Aligner(ranks, pieces)


def forget_aligner() -> None:
    """Free the tokenizers; worker processes outlive the tasks that need them."""
    aligner.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


class Words:
    """The words a task has met lately, with their alignment."""

    def __init__(self, coder: Aligner) -> None:
        self.coder = coder
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.names: list[str] = []
        self.counts = np.zeros((4, 0), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def numbers(self, texts: list[str | None]) -> list[list[int]]:
        """Each text's words by number; none for an empty text or one whose bytes a tokenizer changes."""
        found = [self.coder.words(text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(found)).difference(self.known))
        if new:
            part = self.coder.align(new)
            self.known.update(dict.fromkeys(new, -1))
            self.known.update(zip(part.words, range(len(self.names), len(self.names) + len(part.words))))
            self.names += part.names
            self.counts = np.concatenate([self.counts, part.counts], axis=1)
            self.pairs = np.concatenate([self.pairs, part.pairs])
            self.held += sum(map(len, new))
        known = ([*map(self.known.__getitem__, words)] for words in found)
        return [[] if -1 in numbers else numbers for numbers in known]

    def links(self, numbers: np.ndarray) -> np.ndarray:
        """The linked pairs of some words, one word after another."""
        starts, n = (np.cumsum(self.counts[3]) - self.counts[3])[numbers], self.counts[3][numbers]
        return self.pairs[np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in blocks of bounded text; a longer text stands by itself."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in chain.from_iterable(map(halved, batches)):
        more = text_bytes(batch)
        if held and size + more > BLOCK_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        held.append(batch)
        size += more
    if held:
        yield pa.Table.from_batches(held)


def text_bytes(batch: pa.RecordBatch) -> int:
    return pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0


def halved(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows <= 1 or text_bytes(batch) <= BLOCK_BYTES // 4:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from halved(batch.slice(0, half))
        yield from halved(batch.slice(half))


def packed(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([x.tobytes()], pa.binary()) for x in arrays]


def unpacked(row: dict, column: str, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(row[column], kind)


def aligned_blocks(docs: DataFrame, coder) -> DataFrame:
    """One row per block of documents.

    ``doc_id`` and ``groups_sha256`` have an entry per document.  The other
    columns are packed numbers: four counts per document, how many words it
    has, the number of each word within the block, and the links of each of
    the block's distinct words, with their ids as one number.
    """

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(coder())
        for block in blocks(batches):
            found = words.numbers(block.column("text").to_pylist())
            groups = ["".join(map(words.names.__getitem__, numbers))[:-1] for numbers in found]
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            length = np.array(list(map(len, found)), np.int64)
            every = np.fromiter(chain.from_iterable(found), np.int64, length.sum())
            distinct, local = np.unique(every, return_inverse=True)
            counts = np.stack([sums_of_runs(column[every], length) for column in words.counts])
            lists = [pa.array([block.column("doc_id").to_pylist()], pa.list_(block.schema.field("doc_id").type)),
                     pa.array([digests], pa.list_(pa.string()))]
            numbers = packed(counts, length.astype(np.int32), local.astype(np.int32),
                             words.counts[3][distinct].astype(np.int32), words.links(distinct).astype(np.uint32))
            yield pa.RecordBatch.from_arrays(lists + numbers, names=names)
            if words.held > KEPT_BYTES:
                words.clear()
        words.clear()

    schema = (f"doc_id array<{dict(docs.dtypes)['doc_id']}>, groups_sha256 array<string>, counts binary, "
              "length binary, word binary, links binary, pairs binary")
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(aligned, schema)


def sums_of_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given lengths, some of them empty."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def count_pairs(stored: DataFrame) -> DataFrame:
    """How often each pair of ids is linked, counted by every task for itself."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_aligner()
        task = TaskContext.get().partitionId()
        pairs, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                links = unpacked(row, "links")
                times = np.repeat(np.bincount(unpacked(row, "word"), minlength=len(links)), links)
                merged, where = np.unique(np.concatenate([pairs, unpacked(row, "pairs", np.uint32).astype(np.int64)]), return_inverse=True)
                sums = np.bincount(where, np.concatenate([sums, times])).astype(np.int64)
                pairs = merged
        columns = [pa.array(np.full(len(pairs), task, np.int32)), pa.array(pairs), pa.array(sums)]
        yield pa.RecordBatch.from_arrays(columns, names=["task", "pair", "n"])

    return stored.select("word", "links", "pairs").mapInArrow(counted, PAIR_SCHEMA)


# ------------------------------------------------------- minimal perfect hashing


def hash_levels(keys: np.ndarray) -> list[bytes]:
    """Bit arrays of a minimal perfect hash function for distinct keys.

    A key whose place in the first array no other key shares is marked there;
    the others go on to the next array.  The number of a key is the number of
    marks before its own.
    """
    levels, left = [], keys
    while len(left):
        slots = max(8, len(left) // 4 * 8)
        place = hash_place(left, len(levels), slots)
        alone = np.bincount(place, minlength=slots) == 1
        levels.append(np.packbits(alone).tobytes())
        left = left[~alone[place]]
    return levels


def hash_place(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
    salted = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return (mix(salted) % np.uint64(slots)).astype(np.int64)


class HashFunction:
    """Numbers keys by the bit arrays of :func:`hash_levels`."""

    def __init__(self, levels: Iterable[bytes]) -> None:
        self.marks = [np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool) for level in levels]
        ends = np.cumsum([0, *(m.sum() for m in self.marks)])
        self.ranks = [(np.cumsum(m) + start - 1).astype(np.int32) for m, start in zip(self.marks, ends)]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key the function was not made for, any number or -1."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (marks, ranks) in enumerate(zip(self.marks, self.ranks)):
            place = hash_place(keys[left], level, len(marks))
            hit = marks[place]
            out[left[hit]] = ranks[place[hit]]
            left = left[~hit]
        return out


def pair_functions(observed: DataFrame) -> DataFrame:
    """Per slice of the distinct pairs, their hash function and the pairs in its order."""

    def built(group: pa.Table) -> pa.Table:
        pairs = group.column("pair").to_numpy()
        levels = hash_levels(pairs)
        ordered = np.empty_like(pairs)
        ordered[HashFunction(levels).numbers(pairs)] = pairs
        return pa.table({
            "slice": group.column("slice")[:1], "levels": pa.array([levels], pa.list_(pa.binary())),
            "pairs": pa.array([ordered.tobytes()], pa.binary()),
        })

    pairs = observed.select("pair").distinct().withColumn("slice", (F.col("pair") % SLICES).cast("int"))
    return pairs.groupBy("slice").applyInArrow(built, "slice int, levels array<binary>, pairs binary")


def summed_vectors(observed: DataFrame, functions: DataFrame) -> DataFrame:
    """Per slice the count of every pair, in the order of its hash function."""
    tasks = (observed.agg(F.max("task")).first()[0] or 0) + 1
    branches = -(-tasks // FAN_IN)
    schema = "slice int, branch int, counts binary"

    def vector(key: tuple, counts: pa.Table, function: pa.Table) -> pa.Table:
        if not counts.num_rows:
            return pa.table({"slice": pa.array([], pa.int32()), "branch": pa.array([], pa.int32()), "counts": pa.array([], pa.binary())})
        place = HashFunction(function.column("levels")[0].as_py()).numbers(counts.column("pair").to_numpy())
        size = len(function.column("pairs")[0].as_py()) // 8
        dense = np.bincount(place, counts.column("n").to_numpy(), minlength=size).astype(np.int64)
        return row(key, dense)

    def total(key: tuple, vectors: pa.Table) -> pa.Table:
        return row(key, sum(np.frombuffer(v.as_py(), np.int64) for v in vectors.column("counts")))

    def row(key: tuple, dense: np.ndarray) -> pa.Table:
        slice_, branch = (pa.array([k.as_py()], pa.int32()) for k in key)
        return pa.table({"slice": slice_, "branch": branch, "counts": pa.array([dense.tobytes()], pa.binary())})

    keyed = observed.select(
        (F.col("pair") % SLICES).cast("int").alias("slice"), F.floor(F.col("task") / FAN_IN).cast("int").alias("branch"),
        "pair", "n",
    )
    copies = functions.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(branches - 1))))
    vectors = keyed.groupBy("slice", "branch").cogroup(copies.groupBy("slice", "branch")).applyInArrow(vector, schema)
    while branches > 1:
        branches = -(-branches // FAN_IN)
        up = vectors.withColumn("branch", F.floor(F.col("branch") / FAN_IN).cast("int"))
        vectors = up.groupBy("slice", "branch").applyInArrow(total, schema)
    return vectors.select("slice", "counts")


class PairTable:
    """Some slices of the pair counts, and the highest count of every second id."""

    def __init__(self, rows: list, best: np.ndarray) -> None:
        self.best = best
        self.slices = {
            r["slice"]: (HashFunction(r["levels"]), np.frombuffer(r["pairs"], np.int64), np.frombuffer(r["counts"], np.int64))
            for r in rows
        }

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair; 0 for pairs outside these slices."""
        out = np.zeros(len(pairs), np.int64)
        slices = pairs % SLICES
        order = np.argsort(slices, kind="stable")
        stops = np.searchsorted(slices[order], np.arange(SLICES + 1))
        for k, (function, keys, counts) in self.slices.items():
            own = order[stops[k]:stops[k + 1]]
            number = function.numbers(pairs[own])
            out[own] = np.where((number >= 0) & (keys[number] == pairs[own]), counts[number], 0)
        return out


def highest_counts(table: DataFrame, size: int) -> np.ndarray:
    """The highest count of any pair of each second id: one number per id."""

    def highest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in zip(batch.column("pairs"), batch.column("counts")):
                top = np.zeros(size, np.int64)
                np.maximum.at(top, np.frombuffer(pairs.as_py(), np.int64) % size, np.frombuffer(counts.as_py(), np.int64))
                ids = np.flatnonzero(top)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(top[ids])], names=["id", "n"])

    out = np.zeros(size, np.int64)
    rows = table.select("pairs", "counts").mapInArrow(highest, "id bigint, n bigint").groupBy("id").agg(F.max("n").alias("n"))
    for row in rows.collect():  # at most one row per id of the vocabulary
        out[row["id"]] = row["n"]
    return out


def look_up(stored: DataFrame, size: int, shared, kept: list[str]) -> DataFrame:
    """Per block, add what one part of the pair table says to ``n_best`` and
    ``count_sum``, packed like the rest, and return the columns ``kept``."""
    names = stored.columns

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_aligner()
        table = PairTable(*shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).select(["length", "word", "links", "pairs", "n_best", "count_sum"]).to_pylist()
                links, length, word = unpacked(row, "links"), unpacked(row, "length"), unpacked(row, "word")
                distinct, where = np.unique(unpacked(row, "pairs", np.uint32).astype(np.int64), return_inverse=True)
                counts = table.counts(distinct)
                best = (counts > 0) & (counts == table.best[distinct % size])
                out = batch.slice(i, 1)
                for column, values in (("n_best", best.astype(np.int64)), ("count_sum", counts)):
                    sums = sums_of_runs(sums_of_runs(values[where], links)[word], length)
                    before = unpacked(row, column, np.int64)
                    (cell,) = packed(sums + before if len(before) else sums)
                    out = out.set_column(names.index(column), column, cell)
                yield out.select(kept)

    return stored.mapInArrow(found, stored.select(kept).schema)


def per_document(stored: DataFrame, doc_type: str) -> DataFrame:
    """One row per document from the packed blocks."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["doc_id", "groups_sha256"]).to_pylist()):
                docs, digests = (batch.column(c).slice(i, 1).flatten() for c in ("doc_id", "groups_sha256"))
                counts = unpacked(row, "counts", np.int64).reshape(4, -1)
                sums = [unpacked(row, c, np.int64) for c in ("n_best", "count_sum")]
                yield pa.RecordBatch.from_arrays([docs, *map(pa.array, [*counts, *sums]), digests], names=names)

    schema = f"doc_id {doc_type}, {RESULT_COLUMNS}"
    names = [c.split()[0] for c in schema.split(", ")]
    return stored.mapInArrow(rows, schema)


def align_tokens(docs: DataFrame, folder: str, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Per row of ``docs`` its tokens, groups and links, and how common its links are.

    ``folder`` holds the vocabularies.  Both tokenizers encode a space followed
    by the text.  ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups
    that end where both do, ``n_links`` the overlapping pairs, ``count_sum``
    adds up how often each link's ids are linked in all of ``docs``, and
    ``n_best`` counts links whose number is the highest of their second id.
    ``groups_sha256`` digests the ids of all groups.  A NULL or empty text, or
    one whose bytes a tokenizer changes, has zeros and an empty digest, and
    counts for nothing.  Repeated rows count as often as they occur; an empty
    table gives an empty result; only ``doc_id`` and ``text`` are read.

    The pair table goes to the executors in parts of ``table_bytes`` at most,
    with one more pass over the stored alignments for each further part.
    """
    spark = docs.sparkSession
    with open(os.path.join(folder, RANKS_FILE), "rb") as ranks, open(os.path.join(folder, PIECES_FILE), "rb") as pieces:
        files = spark.sparkContext.broadcast((ranks.read(), pieces.read()))

    def coder() -> Aligner:
        return aligner(*files.value)

    stored = cut_lineage(aligned_blocks(docs, coder), "alignments")
    observed = cut_lineage(count_pairs(stored), "pairs")
    functions = cut_lineage(pair_functions(observed), "functions")
    table = cut_lineage(functions.join(summed_vectors(observed, functions), "slice"), "counts")
    size = coder().size
    best = highest_counts(table, size)

    held = F.length("pairs") + F.length("counts") + F.aggregate("levels", F.lit(0), lambda n, x: n + F.length(x) * 40)
    parts: list[list[int]] = [[]]
    room = table_bytes
    for row in table.select("slice", held.alias("bytes")).orderBy("slice").collect():  # one row per slice
        if parts[-1] and row["bytes"] > room:
            parts.append([])
            room = table_bytes
        parts[-1].append(row["slice"])
        room -= row["bytes"]
    stored = stored.withColumns({"n_best": F.lit(b""), "count_sum": F.lit(b"")})
    for part in parts:
        rows = [r.asDict() for r in table.where(F.col("slice").isin(part)).collect()]
        kept = SUMMARY_COLUMNS if part is parts[-1] else stored.columns
        stored = cut_lineage(look_up(stored, size, spark.sparkContext.broadcast((rows, best)), kept), "links")
    return per_document(stored, dict(docs.dtypes)["doc_id"])


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's alignment between the two vocabularies in ``TOKENIZER_DIR``."""
    return align_tokens(read_table(spark, source_dir, "documents"), os.environ["TOKENIZER_DIR"])
