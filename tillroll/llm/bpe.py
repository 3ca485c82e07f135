"""Byte-pair encoding by backtracking over longest token matches, and decoding.

Byte-pair encoding merges neighbouring pieces in the order of a merge list.
The same result comes from a scan over the finished text: a sequence of tokens
is the encoding exactly when every two neighbours are *compatible*, that is,
no earlier merge would have joined pieces across their border.  The encoder
takes the longest token at each place (found by an Aho-Corasick automaton),
checks it against the token before, and steps back to a shorter token where
the two do not fit.  Places that led nowhere are marked, so no place is tried
twice and the time is linear in the text.

Words repeat, so each task keeps the encodings of the words it has met.
Decoding copies each id's bytes out of one buffer by an offset table.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.memory import return_freed_memory
from tillroll.sources.export import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

# How byte-level encoders split text before merging: contractions, words,
# numbers and other signs, each with one leading space, then white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Encodings of distinct words kept by one task before it starts afresh.
KEPT_WORDS = 400_000
# Neighbouring tokens for which one task keeps whether they are compatible.
KEPT_PAIRS = 50_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level vocabulary read from the text of a tokenizer JSON file."""

    def __init__(self, source: str) -> None:
        data = json.loads(source)
        alphabet = byte_alphabet()
        vocab = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        pieces = {i: bytes(alphabet[c] for c in w) for w, i in vocab.items() if w not in self.special}
        whole = pieces | {i: text.encode() for text, i in self.special.items()}
        self.size = max(whole) + 1
        self.piece = [whole.get(i, b"") for i in range(self.size)]
        self.width = [len(p) for p in self.piece]
        self.lengths = np.array(self.width, dtype=np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.buffer = np.frombuffer(b"".join(self.piece), dtype=np.uint8)
        self.decimal = [str(i) for i in range(self.size)]

        self.pair_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, joined = vocab[left], vocab[right], vocab[left + right]
            self.pair_rank.setdefault((a, b), rank)
            self.parts.setdefault(joined, (a, b, rank))

        self.ids = {p: i for i, p in pieces.items() if len(p) == 1 or i in self.parts}
        self.shorter = {i: self._longest_start(p) for p, i in self.ids.items()}
        self.matcher = ahocorasick.Automaton()
        for p, i in self.ids.items():
            self.matcher.add_word(p.decode("latin-1"), i)
        self.matcher.make_automaton()
        self.compatible = lru_cache(maxsize=KEPT_PAIRS)(self._compatible)
        specials = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.special_pattern = regex.compile(f"({specials})") if specials else None
        self.known: dict[str, bytes] = {}

    def _longest_start(self, piece: bytes) -> int | None:
        """The longest other token that ``piece`` starts with."""
        return next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Pieces along one edge of a token, each with the rank of the merge that used it up."""
        out, until = [(token, float("inf"))], token
        while until in self.parts:
            rank = self.parts[until][2]
            until = self.parts[until][side]
            out.append((until, rank))
        return out

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins a piece that ends ``left`` with one that starts ``right``.

        Such a merge comes first when its rank is below the ranks that use up
        the two pieces; of equal merges the one further left comes first.
        """
        starts = self._edge(right, 0)
        for a, used_a in self._edge(left, 1):
            for b, used_b in starts:
                rank = self.pair_rank.get((a, b))
                if rank is not None and rank < used_a and rank <= used_b:
                    return False
        return True

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        if word in self.ids:
            return [self.ids[word]]
        width, shorter, compatible = self.width, self.shorter, self.compatible
        longest: list[int | None] = [None] * (len(word) + 1)
        for end, token in self.matcher.iter(word.decode("latin-1")):
            longest[end + 1 - width[token]] = token  # later matches from one place are longer
        open_at = bytearray(b"\x01") * (len(word) + 1)
        out: list[int] = []
        before, at, token = -1, 0, longest[0]
        while token is not None:
            end = at + width[token]
            if open_at[end] and (before < 0 or compatible(before, token)):
                out.append(token)
                before, at, token = token, end, longest[end]
            elif shorter[token] is not None:
                token = shorter[token]
            else:
                open_at[at] = 0
                token = out.pop()
                at -= width[token]
                before = out[-1] if out else -1
        return out

    def _remember(self, word: str) -> bytes:
        if len(self.known) >= KEPT_WORDS:
            self.known.clear()
        ids = self.encode_word(word.encode())
        entry = self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        return entry

    def _entries(self, text: str) -> list[bytes]:
        """The packed ids of each word of a text, special tokens aside."""
        words = SPLIT.findall(text)
        return [entry or self._remember(word) for entry, word in zip(map(self.known.get, words), words)]

    def encode(self, text: str) -> tuple[np.ndarray, str]:
        """Ids of a text, and the same ids in decimal joined by commas."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            entries = self._entries(text)
        else:
            entries = []
            for part in self.special_pattern.split(text):
                token = self.special.get(part)
                entries += self._entries(part) if token is None else [struct.pack("<I", token)]
        ids = np.frombuffer(b"".join(entries), dtype="<u4")
        return ids, ",".join(map(self.decimal.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are not UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        place = np.arange(ends[-1] if len(ends) else 0)
        place += np.repeat(self.offsets[ids] - (ends - lengths), lengths)
        return self.buffer[place].tobytes().decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def vocabulary(source: str) -> Vocabulary:
    """A vocabulary, built once until :func:`free_vocabularies` is called."""
    return Vocabulary(source)


def free_vocabularies() -> None:
    """Free vocabularies and what they kept of earlier words; worker processes outlive their tasks."""
    vocabulary.cache_clear()
    return_freed_memory()  # collects garbage too, since a vocabulary refers to itself


def encode_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text and decode it again.

    One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the decimal ids joined by commas) and ``decoded_sha256`` (of the decoded
    text in UTF-8).  A NULL text counts as empty and has no tokens.  Repeated
    rows are encoded as often as they occur; an empty table gives an empty
    result; only ``doc_id`` and ``text`` are read.  The names of special
    tokens inside a text become those tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary(shared.value)
        for batch in batches:
            counts, ids_hash, text_hash = [], [], []
            for text in batch.column("text"):
                ids, decimal = coder.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_hash.append(hashlib.sha256(decimal.encode()).hexdigest())
                text_hash.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()),
                 pa.array(text_hash, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        del coder
        free_vocabularies()

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return encode_decode(read_table(spark, source_dir, "documents"), tokenizer_path())
