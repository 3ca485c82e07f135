"""Token alignment against a plain version that compares every pair of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm.bpe import byte_alphabet
from tillroll.llm.token_alignment import HashFunction, align_tokens, hash_levels

# Made up for the test: white space of all kinds, special signs, and a piece's space sign.
TEXTS = [
    "The cat sat on the mat.", "the cat  sat", None, "", " ", "  \n\n x\r\n  y;\r\n", "<|endoftext|> and </s>", "a▁b",
    "été naïve 日本語 \U0001f600 Ａ", "it's 1234 don't", "a\tb\x0bc\x85d　e​f", "x" * 3000,
    "word " * 50, "trailing   ", "\n", "\r", "a\r b\r\r\nc", "The cat sat on the mat.", "\x00\x1c\x1d z",
]


def tokens_of(folder):
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = byte_alphabet()

    def cut(text):
        a = [(i, bytes(map(alphabet.get, first.id_to_token(i)))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in second.encode(text):
            name = second.id_to_piece(i)
            b.append((i, bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        return (a, b) if text and b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else ([], [])

    return cut


def spans(tokens):
    at, out = 0, []
    for i, piece in tokens:
        out.append((i, at, at + len(piece)))
        at += len(piece)
    return out


def brute_force(texts, folder):
    cut = tokens_of(folder)
    docs, totals = [], Counter()
    for text in texts:
        a, b = map(spans, cut(text or ""))
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        totals.update(links)
        docs.append((a, b, links))
    best = defaultdict(int)
    for (_, y), n in totals.items():
        best[y] = max(best[y], n)
    out = []
    for a, b, links in docs:
        borders = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
            for start, end in zip([0, *borders], borders)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((
            len(a), len(b), len(groups), len(links), sum(totals[x] == best[x[1]] for x in links),
            sum(totals[x] for x in links), digest,
        ))
    return out


@pytest.mark.parametrize("table_bytes", [1 << 20, 2000])
def test_equals_comparing_every_pair_of_tokens(spark, table_bytes):
    folder = os.environ["TOKENIZER_DIR"]
    rows = [(i if i != 4 else None, text, i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_best int").repartition(5)
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(docs, folder, table_bytes).collect()}
    want = {doc: row for (doc, _, _), row in zip(rows, brute_force(TEXTS, folder))}
    assert got == want


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert align_tokens(docs, os.environ["TOKENIZER_DIR"]).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 9, 5000])
def test_hash_function_is_minimal_and_perfect(n):
    keys = np.random.default_rng(n).choice(10**12, n, replace=False)
    assert sorted(HashFunction(hash_levels(keys)).numbers(keys)) == list(range(n))


def test_a_very_long_gap_between_words(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_200_000 + "b")], "doc_id bigint, text string")
    row = align_tokens(docs, os.environ["TOKENIZER_DIR"]).first()
    assert row["n_a"] > row["n_b"] > 0 and row["n_links"] == row["n_a"] + row["n_b"] - row["n_groups"]
