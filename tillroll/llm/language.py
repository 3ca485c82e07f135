"""Language identification by words first, then by ever shorter character runs.

A word the model has met scores its log frequency in each language.  An unseen
word is read from left to right: at each letter the longest known character
run (up to four letters) that starts there scores its log frequency.  The
language with the highest sum over a text wins.

The model is fitted on a bounded number of labelled documents; every document
is then classified on its whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.memory import return_freed_memory
from tillroll.llm.text import free_name
from tillroll.session import cut_lineage
from tillroll.sources.export import read_table

# Bounds that languages share evenly; what a small language leaves over goes to the others.
FIT_ROWS = 10_000  # labelled documents the model is fitted on, about
LEAST_ROWS = 100  # documents of each language that are fitted on in any case, about
LONGEST_RUN = 4
UNKNOWN = "und"
MIN_SCORE = 0.5  # documents whose best language is less likely than this are rejected
CACHED_WORDS = 200_000

_LETTERS = regex.compile(r"\p{L}+")


class LanguageModel:
    """Log frequencies of words and character runs per language.

    Both are fitted on tables of ``lang``, ``entry`` and ``count``.
    """

    def __init__(self, words: pa.Table, runs: pa.Table) -> None:
        self.languages = sorted(set(words["lang"].unique().to_pylist()))
        # Rows of scores by word: the words that the model has met, then unseen words of the current task.
        self.row, self.scores = self._log_frequencies(words, lambda word: 0)
        self.met = len(self.row)
        self.runs, self.run_rows = self._log_frequencies(runs, len)
        self.floor = np.zeros(len(self.languages))

    def _log_frequencies(self, table: pa.Table, family: Callable[[str], int]) -> tuple[dict[str, int], np.ndarray]:
        """The row of each entry, and rows of its smoothed log frequency in every language.

        Frequencies are those within an entry's family: runs compete with runs of their length.
        """
        coded = table["entry"].combine_chunks().dictionary_encode()
        entries = coded.dictionary.to_pylist()
        place = {lang: i for i, lang in enumerate(self.languages)}
        rows = np.full((len(entries), len(place)), 0.5)
        rows[coded.indices.to_numpy(), [place[lang] for lang in table["lang"].to_pylist()]] += table["count"].to_numpy()
        families = np.array([family(entry) for entry in entries], np.int64)
        for one in np.unique(families):
            members = families == one
            rows[members] = np.log(rows[members] / rows[members].sum(axis=0))
        return {entry: i for i, entry in enumerate(entries)}, rows

    def unseen_scores(self, word: str) -> np.ndarray:
        framed = f"<{word}>"
        total, hits = self.floor.copy(), 0
        for start in range(len(framed)):
            for size in range(LONGEST_RUN, 0, -1):
                run = self.runs.get(framed[start:start + size])
                if run is not None:
                    total += self.run_rows[run]
                    hits += 1
                    break
        return total / max(hits, 1)

    def forget(self) -> None:
        """Free the scores kept of unseen words; worker processes outlive their tasks."""
        while len(self.row) > self.met:
            self.row.popitem()
        self.scores = self.scores[: self.met].copy()

    def _row_of(self, word: str) -> int:
        at = self.row[word] = len(self.row)
        if at == len(self.scores):
            self.scores = np.concatenate([self.scores, np.empty((CACHED_WORDS // 8, len(self.languages)))])
        self.scores[at] = self.unseen_scores(word)
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = _LETTERS.findall((text or "").lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0
        if len(self.row) - self.met > CACHED_WORDS:
            self.forget()
        rows = [self._row_of(word) if at is None else at for at, word in zip(map(self.row.get, words), words)]
        total = self.scores[rows].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], 1 / float(np.exp(np.maximum(total - total[best], -700)).sum())


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of fitting: the CRC-32 of its id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def even_share(sizes: list[int], total: int) -> int:
    """The most that each of several groups can give, or all it has, for ``total`` together."""
    left = total
    for i, size in enumerate(sorted(sizes)):
        share = left // (len(sizes) - i)
        if size > share:
            return share
        left -= size
    return max(sizes, default=0)


def fit(docs: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fit on about ``fit_rows`` labelled documents that are not held out, drawn per language by a hash of their ids."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    share = max(even_share(list(sizes.values()), fit_rows), LEAST_ROWS)
    crowded = {lang: share / size for lang, size in sizes.items() if size > share}
    sample = labelled
    if crowded:
        part = F.create_map(*[F.lit(value) for pair in crowded.items() for value in pair])[F.col("lang")]
        sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.coalesce(part, F.lit(1.0)) * (1 << 30))
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    counts = cut_lineage(
        sample.select("lang", F.explode(words).alias("entry")).groupBy("lang", "entry").count(), "words"
    )
    framed = F.concat(F.lit("<"), F.col("entry"), F.lit(">"))
    runs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(LONGEST_RUN)),
        lambda n: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1))), lambda i: F.substring(framed, i, n)
        ),
    ))
    pieces = counts.select("lang", "count", F.explode(runs).alias("entry")).groupBy("lang", "entry").agg(
        F.sum("count").alias("count")
    )

    return LanguageModel(counts.toArrow(), pieces.toArrow())


def classify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with its ``language`` and a ``score`` (0 to 1), read from ``text`` alone.

    A NULL text and a text without letters are ``und`` with score 0.  Of
    equally likely languages the first in alphabetical order wins.  Columns of
    ``docs`` that already carry these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(language, score)

    def classified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, language, score],
            )
        shared.value.forget()
        return_freed_memory()

    schema = T.StructType([*docs.schema.fields, T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())])
    return docs.mapInArrow(classified, schema)


def known_language(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, with their columns as they are."""
    language, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    found = classify(docs, fit(docs), language, score)
    return found.where((F.col(language) != UNKNOWN) & (F.col(score) >= min_score)).select(*docs.columns)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, source_dir, "documents")
    found = classify(docs.select("doc_id", "text"), fit(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
