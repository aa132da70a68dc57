"""Language identification by cross-parsing entropy.

For each language, labelled text gives a reference: its most frequent words,
indexed by a suffix automaton. A text is parsed against a reference into as
few phrases as possible, each the longest match that the reference holds. A
phrase costs about log2 of the reference's length in bits, so the language
that needs the fewest phrases, normalised by that cost, describes the text
best. Phrases end at white space, so a word's phrase counts are found once
and remembered.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.labelled import sample
from strata.llm.text import LONG_WORD, free_memory, remainder

SAMPLE_ROWS = 8000  # labelled texts read for the references
REFERENCE_CHARS = 40_000  # longest reference of a language
KNOWN_WORDS = 200_000  # words that a worker remembers
UNKNOWN = "und"
SHORTEST_PHRASE = 1.25  # mean characters of a phrase; hex dumps and random letters stay below, texts with whole words above
FEWEST_PHRASES = 20  # fewer tell too little to say that a text is in no language


class SuffixAutomaton:
    """Recognises every substring of one text."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for ch in text:
            state = len(self.next)
            self.next.append({})
            link.append(0), length.append(length[last] + 1)
            p, last = last, state
            while p >= 0 and ch not in self.next[p]:
                self.next[p][ch] = state
                p = link[p]
            if p < 0:
                continue
            q = self.next[p][ch]
            if length[q] == length[p] + 1:
                link[state] = q
                continue
            copy = len(self.next)
            self.next.append(dict(self.next[q]))
            link.append(link[q]), length.append(length[p] + 1)
            while p >= 0 and self.next[p].get(ch) == q:
                self.next[p][ch] = copy
                p = link[p]
            link[q] = link[state] = copy

    def phrases(self, word: str) -> int:
        """How many longest matches cover a word; an unseen character is a phrase."""
        count = state = 0
        for ch in word:
            after = self.next[state].get(ch)
            if after is None:
                count += state > 0
                after = self.next[0].get(ch, 0)
                count += after == 0
            state = after
        return count + (state > 0)


class PhraseCounts(dict):
    """How many phrases words need in each language: maps words to rows of a
    table, remembered up to a fixed number of words."""

    def __init__(self, references: list[str], limit: int = KNOWN_WORDS):
        super().__init__()
        self.automata, self.limit = [SuffixAutomaton(r) for r in references], limit
        self.table = np.zeros((limit, len(references)), np.int32)

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.table[place] = [a.phrases(word) for a in self.automata]
        return place

    def total(self, found: list[str]) -> np.ndarray:
        """Phrases that a text's words need together, by language."""
        total = np.zeros(len(self.automata), np.int64)
        for start in range(0, len(found), self.limit):
            part = found[start : start + self.limit]
            if len(self) + len(part) > self.limit:
                self.clear()
            short = [w for w in part if len(w) <= LONG_WORD]
            total += self.table[list(map(self.__getitem__, short))].sum(0)
            for word in part if len(short) < len(part) else ():
                if len(word) > LONG_WORD:
                    total += [a.phrases(word) for a in self.automata]
        return total


class Identifier:
    """Parses texts against the references of all languages."""

    def __init__(self, references: dict[str, str]):
        self.references = dict(sorted(references.items()))
        # What one phrase costs.
        self.bits = np.array([math.log2(len(r) + 2) for r in self.references.values()])
        self._counts = None

    def __getstate__(self):
        return self.__dict__ | {"_counts": None}

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """The language of a whole text, a confidence from 0 to 1 (how much
        dearer, in proportion, the second-best language describes it), and
        whether the text is in a language at all, as far as references tell."""
        found = (text or "").lower().split()
        if not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, False
        if not self.references:
            return UNKNOWN, 0.0, True
        if self._counts is None:  # automata are built once per worker
            free_memory()
            self._counts = PhraseCounts(list(self.references.values()))
        phrases = self._counts.total(found)
        total = phrases * self.bits
        order = np.argsort(total, kind="stable")
        rival = total[order[1]] if len(order) > 1 else 2 * total[order[0]]
        fewest = phrases[order[0]]
        written = fewest < FEWEST_PHRASES or sum(map(len, found)) >= SHORTEST_PHRASE * fewest
        return list(self.references)[order[0]], float(1 - total[order[0]] / rival) if rival else 0.0, bool(written)


def train(docs: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS, reference_chars: int = REFERENCE_CHARS) -> Identifier:
    """References from about ``sample_rows`` texts, evenly over the languages,
    at most ``reference_chars`` characters for each language.

    A reference holds a language's words by falling frequency, once each.
    """
    rows, _ = sample(docs.where(learn & F.col("lang").isNotNull()).select("doc_id", "text", "lang"), sample_rows, "lang")
    each = rows.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word rlike '[\\\\p{L}]'")
    counts = each.groupBy("lang", "word").count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    used = F.sum(F.length("word") + 1).over(order.rowsBetween(Window.unboundedPreceding, 0))
    kept = counts.select("lang", "word", used.alias("used"), F.row_number().over(order).alias("place")).where(F.col("used") <= reference_chars)
    texts = kept.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("words"))
    return Identifier({r["lang"]: " " + " ".join(r["words"]) + " " for r in texts.collect()})


def identify_texts(docs: DataFrame, model: Identifier, column: str = "language") -> DataFrame:
    """All columns of ``docs`` with ``column``, a struct of ``lang``, ``confidence`` and ``written``.

    ``und`` with confidence 0 when the text is null or holds no letter, or
    when no reference could be learned. Ties go to the first language by
    name. ``written`` is false for texts without any letter and for those that
    no reference describes, such as hex dumps; without references, every text
    with a letter counts as written. A column of that name in ``docs`` is
    replaced.
    """

    @F.pandas_udf("lang string, confidence double, written boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.identify(t) for t in texts], columns=["lang", "confidence", "written"])

    return docs.withColumn(column, language(F.coalesce("text", F.lit(""))))


def document_languages(spark, root: str) -> DataFrame:
    """Language of all documents; about a quarter of them are held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    found = identify_texts(docs.select("doc_id", "text"), train(docs, ~held_out))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.confidence").alias("score")
    )
