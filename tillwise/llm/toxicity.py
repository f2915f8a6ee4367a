"""Toxicity scores from a weighted lexicon.

Texts and terms are folded: look-alike letters of other alphabets, digits and signs that
stand in for letters, and case. One Aho-Corasick automaton finds all terms and exception
phrases in a single pass over a text. A term counts where a word starts, not inside an
exception phrase, and the sum of weights is normalised by the text's length.

Weights are log-odds learned from labelled documents: whole words, and word beginnings,
which catch inflected and compounded forms.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwise.llm.common import labelled_sample, read_table, slices

# Letters of other alphabets that look like Latin ones, and the Latin ones.
LOOKALIKES = dict(zip("авеікмнорстухѕјԁԛԝαβεικνορτυχοѡ", "abeikmhopctyxsjdqwabeiknoptuxow", strict=True))
# Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Abuse that needs no evidence from labels, with the weight of a term seen often.
SEED_TERMS = ("idiot", "moron", "scum", "stupid", "loser", "worthless", "pathetic", "disgusting", "trash", "clown")
SEED_WEIGHT = 4.0
# Harmless phrases that hold a term.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "class clown")
SEPARATORS = " \t\n\v\f\r.,;:!?\"'()[]{}<>*_~|/\\-"
SAMPLE_PER_CLASS = 4000
THRESHOLD = 0.3
# Puts the threshold between a term's chance occurrences and its use in abuse.
STEEPNESS = 0.22


def folding() -> dict[int, str]:
    """Translation table for lower-cased text; anything between words becomes a space."""
    return str.maketrans(LOOKALIKES | SUBSTITUTES | dict.fromkeys(SEPARATORS, " "))


def fold(text: str, table: dict[int, str]) -> str:
    """Folded text with one space around it, so that a term can ask for a word's start."""
    return f" {text.lower().translate(table)} "


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "label", min_share: float = 0.02,
                  min_weight: float = 2.5) -> dict[str, float]:
    """Terms and their weights from labelled documents, added to the seed terms.

    ``labelled`` has ``text`` and ``label`` (1 toxic, 0 not) for a bounded number of rows.
    Terms are whole words (`` word ``) and word beginnings of 4 to 7 letters (`` begi``).
    A term's weight is the logarithm of its rate among the words of toxic documents over
    that in the others. It is kept from ``min_weight`` on if ``min_share`` of the toxic
    documents have it, and more of them than chance explains by three standard errors.
    Beginnings that are kept replace longer forms.
    """
    table = folding()

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, mark in zip(batch.column(text).to_pylist(), batch.column(label).to_pylist()):
                words = fold(value or "", table).split()
                found = Counter(f" {w} " for w in words if len(w) > 2)
                found.update(f" {w[:n]}" for w in words for n in range(4, 8) if len(w) >= n)
                found[""] = len(words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.string()), pa.array(found.values(), pa.int64()),
                     pa.array([mark] * len(found), pa.int32())], ["term", "n", "toxic"])

    counts = labelled.select(text, F.col(label).cast("int").alias(label)).mapInArrow(
        terms, "term string, n long, toxic int").groupBy("term").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"),
        F.sum("toxic").alias("docs"), F.sum(1 - F.col("toxic")).alias("others"))
    lexicon = {f" {term} ": SEED_WEIGHT for term in SEED_TERMS}
    total = counts.filter("term = ''").first()
    if total is None:
        return lexicon
    weight = F.log((F.col("bad") + 0.5) / (total.bad + 1)) - F.log((F.col("good") + 0.5) / (total.good + 1))
    by_chance = (F.col("others") + 1) * total.docs / (total.others + 1)
    sure = F.col("docs") - 3 * F.sqrt("docs") >= by_chance
    kept = {r.term: r.weight for r in counts.filter(sure & (F.col("docs") >= min_share * total.docs)).withColumn(
        "weight", weight).filter((F.col("weight") >= min_weight) & (F.col("term") != "")).collect()}
    for term in sorted(kept, key=len):
        if not any(term[:n] in lexicon for n in range(5, len(term))):
            lexicon[term] = max(kept[term], lexicon.get(term, 0.0))
    return lexicon


def score(df: DataFrame, lexicon: dict[str, float], text: str = "text", exceptions: tuple[str, ...] = EXCEPTIONS,
          output: str = "toxicity") -> DataFrame:
    """``df`` with ``output``: 0 (nothing found) to 1, from each whole text.

    The weights found are summed, divided by 0.5 + words / 100 and mapped to 0-1. Null
    and empty texts score 0. A column named ``output`` is replaced.
    """
    kept = [c for c in df.columns if c != output]
    df = df.select(*(F.col(f"`{c}`") for c in kept))
    table = folding()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term, weight in lexicon.items():
            automaton.add_word(term, (len(term), weight))
        for phrase in exceptions:
            folded = fold(phrase, table)
            automaton.add_word(folded, (len(folded), None))
        automaton.make_automaton()

        def one(value: str) -> float:
            folded = fold(value, table)
            found: dict[int, float] = {}
            free_from = []
            for end, (length, weight) in automaton.iter(folded):
                start = end - length + 1
                if weight is None:
                    free_from.append((start, end))
                else:
                    found[start] = max(found.get(start, 0.0), weight)
            free_from.sort()
            starts, reach = [a for a, _ in free_from], [0, *accumulate((b for _, b in free_from), max)]
            total = sum(w for at, w in found.items() if reach[bisect_right(starts, at)] <= at)
            return 1 - math.exp(-STEEPNESS * total / (0.5 + len(folded.split()) / 100)) if total else 0.0

        for batch in batches:
            for part in slices(batch, text):
                scores = pa.array([one(x) if x else 0.0 for x in part.column(text).to_pylist()], pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, output])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(output, DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with labels learned outside a held-out quarter.

    One row per document: ``doc_id``, ``held_out``, ``score``, ``predicted``.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").filter(~held_out)
    lexicon = learn_lexicon(labelled_sample(documents, labels, "toxic", SAMPLE_PER_CLASS))
    return score(documents, lexicon, output="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
