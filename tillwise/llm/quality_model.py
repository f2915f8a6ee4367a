"""Quality classifier with supervised subword embeddings.

Every word stands for itself and for its character n-grams, all hashed into one table of
vectors; pairs of equal words have a vector too. A document is the average of its vectors, and a softmax over that average gives
the class. Vectors and output weights are learned together by stochastic gradient descent
in numpy, on a bounded sample of labelled documents; scoring runs on all documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwise.llm.common import WordTable, labelled_sample, read_table, slices, sums

SAMPLE_PER_CLASS = 2000
BUCKETS = 1 << 16
DIMENSIONS = 8
EPOCHS = 10
RATE = 0.5
REPEAT = b"\n=="


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, and ``REPEAT`` for each word pair that says one word twice.

    Such pairs share one token, since their own words may occur in no labelled text.
    """
    words = (text or "").encode().split()
    return words + [REPEAT] * sum(map(eq, words, words[1:]))


def features(word: bytes, buckets: int = BUCKETS) -> list[int]:
    """Hashed features of a word: itself and the 3- and 4-byte parts of ``<word>``."""
    marked = b"<" + word + b">"
    parts = [marked, *(marked[i:i + n] for n in (3, 4) for i in range(len(marked) - n + 1))]
    return [zlib.crc32(part) % buckets for part in parts]


@dataclass
class QualityModel:
    """One row of ``vectors`` for each hashed feature, and the softmax layer for two classes."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """What each feature adds to the log-odds of class 1, before averaging."""
        return self.vectors @ (self.output[1] - self.output[0])


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = RATE, seed: int = 1) -> QualityModel:
    """Fit the model to labelled texts (labels 0 and 1); the order of equal input decides ties."""
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)),
                         np.zeros((2, DIMENSIONS)), np.zeros(2))
    known: dict[bytes, list[int]] = {}
    documents = []
    for text in texts:
        words = Counter(tokens(text))
        known.update((w, features(w)) for w in words if w not in known)
        own = [known[w] for w in words]
        counts = np.repeat(np.fromiter(words.values(), float, len(words)), [len(x) for x in own])
        ids, where = np.unique(np.array([i for x in own for i in x], np.int64), return_inverse=True)
        weights = np.bincount(where, counts, len(ids))
        documents.append((ids, weights / max(weights.sum(), 1)))
    steps = epochs * len(documents)
    for step in range(steps):
        if step % len(documents) == 0:
            order = rng.permutation(len(documents))
        at = order[step % len(documents)]
        ids, weights = documents[at]
        mean = weights @ model.vectors[ids]
        logits = model.output @ mean + model.bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[at]] -= 1
        error *= rate * (1 - step / steps)
        pull = error @ model.output
        model.output -= np.outer(error, mean)
        model.bias -= error
        model.vectors[ids] -= np.outer(weights, pull)
    return model


def score(df: DataFrame, model: QualityModel, text: str = "text", output: str = "quality_score") -> DataFrame:
    """``df`` with ``output``: the probability of class 1 for each whole text.

    A null or empty text has what the model says without any word. A column named
    ``output`` is replaced, all others stay.
    """
    df = df.select(*(F.col(f"`{c}`") for c in df.columns if c != output))
    margins, bias = model.margins(), float(model.bias[1] - model.bias[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.empty((0, 2))]  # summed margin and number of features of each word

        def learn(words: list[bytes]) -> None:
            own = [features(word) for word in words]
            counts = np.fromiter(map(len, own), np.int64, len(own))
            total = sums(margins[np.fromiter((i for x in own for i in x), np.int64, int(counts.sum()))], counts)
            known[0] = np.concatenate([known[0], np.column_stack([total, counts])])

        def forget() -> None:
            known[0] = np.empty((0, 2))

        table = WordTable(learn, forget)
        for batch in batches:
            for part in slices(batch, text):
                words, counts = [], []
                for value in part.column(text).to_pylist():
                    own = tokens(value)
                    words += own
                    counts.append(len(own))
                rows = table.rows(words)
                values = known[0][rows]
                counts = np.array(counts, np.int64)
                mean = sums(values[:, 0], counts) / np.maximum(sums(values[:, 1], counts), 1)
                column = pa.array(1 / (1 + np.exp(-(mean + bias))), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, output])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(output, DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with labels learned outside a held-out third.

    One row per document: ``doc_id``, ``held_out``, ``score``, ``predicted``.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, folder, "labels").filter(~held_out)
    sample = sorted(map(tuple, labelled_sample(documents, labels, "quality", SAMPLE_PER_CLASS).collect()), key=str)
    model = train([text for text, _ in sample], [label for _, label in sample])
    return score(documents, model, output="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
