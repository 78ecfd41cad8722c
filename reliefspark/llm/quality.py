"""Quality of documents: a linear classifier over learned word and character n-gram vectors."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reliefspark.llm.labelled import labelled_texts
from reliefspark.llm.tokens import release_memory
from reliefspark.llm.words import mix, prefix_hashes, small_batches, word_hashes

#: Lengths in bytes of the character n-grams.
GRAMS = (3, 5)
#: Hash buckets for words, and for each length of n-grams, as a power of two.
BITS = 17


def _buckets(texts: Iterable[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(bucket of each feature in order, features of each text) for words and for n-grams of each length."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    shift = np.uint64(64 - BITS)
    words, counts = word_hashes(texts, lower=False)
    features = (words >> shift).astype(np.int32)
    again = np.append(False, words[1:] == words[:-1])[: len(words)]
    again[(np.cumsum(counts) - counts)[counts > 0]] = False  # a text's first word follows none
    features[again] = len(GRAMS) + 1 << BITS  # any word that repeats the one before
    out = [(features, counts)]
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    prefix, down = prefix_hashes(np.frombuffer(b"".join(parts), dtype=np.uint8))
    for k, n in enumerate(GRAMS, 1):
        if len(prefix) <= n:
            out.append((np.zeros(0, dtype=np.int32), np.zeros_like(sizes)))
            continue
        grams = (mix((prefix[n:] - prefix[:-n]) * down[: len(prefix) - n]) >> shift).astype(np.int32)
        if len(parts) > 1:  # without those that reach into the next text
            last = np.concatenate([np.arange(max(s, e - n + 1), min(e, len(grams)))
                                   for s, e in zip(np.cumsum(sizes) - sizes, np.cumsum(sizes))])
            grams = np.delete(grams, last)
        out.append((grams + (k << BITS), np.maximum(sizes - n + 1, 0)))
    return out


class QualityModel:
    """Vectors of hashed features, averaged over a document, with a softmax over two classes.

    Both layers are linear, so a trained model is kept as one weight per feature.
    """

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    @classmethod
    def train(cls, texts: list[str | None], labels: np.ndarray, size: int = 8, epochs: int = 4, rate: float = 0.5,
              seed: int = 1) -> QualityModel:
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1 / size, 1 / size, ((len(GRAMS) + 1 << BITS) + 1, size)).astype(np.float32)
        out = np.zeros((size, 2), dtype=np.float32)
        bias = np.log(np.bincount(labels, minlength=2) + 1.0)
        bags = []
        for text in texts:
            features, counts = np.unique(np.concatenate([b for b, _ in _buckets([text])]), return_counts=True)
            bags.append((features, counts.astype(np.float32)))
        steps, done = epochs * len(bags), 0
        for _ in range(epochs):
            for i in rng.permutation(len(bags)):
                done += 1
                features, counts = bags[i]
                if not len(features):
                    continue
                share = counts / counts.sum()
                own = vectors[features]
                mean = share @ own
                z = mean @ out + bias
                p = np.exp(z - z.max())
                p /= p.sum()
                p[labels[i]] -= 1
                step = rate * (1 - done / (steps + 1))
                back = out @ p.astype(np.float32)
                out -= step * np.outer(mean, p).astype(np.float32)
                vectors[features] = own - step * np.minimum(share * 100, 1)[:, None] * back
        return cls(vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0]))

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of label 1 for each text; of a text without features, its share among the labels."""
        total, n = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, counts in _buckets(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            ends = np.cumsum(counts)
            total += sums[ends] - sums[ends - counts]
            n += counts
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + self.bias, -50, 50)))


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column | None = None, threshold: float = 0.7,
                   max_rows: int = 5000) -> DataFrame:
    """All columns of `docs` (doc_id, text, ...) with `score` (0 to 1) and `predicted` (1: good quality).

    The model is trained on at most `max_rows` documents of `labels` (doc_id,
    label) for which `learn` holds, and then reads every whole text once. Null
    texts count as empty and get the share of label 1. Repeated rows count each;
    columns of `docs` named score or predicted are replaced; without labels,
    every score is 0.5. An empty table gives an empty result.
    """
    model = QualityModel.train(*labelled_texts(docs, labels.where(learn) if learn is not None else labels, max_rows))
    return scored(docs, model, threshold)


def scored(docs: DataFrame, model, threshold: float) -> DataFrame:
    """`docs` with `score` by the model and `predicted`, 1 from the threshold on."""
    release_memory()  # of the training texts, on the driver
    model = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")
    place = docs.columns.index("text")

    def add_scores(batches):
        release_memory()
        for batch in small_batches(batches, place):
            scores = model.value.score(batch.column(place).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "score"])

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(add_scores, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
