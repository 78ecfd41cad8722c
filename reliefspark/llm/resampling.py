"""Importance resampling: draws the documents that read most like a target collection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reliefspark.llm.words import small_batches
from reliefspark.session import checkpointed

#: Runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Characters that are split at once. The time to split a piece grows faster than its length.
PIECE = 500


def word_splitter():
    """An untrained pre-tokeniser that returns words with their offsets and drops what lies between them."""
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(WORD), "removed", invert=True)


def words_with_offsets(text: str | None, splitter) -> Iterator[tuple[str, tuple[int, int]]]:
    """The words of a text with A-Z in lower case, each with its start and end in the text's code points."""
    text = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")
    start = 0
    while start < len(text):
        end = text.find(" ", start + PIECE)  # no word goes over a blank
        end = len(text) if end < 0 else end
        for word, (a, b) in splitter.pre_tokenize_str(text[start:end]):
            yield word, (start + a, start + b)
        start = end


def window_buckets(words: list[str], longest: int, buckets: int) -> np.ndarray:
    """The bucket of each run of 1 to `longest` words: the CRC-32 of the words joined by one space, modulo `buckets`."""
    encoded = [w.encode("utf-8", "surrogatepass") for w in words]
    sums = last = list(map(crc32, encoded))
    for n in range(1, longest):  # a run's sum goes on from that of the run without its last word
        last = [crc32(w, crc32(b" ", c)) for c, w in zip(last, encoded[n:])]
        sums = sums + last
    return np.array(sums, dtype=np.int64) % buckets


def _features(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, features): the buckets of a document's features as unsigned integers of few bytes."""
    kind = np.min_scalar_type(buckets - 1)

    def features(batches):
        splitter = word_splitter()
        for batch in small_batches(batches):
            sizes, found = [], []
            for text in batch.column(1).to_pylist():
                words = [word for word, _ in words_with_offsets(text, splitter)]
                sizes.append(len(words))
                found.append(window_buckets(words, longest, buckets).astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())],
                                             ["doc_id", "n_words", "features"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(features, _with(rows, "n_words long, features binary"))


def _with(rows: DataFrame, others: str) -> StructType:
    """A schema of the rows' doc_id and other columns."""
    return StructType([StructField("doc_id", rows.schema["doc_id"].dataType), *StructType.fromDDL(others)])


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket. The driver gets one number per bucket, however many documents there are."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for held in batch.column(0):
                total += np.bincount(np.frombuffer(held.as_buffer(), dtype=kind), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    found = (features.select("features").mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(buckets, dtype=np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target than in the source, rounded down."""
    own, wanted, buckets = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (own + buckets) / ((s + 1.0) * (wanted + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
                        least_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_words, n_features, weight, score and rank.

    Features are all runs of 1 to `longest` words, hashed into `buckets`. The weight of a
    document is the mean gain of its features' buckets (none: 0), where a gain compares
    the bucket's share in all texts of `target` with that in all of `docs`. The score
    adds Gumbel noise, drawn by seed and doc_id, so that the best scores are a random
    sample without replacement whose odds follow the weights. `percent` % of the
    documents with at least `least_words` words are drawn; rank numbers them from the
    best score on, equal scores by doc_id, and is null for the others.

    Null texts are empty, and a null doc_id is drawn as an empty one and comes before others with its score.
    Repeated rows count each, empty tables are allowed, other columns are ignored. Texts are split into words once, and
    only the buckets are stored. Ranks come from the number of documents at each score,
    so no task has to sort them all.
    """
    features = checkpointed(_features(docs, longest, buckets))
    wanted = _features(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(_histogram(features, buckets), _histogram(wanted, buckets)))
    kind = np.min_scalar_type(buckets - 1)

    def weigh(batches):
        for batch in batches:
            held = [gains.value[np.frombuffer(f.as_buffer(), dtype=kind)] for f in batch.column(2)]
            weights = [int(g.sum()) // len(g) if len(g) else 0 for g in held]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(g) for g in held], pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    weighed = features.mapInArrow(weigh, _with(features, "n_words long, n_features long, weight long"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(key, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))))
    return _ranked(scored, percent, least_words)


def _ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    able = F.col("n_words") >= least_words
    each = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))  # one row per score, an integer of few digits
    higher = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    places = (each.select("score", higher.alias("higher"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
              .where("higher < drawn").withColumn("able", F.lit(True)))
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score", "able").orderBy("doc_id"))
    return (scored.withColumn("able", able).join(places, ["score", "able"], "left").withColumn("place", place)
            .select("doc_id", "n_words", "n_features", "weight", "score",
                    F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias("rank")))
