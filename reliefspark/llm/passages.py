"""Repeated passages: runs of words that occur more than once in a corpus are cut out of its texts."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reliefspark.llm.words import mix, small_batches, word_hashes
from reliefspark.session import checkpointed

#: Difference covers: for each period, places such that any two numbers can be moved onto places by the same step,
#: smaller than the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}
#: UTF-8 bytes of texts that a task reads at once, unless one text is longer.
BLOCK = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` words, by the place of its first word."""
    size = len(words) - length + 1
    if size <= 0:
        return words[:0]
    out, done, width = np.zeros(size, dtype=np.uint64), 0, 1
    while True:  # a run is made of runs whose lengths are powers of two
        if length & width:
            out = mix(out * _ODD + words[done: done + size])
            done += width
        if done == length:
            return out
        words = mix(words[:-width] * _ODD + words[width:])
        width *= 2


class Anchors:
    """Finds passages of `length` words by shorter runs that begin at the places of a difference cover.

    Wherever two equal passages begin in their texts, the same step of less than a period
    leads from both beginnings to places of the cover. So both hold, equally far
    inside, the same anchor: a run of `width` words that begins at such a place.
    """

    def __init__(self, length: int):
        self.length = length
        self.period = max(p for p in COVERS if p <= max(1, length * 5 // 8))
        self.width = length - self.period + 1
        self.cover = np.isin(np.arange(self.period), COVERS[self.period])

    def find(self, counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all anchors in texts with these numbers of words, and the anchors' hashes."""
        place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        total = np.repeat(counts, counts)
        at = np.flatnonzero(self.cover[place % self.period] & (place + self.width <= total) & (total >= self.length))
        return at, run_hashes(words, self.width)[at]

    def passages(self, counts: np.ndarray, words: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all passages that hold an anchor in `shared` where an equal passage could have it, and their hashes."""
        at, hashes = self.find(counts, words)
        held = np.zeros(len(words) + self.period + 1, dtype=np.int64)
        held[at[np.isin(hashes, shared)] + 1] = 1
        held = np.cumsum(held)
        room = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
        starts = np.flatnonzero((held[self.period: self.period + len(words)] > held[: len(words)]) & (room >= self.length))
        return starts, run_hashes(words, self.length)[starts]


def _once_a_block(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct hashes, an owner of each, whether it occurs once, whether each of `hashes` occurs again)."""
    distinct, first, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return distinct, owners[first], counts == 1, counts[which] > 1


def _shared_anchors(docs: DataFrame, anchors: Anchors) -> DataFrame:
    """(owner, shared): the anchors of each document that occur more than once in the corpus.

    An anchor that repeats within a block of texts is known to be shared at once. Of those, only one row
    is sent to meet its equals; the rows that name its documents are dealt evenly.
    So a passage that a third of all documents hold doesn't gather them in one task.
    """

    def rows(batches):
        for batch in small_batches(batches, 1, BLOCK):
            words, counts = word_hashes(batch.column(1).to_pylist(), lower=False)
            at, hashes = anchors.find(counts, words)
            owners = np.repeat(batch.column(2).to_numpy(), counts)[at]
            distinct, owner, once, again = _once_a_block(hashes, owners)
            known, own = hashes[again], owners[again]
            spread, first = np.unique(mix(known ^ mix(own.view(np.uint64))), return_index=True)
            key = np.concatenate([distinct, spread]).view(np.int64)
            run = np.concatenate([distinct, known[first]]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(run, mask=np.arange(len(key)) < len(distinct)),
                 pa.array(np.concatenate([owner, own[first]]), mask=np.concatenate([~once, np.zeros(len(first), dtype=bool)]))],
                ["key", "run", "owner"])

    equals = Window.partitionBy("key")
    found = docs.mapInArrow(rows, "key long, run long, owner long").withColumn(
        "n", F.count("*").over(equals) + F.count_if(F.col("owner").isNull()).over(equals))
    return (found.where("owner is not null and (n > 1 or run is not null)")
            .groupBy("owner").agg(F.collect_set(F.coalesce("run", "key")).alias("shared")))


def _single_passages(docs: DataFrame, anchors: Anchors) -> DataFrame:
    """(owner, single): of the passages around shared anchors, those that occur only once in the corpus."""

    def rows(batches):
        for batch in small_batches(batches, 1, BLOCK):
            batch = batch.filter(batch.column(3).is_valid())
            if not batch.num_rows:
                continue
            words, counts = word_hashes(batch.column(1).to_pylist(), lower=False)
            at, hashes = anchors.passages(counts, words, _values(batch.column(3)))
            distinct, owner, once, _ = _once_a_block(hashes, np.repeat(batch.column(2).to_numpy(), counts)[at])
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(owner, mask=~once)], ["key", "owner"])

    # A null owner stands for several.
    return (docs.mapInArrow(rows, "key long, owner long").groupBy("key")
            .agg(F.count("*").alias("n"), F.min("owner").alias("owner")).where("n = 1 and owner is not null")
            .groupBy("owner").agg(F.collect_list("key").alias("single")))


def _values(lists: pa.Array) -> np.ndarray:
    return np.unique(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64))


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_words, n_removed and the text that is left.

    Words are runs of characters other than the six ASCII white-space characters. Every word that lies in
    a passage of `length` words whose sequence also begins anywhere else in the corpus,
    in the same text too, is removed, the first occurrence included; the words left are joined by one space. A null
    text is empty, a null doc_id is kept as one, repeated rows repeat each other's
    passages, an empty table gives an empty result, and other columns are ignored.

    Only anchors, about a quarter of the words, are looked up in the whole corpus. Passages are hashed just where
    an anchor is shared, and those that turn out to be single are told to their
    documents. Hashes have 64 bits. Texts are moved once, to the lists of their anchors.
    """
    anchors = Anchors(length)
    # Documents that share an owner number only get each other's lists, which hold facts about the whole corpus.
    owner = F.shiftright(F.xxhash64("doc_id", "text"), 24).alias("owner")
    rows = docs.select("doc_id", "text", owner)
    rows = rows.join(checkpointed(_shared_anchors(rows, anchors)), "owner", "left").select("doc_id", "text", "owner", "shared")

    def clean(batches):
        for batch in small_batches(batches, 1, BLOCK):
            texts = [(t or "").encode("utf-8", "surrogatepass").split() for t in batch.column(1).to_pylist()]
            removed = np.zeros(len(texts), dtype=np.int64)
            open_ = np.flatnonzero(batch.column(3).is_valid())
            if len(open_):
                part = batch.take(pa.array(open_))
                words, counts = word_hashes(part.column(1).to_pylist(), lower=False)
                at, hashes = anchors.passages(counts, words, _values(part.column(3)))
                at = at[~np.isin(hashes, _values(part.column(4)))]
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                edges[at] += 1
                edges[at + length] -= 1
                keep, end = np.cumsum(edges)[:-1] == 0, np.cumsum(counts)
                for i, a, b in zip(open_.tolist(), end - counts, end):
                    removed[i] = b - a - np.count_nonzero(keep[a:b])
                    if removed[i]:
                        texts[i] = list(compress(texts[i], keep[a:b].tolist()))
            sizes = np.array([len(t) for t in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes + removed), pa.array(removed), pa.array([b" ".join(t) for t in texts], pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType),
                         *StructType.fromDDL("n_words long, n_removed long, text string")])
    return rows.join(_single_passages(rows, anchors), "owner", "left").select(
        "doc_id", "text", "owner", "shared", "single").mapInArrow(clean, schema)
