"""Packing of documents into training sequences of bounded length."""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reliefspark.llm.tokens import Encoder, encoder
from reliefspark.llm.words import small_batches

#: Cost of a cut, in tokens of padding: at a sentence's end, and elsewhere inside a document.
SENTENCE_CUT, INNER_CUT = 1, 12
#: Tokens between the places inside sentences where a cut may fall.
STEP = 32


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> np.ndarray:
    """Ends of the windows that cover [0, places[-1]) with the least padding and cut costs.

    `places` ascend, with gaps of at most `length`; a window ends at one of them and
    holds at most `length` tokens. The cheapest start of a window that ends at a
    place is the least of a sliding range, which a monotone queue keeps at its head.
    """
    queue = deque([(0, 0, -1)])  # (cost so far + place, place, its index), costs ascending
    back = []
    for i, (place, cost) in enumerate(zip(places.tolist(), costs.tolist())):
        while queue[0][1] < place - length:
            queue.popleft()
        before, _, start = queue[0]
        back.append(start)
        total = before + length + cost  # cost so far + place: padding is length - (place - start's place)
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, place, i))
    cuts, i = [], len(places) - 1
    while i >= 0:
        cuts.append(i)
        i = back[i]
    return places[cuts[::-1]]


def _sentence_ends(tokens: Encoder) -> np.ndarray:
    """For each id, whether its token ends a sentence or a line."""
    return np.array([tokens.token_text(i)[-1:] in (".", "!", "?", "\n") for i in range(tokens.size)])


def packed_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document is its token ids and `end_id`; a null text is empty. Documents keep
    the order in which their partition holds them, and follow each other without
    gaps; their line is cut into sequences of at most `length` tokens. Cuts fall
    between documents, after sentences or, at a higher cost, every few tokens inside
    them, so that padding and cut costs together are least. Each partition packs its
    own rows in blocks of some MB of text, so nothing is shuffled, memory is bounded
    for any partition, and only a block's last sequence may stay short. Repeated
    rows are packed each; an empty table gives an empty result. `ids_crc32` is the
    checksum of the piece's ids as little-endian unsigned 32-bit integers.
    """

    def pack(batches):
        tokens = encoder(tokenizer)
        ends_sentence = _sentence_ends(tokens)
        sequence = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches, max_bytes=6_000_000):
            ids, sizes = tokens.encode(batch.column(1).to_pylist(), end_id)
            if not len(ids):
                continue
            ends = np.cumsum(sizes)
            cost = np.full(len(ids) + 1, 255, dtype=np.uint8)
            cost[::STEP] = INNER_CUT
            cost[1:][ends_sentence[ids]] = SENTENCE_CUT
            cost[ends] = 0
            places = np.flatnonzero(cost[1:] < 255) + 1
            cuts = best_cuts(places, cost[places], length)
            stops = np.union1d(ends, cuts)
            starts = np.concatenate([[0], stops[:-1]])
            doc, window = np.searchsorted(ends, starts, side="right"), np.searchsorted(cuts, starts, side="right")
            raw = memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(starts.tolist(), stops.tolist())]
            columns = (starts - (ends - sizes)[doc], stops - starts, np.array(crc), sizes[doc], sequence + window,
                       starts - np.concatenate([[0], cuts])[window])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *(pa.array(c.astype(np.int64)) for c in columns)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts)

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
