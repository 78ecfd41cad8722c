"""Varied segmentations of texts by a SentencePiece model, with seeded merge dropout."""

from __future__ import annotations

import heapq
import math
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reliefspark.llm.words import mix, small_batches

#: A word with the blanks before it, or blanks at the end.
_WORDS = re.compile(" *[^ ]+| +")
#: The model's sign for a blank.
BLANK = "▁"
#: Words that a process remembers before it starts anew.
REMEMBERED = 400_000
#: Longest words that are remembered and merged many at a time, in characters.
SHORT = 40
#: Words that are merged at a time.
TOGETHER = 4096
#: Order of neighbours that are no piece together.
NEVER = np.int32(2**31 - 1)
#: Turns of words that are cut anew each time.
ALWAYS = 1 << 62


class PieceCoder:
    """Encodes texts with the merges of a SentencePiece model file and decodes them without loss.

    Neighbouring symbols that together are a piece are merge candidates; an agenda
    yields the best-scored one, leftmost first. With dropout, each candidate is skipped
    with that probability, drawn anew for each place of a word in a text; symbols left
    over are pieces too. Short words are merged many at a time, and those without a skip
    are remembered, which affects only speed. Characters that the model lacks, and its own sign for
    a blank, become byte pieces.
    """

    def __init__(self, path: str, dropout: float = 0.1, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.chars = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: -model.get_score(i) for i in plain}
        self.texts = [p.replace(BLANK, " ").encode() for p in self.pieces]
        for b, i in self.bytes.items():
            self.texts[i] = bytes([b])
        self.seed = seed
        self.per_log = -math.inf if dropout <= 0 else 0.0 if dropout >= 1 else 1 / math.log1p(-dropout)
        self._tabulate(size)
        self._forget()

    def _tabulate(self, size: int) -> None:
        """Tables of characters' pieces, and of the pieces that two neighbours make with their order."""
        self.none = size  # stands where no symbol is
        self.char_ids = np.full(0x110000, -1, np.int32)
        for piece, i in self.chars.items():
            if len(piece) == 1 and piece != BLANK:
                self.char_ids[ord(piece)] = i
        self.char_ids[0] = -1
        self.char_ids[ord(" ")] = self.chars.get(BLANK, -1)
        pairs = {self.chars[p[:k]] * (size + 1) + self.chars[p[k:]]: (self.scores[p], i) for p, i in self.chars.items()
                 for k in range(1, len(p)) if p[:k] in self.chars and p[k:] in self.chars}
        self.pairs = np.array(sorted(pairs) + [ALWAYS])
        found = [pairs[k] for k in self.pairs[:-1].tolist()]
        self.pair_order = np.append(np.unique([s for s, _ in found], return_inverse=True)[1], NEVER).astype(np.int32)
        self.pair_ids = np.array([i for _, i in found] + [size], np.int32)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.turns, self.starts, self.sizes, self.ids = (np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int32))

    def _first_skips(self, key: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """As `_all_first_skips`, for the n words of one text."""
        return self._all_first_skips([key], np.array([n]))

    def _all_first_skips(self, keys: list[int], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of the texts' words, the first turn that is skipped and the state of further draws."""
        seed = mix(np.array([self.seed & (1 << 64) - 1], dtype=np.uint64) + np.uint64(1))
        places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        states = mix(np.repeat(mix(np.array([k & (1 << 64) - 1 for k in keys], np.uint64) + seed), counts) + places.astype(np.uint64))
        return self._gaps(states), states

    def _gaps(self, states: np.ndarray) -> np.ndarray:
        """Turns that are not skipped before the next one that is."""
        return np.minimum(np.log(((states >> np.uint64(12)) + 0.5) * 2.0**-52) * self.per_log, 1 << 40).astype(np.int64)

    def _next_skip(self, turn: int, state: int) -> tuple[int, int]:
        """The turn skipped after `turn`, and the state of the draw after it."""
        state = (state * 6364136223846793005 + 1442695040888963407) & (1 << 64) - 1
        return turn + 1 + int(math.log(((state >> 12) + 0.5) * 2.0**-52) * self.per_log), state

    def _segment(self, word: str, skip: int, state: int) -> tuple[int, tuple[int, ...]]:
        """Turns and piece ids of one word, whose blanks are the model's signs."""
        scores, n = self.scores, len(word)
        ends, lefts = list(range(1, n + 1)), list(range(-1, n - 1))  # by start of each symbol
        turn = 0
        agenda = [(scores[pair], i, i + 2) for i in range(n - 1) if (pair := word[i: i + 2]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, start, end = heapq.heappop(agenda)
            middle = ends[start]
            if not middle or middle >= end or middle >= n or ends[middle] != end:
                continue  # one of its symbols has merged with another
            turn += 1
            if turn > skip:
                skip, state = self._next_skip(skip, state)
                continue
            ends[start], ends[middle] = end, 0
            if end < n:
                lefts[end] = start
                if (pair := word[start: ends[end]]) in scores:
                    heapq.heappush(agenda, (scores[pair], start, ends[end]))
            if (left := lefts[start]) >= 0 and (pair := word[left: end]) in scores:
                heapq.heappush(agenda, (scores[pair], left, end))
        ids, at = [], 0
        while at < n:
            piece = word[at: ends[at]]
            if piece in self.chars:
                ids.append(self.chars[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
            at = ends[at]
        return turn, tuple(ids)

    def _merge(self, symbols: np.ndarray, skip: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Merge the symbols of many words (rows, with `none` after each) in place; gives the turns of each."""

        def join(rows, left, right):
            keys = symbols[rows, left].astype(np.int64) * (self.none + 1) + symbols[rows, right]
            at = np.searchsorted(self.pairs, keys)
            at[self.pairs[at] != keys] = len(self.pairs) - 1
            order[rows, left], joined[rows, left] = self.pair_order[at], self.pair_ids[at]

        n, width = symbols.shape
        order, joined = np.full((n, width), NEVER), np.zeros((n, width), np.int32)
        after, before = np.tile(np.arange(1, width + 1), (n, 1)), np.tile(np.arange(-1, width - 1), (n, 1))
        rows, places = np.nonzero(symbols[:, 1:] != self.none)
        join(rows, places, places + 1)
        turns, live = np.zeros(n, np.int64), np.arange(n)
        while len(live):
            first = order[live].argmin(axis=1)
            some = order[live, first] != NEVER
            live, first = live[some], first[some]
            turns[live] += 1
            skipped = turns[live] > skip[live]
            rows = live[skipped]
            order[rows, first[skipped]] = NEVER
            state[rows] = state[rows] * np.uint64(6364136223846793005) + np.uint64(1442695040888963407)
            skip[rows] += 1 + self._gaps(state[rows])
            rows, left = live[~skipped], first[~skipped]
            middle = after[rows, left]
            end = after[rows, middle]
            symbols[rows, left], symbols[rows, middle], order[rows, middle] = joined[rows, left], self.none, NEVER
            after[rows, left], before[rows, end] = end, left
            join(rows, left, end)
            join(rows, before[rows, left], left)  # the last place, where no symbol is, stands before the first
        return turns

    def _cut(self, words: list[str], skip: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Turns of words without the blank before them, where their ids start, how many they are, and all ids."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = self.char_ids[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")]
        ends = np.cumsum(lengths)
        lacking = np.concatenate([[0], np.cumsum(chars < 0)])
        alone = (lengths > SHORT) | (lacking[ends] > lacking[ends - lengths]) | (self.char_ids[32] < 0)
        turns, sizes, starts, parts, total = np.full(len(words), ALWAYS), np.zeros_like(lengths), np.zeros_like(lengths), [], 0
        together = np.flatnonzero(~alone)
        together = together[np.argsort(lengths[together], kind="stable")]
        for at in range(0, len(together), TOGETHER):
            some = together[at: at + TOGETHER]
            n = lengths[some]
            symbols = np.full((len(some), n[-1] + 3), self.none, np.int32)
            symbols[:, 0] = self.char_ids[32]
            inside = np.arange(n[-1]) < n[:, None]
            symbols[:, 1:-2][inside] = chars[((ends[some] - n)[:, None] + np.arange(n[-1]))[inside]]
            turns[some] = self._merge(symbols, skip[some], state[some])
            left = symbols != self.none
            sizes[some] = left.sum(axis=1)
            starts[some] = total + np.cumsum(sizes[some]) - sizes[some]
            parts.append(symbols[left])
            total += len(parts[-1])
        for i in np.flatnonzero(alone).tolist():
            turns[i], ids = self._alone(words[i], int(skip[i]), int(state[i]))
            parts.append(np.array(ids, np.int32))
            starts[i], sizes[i] = total, len(parts[-1])
            total += sizes[i]
        return turns, starts, sizes, np.concatenate([np.zeros(0, np.int32), *parts])

    def _alone(self, word: str, skip: int, state: int) -> tuple[int, tuple[int, ...]]:
        """Turns and piece ids of a long word, or one with characters that need byte pieces, and the blank before it."""
        if "\0" not in word and BLANK not in word:
            return self._segment(BLANK + word.replace(" ", BLANK), skip, state)
        parts = [p for p in re.split(f"(\0|{BLANK})", " " + word) if p]
        first, own = self._first_skips(state, len(parts))
        return ALWAYS, sum((tuple(self.bytes[b] for b in part.encode()) if part in ("\0", BLANK) else
                            self._segment(part.replace(" ", BLANK), *draw)[1]
                            for part, *draw in zip(parts, first.tolist(), own.tolist())), ())

    def encode_all(self, texts: list[str | None], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of whole texts in order, and how many each has; a null text is empty.

        A text's key picks one of its many segmentations.
        """
        words, counts = [], []
        for text in texts:
            own = ([] if not text else text.split(" ") if "  " not in text and text[0] != " " != text[-1]
                   else [w[1:] for w in _WORDS.findall(" " + text)])
            words += own
            counts.append(len(own))
        if len(self.known) > REMEMBERED:
            self._forget()
        names = [w if len(w) <= SHORT else "\0" for w in words]  # long words are cut anew, as those with "\0" are
        new = [w for w in dict.fromkeys(names) if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            turns, starts, sizes, ids = self._cut(new, np.full(len(new), ALWAYS), np.zeros(len(new), np.uint64))
            self.turns, self.sizes = np.append(self.turns, turns), np.append(self.sizes, sizes)
            self.starts, self.ids = np.append(self.starts, starts + len(self.ids)), np.append(self.ids, ids)
        counts = np.array(counts, np.int64)
        skip, state = self._all_first_skips(keys, counts)
        which = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        starts, sizes = self.starts[which], self.sizes[which]
        anew = np.flatnonzero(skip < self.turns[which])
        _, own, sizes[anew], ids = self._cut([words[i] for i in anew.tolist()], skip[anew], state[anew])
        starts[anew] = own + len(self.ids)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.append(self.ids, ids)[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        return flat, np.diff(ends[np.cumsum(counts)], prepend=0)

    def encode(self, text: str | None, key: int = 0) -> list[int]:
        """Piece ids of one text."""
        return self.encode_all([text], [key])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=2)
def coder(path: str, dropout: float, seed: int) -> PieceCoder:
    """The coder of a file, which one worker process keeps from task to task."""
    return PieceCoder(path, dropout, seed)


def piece_segmentations(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, ids, n_pieces, ids_crc32, lossless.

    `ids` are the text's piece ids with merge dropout, drawn anew for each word of each
    document by the seed, doc_id and the word's place, so they are the same in every run.
    `lossless` tells whether decoding gives the text back. A null text counts as
    empty and has no ids; repeated rows count each and an empty table gives an
    empty result. `ids_crc32` is the checksum of the ids as little-endian unsigned
    32-bit integers. Rows are handled where they are read; nothing is shuffled.
    """

    def segment(batches):
        pieces = coder(model, dropout, seed)
        for batch in small_batches(batches):
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            flat, sizes = pieces.encode_all(texts, [k or 0 for k in keys])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            found = [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat)),
                 pa.array(sizes), pa.array([zlib.crc32(ids.astype("<i4")) for ids in found], pa.int64()),
                 pa.array([pieces.decode(ids.tolist()) == (t or "") for ids, t in zip(found, texts)])],
                ["doc_id", "ids", "n_pieces", "ids_crc32", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(
        segment, "doc_id long, ids array<int>, n_pieces long, ids_crc32 long, lossless boolean")
