"""Token ids of whole texts, by a tokenizer file, with repeated words encoded once."""

from __future__ import annotations

import base64
import ctypes
import gc
import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from reliefspark.llm.words import mix, prefix_hashes

#: How byte-level rank files cut texts into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space at which texts aren't cut: all but blank and line break. The first bytes of that beyond ASCII, and its
#: UTF-8 as numbers of three bytes, of which the third is 0 for those of two.
_CONTROL = np.isin(np.arange(256), [0, 9, 11, 12, 13, 28, 29, 30, 31])
_SPACE_LEAD = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_SPACES = np.array([0xC28500, 0xC2A000, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])
#: Words that a process remembers before it starts anew, unless the caller says otherwise: about 50 MB.
REMEMBERED = 700_000


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Pieces that are encoded as one text.
JOINED = 200
#: Gaps that a tokenizer might not cut where a line break joins pieces.
_JOINED_GAP = re.compile(r"\s\n|\n\s\s")
#: ASCII letters, and what all these tokenizers cut from a letter before it: ASCII but letters, white space and "'".
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SIGN = np.array([32 < b < 127 and not chr(b).isalpha() and b != 39 for b in range(256)])
#: The characters that stand for bytes in byte-level vocabularies: Latin-1's own, or others where it prints nothing.
_BYTE_SYMBOLS = np.arange(256, dtype="<u4")
_BYTE_SYMBOLS[[*range(33), *range(127, 161), 173]] = np.arange(256, 256 + 68)
_BYTE_SYMBOLS[32] = 32  # between words


class _Numbers:
    """Numbers of 64-bit hashes in the order in which they were added, in a table with open addressing."""

    def __init__(self, size: int = 1 << 16):
        self.hashes, self.numbers, self.count = np.zeros(size, np.uint64), np.full(size, -1, np.int32), 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        slots = (hashes & np.uint64(len(self.hashes) - 1)).astype(np.int64)
        found = self.numbers[slots]
        left = np.flatnonzero((self.hashes[slots] != hashes) & (found >= 0))
        while len(left):
            slots = (slots if len(slots) == len(left) else slots[left]) + 1 & len(self.hashes) - 1
            found[left] = self.numbers[slots]
            more = (self.hashes[slots] != hashes[left]) & (found[left] >= 0)
            left, slots = left[more], slots[more]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number new hashes, all different."""
        if 2 * (self.count + len(hashes)) > len(self.hashes):
            used = np.flatnonzero(self.numbers >= 0)
            old = self.hashes[used[np.argsort(self.numbers[used])]]
            self.__init__(2 * len(self.hashes))
            self.add(old)
            return self.add(hashes)
        numbers = np.arange(self.count, self.count + len(hashes), dtype=np.int32)
        self.count += len(hashes)
        slots = (hashes & np.uint64(len(self.hashes) - 1)).astype(np.int64)
        while len(hashes):
            free = self.numbers[slots] < 0
            self.numbers[slots[free]] = numbers[free]  # of several for one slot, the last stays
            placed = self.numbers[slots] == numbers
            self.hashes[slots[placed]] = hashes[placed]
            hashes, numbers, slots = hashes[~placed], numbers[~placed], slots[~placed] + 1 & len(self.hashes) - 1


class Encoder:
    """Encodes texts with a .json file of the tokenizers library or a .tiktoken file of ranks.

    These tokenizers cut at a blank or line break between words before they merge
    anything, so texts are cut there, and each different piece is encoded once. So is each
    different word, whatever signs follow it. Texts with other or wider gaps are encoded
    whole. Strings of special tokens in a text are ordinary text.
    """

    drops_gaps, merges, _encode_letters = False, None, None

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        if path.endswith(".tiktoken"):
            import tiktoken

            with open(path, "rb") as lines:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            own = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
            self._encode = self._encode_lines = own.encode_ordinary
            # Words of letters need no cutting but at line breaks, for which a plain pattern is faster.
            self._encode_letters = tiktoken.Encoding(
                "letters", pat_str=r"\n|[^\n]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            self.size, self.token_text = own.n_vocab, lambda i: own.decode([i])
        else:
            from tokenizers import Tokenizer

            own = Tokenizer.from_file(path)
            own.encode_special_tokens = True
            self._encode, self._encode_lines = (
                lambda text, t=t: t.encode_batch_fast([text], add_special_tokens=False)[0].ids
                for t in (own, self._keeping_lines(path) or own))
            self.size, self.token_text = own.get_vocab_size(), lambda i: own.decode([i])
        self.line = self._encode_lines("\n")
        self._forget()

    def _keeping_lines(self, path: str):
        """For a tokenizer that drops white space: one that gives the same ids, and one more for each line break."""
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        cuts = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        if (cuts[0].get("type"), cuts[0].get("behavior"), cuts[0].get("invert")) != ("Split", "Removed", True):
            return None
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        self.drops_gaps, suffix = {"type": "Lowercase"} in steps, spec["model"].get("end_of_word_suffix")
        if self.drops_gaps and suffix:
            self.merges = Tokenizer.from_file(path)
            self.merges.normalizer, self.merges.pre_tokenizer = None, pre_tokenizers.Split(" ", "removed")
            self.ends_word = np.zeros(self.merges.get_vocab_size(), dtype=bool)
            self.ends_word[[i for token, i in spec["model"]["vocab"].items() if token.endswith(suffix)]] = True
        if steps:
            spec["normalizer"]["normalizers"] = [s for s in steps if s.get("pattern") != {"Regex": r"\s+"}]
        cuts[0]["pattern"]["Regex"] += "|\n"
        spec["added_tokens"] = []
        return Tokenizer.from_str(json.dumps(spec))

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """As `_ids`, for words of Latin-1 letters: they only need lower case and byte symbols before their merges."""
        letters = "".join(words)
        if not (self.merges and all(words) and letters.isalpha() and _is_latin(letters)):
            return None
        text = " ".join(words).lower()
        if not text.isascii():
            text = _BYTE_SYMBOLS[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-32-le")
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
        ends = np.flatnonzero(self.ends_word[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else None

    def _ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and how many each has. Line breaks stand between pieces that are encoded together."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(pieces), JOINED):
            some = pieces[at: at + JOINED]
            if found := self._word_ids(some):
                ids.append(found[0])
                sizes.append(found[1])
                continue
            text = "\n".join(some) + "\n"
            if len(self.line) == 1 and not _JOINED_GAP.search(text):
                plain = self._encode_letters and "".join(some).isalpha() and text.isascii()
                found = np.array((self._encode_letters if plain else self._encode_lines)(text), dtype=np.uint32)
                between = found == self.line[0]
                if between.sum() == len(some):  # else a piece holds a line break
                    ids.append(found[~between])
                    sizes.append(np.diff(np.flatnonzero(between), prepend=-1) - 1)
                    continue
            alone = [self._encode(piece) for piece in some]
            ids.append(np.fromiter(chain.from_iterable(alone), np.uint32))
            sizes.append(np.fromiter(map(len, alone), np.int64, len(alone)))
        return np.concatenate(ids), np.concatenate(sizes)

    def _forget(self) -> None:
        self.known = _Numbers()
        self.known.add(np.zeros(1, np.uint64))  # a text's end, with one id
        self.ids = np.zeros(1 << 20, dtype=np.uint32)
        self.ends = np.arange(2)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode and number new pieces."""
        if self.merges or self._encode_letters:  # words of letters together, since that is faster
            if self.merges:
                pieces = [piece.strip(" ") or piece for piece in pieces]
            plain = _is_latin if self.merges else str.isascii
            order = np.argsort([not (piece.isalpha() and plain(piece)) for piece in pieces], kind="stable")
            hashes, pieces = hashes[order], [pieces[i] for i in order.tolist()]
        self.known.add(hashes)
        ids, sizes = self._ids(pieces)
        ends = self.ends[-1] + np.cumsum(sizes)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), ends[-1]), dtype=np.uint32)])
        self.ids[self.ends[-1]: ends[-1]] = ids
        self.ends = np.concatenate([self.ends, ends])

    def _cuts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where pieces start in texts that end at `ends` with a line break, which is a piece."""
        line, blank, latin = data == 10, data == 32, data[:-1] == 0xC3
        letter = _LETTER[data]
        letter[1:] |= latin & (data[1:] != 0x97) & (data[1:] != 0xB7)  # the two signs among Latin-1's letters
        cut = line | blank
        cut[1:] |= line[:-1] | (_SIGN[data[1:]] & letter[:-1])
        odd = _CONTROL[data]
        odd[1:] |= (line[1:] & (line | blank)[:-1]) | (blank[1:] & blank[:-1])
        lead = np.flatnonzero(_SPACE_LEAD[data])
        of_three = np.where(data[lead] == 0xC2, 0, data[np.minimum(lead + 2, len(data) - 1)])
        code = (data[lead].astype(np.int64) << 16) + (data[lead + 1].astype(np.int64) << 8) + of_three
        gaps = np.concatenate([np.flatnonzero(odd), lead[np.isin(code, _SPACES)]])
        for text in np.unique(np.searchsorted(ends, gaps)).tolist():
            cut[ends[text - 1] + 1 if text else 0: ends[text]] = False
        cut[0] = True
        cut[ends[:-1] + 1] = True
        return np.flatnonzero(cut)

    def numbers(self, joined: bytes, starts: np.ndarray, stops: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece of UTF-8 by its hash, as `prefix_hashes` and `mix` give it. New pieces are encoded.

        Numbers hold until the next call, which may forget them."""
        if self.known.count > self.remembered:
            self._forget()
        which = self.known.find(hashes)
        new = np.flatnonzero(which < 0)
        if len(new):
            different, first = np.unique(hashes[new], return_index=True)
            at = new[first]
            self._learn(different, [joined[a:b].decode("utf-8", "surrogatepass") for a, b in zip(starts[at].tolist(), stops[at].tolist())])
            which[new] = self.known.find(hashes[new])
        return which

    def ids_of(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of numbered pieces in order, and how many each has."""
        sizes = self.ends[which + 1] - self.ends[which]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(self.ends[which] - (ends - sizes), sizes)], sizes

    def encode(self, texts: list[str | None], end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order and how many each has; `end` follows each text. A null text is empty."""
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if self.drops_gaps:
            texts = [text.lower() if text and text.isascii() else text for text in texts]
        parts = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        joined = b"\n".join(parts) + b"\n"
        data = np.frombuffer(joined, dtype=np.uint8)
        text_ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        starts = self._cuts(data, text_ends)
        stops = np.append(starts[1:], len(data))
        prefix, down = prefix_hashes(data)
        hashes = mix((prefix[stops] - prefix[starts]) * down[starts])
        last = np.searchsorted(starts, text_ends)
        hashes[last] = 0
        flat, sizes = self.ids_of(self.numbers(joined, starts, stops, hashes))
        totals = np.cumsum(sizes)[last]
        if end is None:
            flat, totals = np.delete(flat, totals - 1), totals - np.arange(1, len(texts) + 1)
        else:
            flat[totals - 1] = end
        return flat, np.diff(totals, prepend=0)


def _is_latin(text: str) -> bool:
    """Whether all characters are in Latin-1, whose letters are letters in every version of Unicode and in either case."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def encoder(path: str, remembered: int = REMEMBERED) -> Encoder:
    """The encoder of a file, which one worker process keeps from task to task."""
    return Encoder(path, remembered)


def release_memory() -> None:
    """Forget the encoder and give free memory back to the system.

    Worker processes go on from one operator to the next. Those that don't encode call this
    first, so that an executor doesn't hold the words of an earlier one beside their own data."""
    if encoder.cache_info().currsize:
        encoder.cache_clear()
        gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries than glibc do without
    if trim:
        trim(0)
