"""Fill-in-middle: documents cut in three and put in another order, with marks between the parts.

Cuts fall between units, which are runs of ASCII letters and single other characters.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Classes of characters: no letter, a run's first letter, and its other letters.
OTHER, FIRST_LETTER, NEXT_LETTER = 0, 1, 2
#: Characters whose classes are held at once, unless one text is longer.
BLOCK = 2_000_000


class WaveletMatrix:
    """A sequence of small numbers, kept as one row of bits per level, that counts any number in any prefix.

    Each level holds one bit of every number, from the highest on; the next level has
    the numbers with a 0 first and those with a 1 after them, in their order.
    """

    def __init__(self, classes: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            bits = (classes >> level & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((words, before, len(bits) - int(np.count_nonzero(bits))))
            classes = np.concatenate([classes[~bits], classes[bits]])

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, ends: np.ndarray) -> np.ndarray:
        word, inside = ends >> 6, (ends & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << inside) - np.uint64(1)))

    def rank(self, number: int, ends: np.ndarray) -> np.ndarray:
        """How often `number` occurs before each of the places `ends`."""
        starts = np.zeros(1, dtype=np.int64)
        for level, (words, before, zeros) in zip(reversed(range(len(self.levels))), self.levels):
            ones = self._ones(words, before, starts), self._ones(words, before, ends)
            starts, ends = [zeros + n if number >> level & 1 else at - n for n, at in zip(ones, (starts, ends))]
        return ends - starts


def character_classes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each code point; a text that begins at one of `starts` goes on with no run of letters."""
    letter = (text | np.uint32(32)) - np.uint32(97) < 26
    follows = np.zeros(len(text), dtype=bool)
    follows[1:] = letter[:-1]
    follows[starts[starts < len(text)]] = False
    return np.where(letter, np.where(follows, NEXT_LETTER, FIRST_LETTER), OTHER).astype(np.uint8)


def unit_cuts(texts: list[str | None], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text its number of units n, and for each row of `draws` the ends (in code points) of
    the first draw % (n + 1) units.

    A wavelet matrix over the characters' classes gives the units that begin in any
    prefix, as other characters and first letters together, and a bisection on these
    counts finds the cuts of all texts at once.
    """
    points = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), dtype="<u4") for t in texts]
    sizes = np.array([len(p) for p in points], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    matrix = WaveletMatrix(character_classes(np.concatenate([np.zeros(0, "<u4"), *points]), starts), levels=2)

    def begun(ends: np.ndarray) -> np.ndarray:
        return matrix.rank(OTHER, ends) + matrix.rank(FIRST_LETTER, ends)

    earlier = begun(starts)
    units = begun(starts + sizes) - earlier
    wanted = draws % (units + 1)
    low, high = np.zeros_like(wanted), np.broadcast_to(sizes, wanted.shape).copy()
    while (low < high).any():  # the longest prefix in which no more units begin
        middle = (low + high + 1) // 2
        fits = begun(starts + middle) - earlier <= wanted
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return units, low


@F.arrow_udf(StructType([StructField(name, LongType()) for name in "nab"]))
def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    draws = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
    texts, parts, start = text.to_pylist(), [], 0
    while start < len(texts):
        end, held = start + 1, len(texts[start] or "")
        while end < len(texts) and held + len(texts[end] or "") <= BLOCK:
            held += len(texts[end] or "")
            end += 1
        units, cuts = unit_cuts(texts[start:end], draws[:, start:end])
        parts.append(np.stack([units, cuts.min(axis=0), cuts.max(axis=0)]))
        start = end
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), dtype=np.int64)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "a", "b"])


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n, form, prefix_chars, middle_chars, output.

    n is the number of units. Of the documents, `percent` % are cut, drawn by a hash of
    seed and doc_id, which also places the two cuts. `output` is, with `marks` before
    the parts, prefix, suffix, middle (form psm) or, for `suffix_first` % of them,
    suffix, prefix, middle (spm). The rest stay as they are (plain), and so do empty
    texts and those that hold one of the marks. A null text is empty, a null doc_id
    is drawn as an empty one, repeated rows are treated alike, and an empty table gives
    an empty result. Other columns are ignored. No row leaves its partition.
    """
    before, after, middle = (F.lit(m) for m in marks)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("key", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    marked = text.contains(before) | text.contains(after) | text.contains(middle)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    rows = rows.select("doc_id", "text", _cuts("text", draw[0], draw[1]).alias("cut"),
                       F.when((text == "") | marked | (draw[2] % 100 >= percent), "plain")
                       .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    prefix = F.substring(text, F.lit(1), F.col("cut.a").cast("int"))
    inner = F.substring(text, (F.col("cut.a") + 1).cast("int"), (F.col("cut.b") - F.col("cut.a")).cast("int"))
    suffix = F.substring(text, (F.col("cut.b") + 1).cast("int"), F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "spm", F.concat(after, suffix, before, prefix, middle, inner))
              .otherwise(F.concat(before, prefix, after, suffix, middle, inner)))
    moved = F.col("form") != "plain"
    return rows.select("doc_id", F.col("cut.n").alias("n"), "form", F.when(moved, F.col("cut.a")).alias("prefix_chars"),
                       F.when(moved, F.col("cut.b") - F.col("cut.a")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which `fill_in_middle` made an output of this form."""
    parts = F.split(output, "|".join(map(re.escape, marks)), 4)
    return (F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))
