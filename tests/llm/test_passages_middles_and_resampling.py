"""Passage removal, fill-in-middle and importance resampling against plain Python over small odd tables."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from reliefspark.llm.fill_in_middle import WaveletMatrix, fill_in_middle, restored
from reliefspark.llm.passages import COVERS, Anchors, without_repeated_passages
from reliefspark.llm.resampling import importance_resample, word_splitter, words_with_offsets

# Columns whose names the operators use inside.
SCHEMA = "doc_id long, text string, owner string, key int, n string, score string"
RUN = " ".join(f"r{i}" for i in range(60))
LONG = " ".join(f"Word{i % 977} then{i % 13}!" for i in range(20_000))
# Made up for the test: nulls, blanks, marks, repeated texts and ids, a text that repeats itself, and a very long one.
ROWS = [(1, None), (2, ""), (3, " \n\t"), (4, "a <P> mark"), (5, f"x {RUN} y"), (6, f"z\t{RUN}\n\nand Ünï 日本語 End."),
        (7, "q " * 50), (8, LONG), (None, f"no id {RUN}"), (None, None), (9, "same row twice " * 9), (9, "same row twice " * 9),
        (10, RUN), (10, "another text with that id"), (11, " ".join(f"u{i}" for i in range(80))), (12, "1a2b\0c\x7fd")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 3, "y", None) for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("length", [1, 5, 35])
def test_every_word_of_a_repeated_passage_goes(docs, empty, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in ROWS]
    seen = Counter(tuple(w[i: i + length]) for w in words for i in range(len(w) - length + 1))
    expected = Counter()
    for (doc_id, _), w in zip(ROWS, words):
        keep = [True] * len(w)
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i: i + length])] > 1:
                keep[i: i + length] = [False] * length
        left = [x for x, k in zip(w, keep) if k]
        expected[(doc_id, len(w), len(w) - len(left), " ".join(left))] += 1
    assert Counter(map(tuple, without_repeated_passages(docs, length).collect())) == expected
    assert without_repeated_passages(empty, length).count() == 0


def test_covers_hold_every_difference_and_anchors_fit_into_passages():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    for length in range(1, 200):
        own = Anchors(length)
        assert own.width >= 1 and own.period - 1 + own.width == length


def test_fill_in_middle_cuts_between_units_and_is_undone(docs, empty):
    expected = Counter()
    for doc_id, text in ROWS:
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        key = digest(f"1:{'' if doc_id is None else doc_id}")
        h = [int(key[8 * i: 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        form = "plain" if not text or "<P>" in text or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        expected[(doc_id, len(units), form, *sizes, output)] += 1
    rows = fill_in_middle(docs)
    assert Counter(map(tuple, rows.collect())) == expected
    texts = Counter(r[0] for r in rows.select(restored(F.col("output"), F.col("form"))).collect())
    assert texts == Counter(t or "" for _, t in ROWS)
    assert fill_in_middle(empty).count() == 0


def test_wavelet_matrix_counts_every_class():
    classes = np.random.default_rng(2).integers(0, 8, 1000)
    matrix, ends = WaveletMatrix(classes, levels=3), np.arange(1001)
    for c in range(8):
        assert matrix.rank(c, ends).tolist() == [0, *np.cumsum(classes == c)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_follows_gains_and_noise(spark, docs, empty, longest):
    wanted = ["same row again", None, "and r1 r2 r3", "u5 U6"]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")

    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def buckets(text):
        own = words(text)
        runs = (" ".join(own[i: i + n]) for n in range(1, longest + 1) for i in range(len(own) - n + 1))
        return [zlib.crc32(r.encode()) % 500 for r in runs]

    source, liked = (Counter(b for t in texts for b in buckets(t)) for texts in ([t for _, t in ROWS], wanted))
    s, t = sum(source.values()) + 500, sum(liked.values()) + 500
    gain = [math.floor(1000 * math.log((liked[b] + 1) * s / ((source[b] + 1) * t))) for b in range(500)]
    scored = []
    for doc_id, text in ROWS:
        own = buckets(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(digest(f"2024:{'' if doc_id is None else doc_id}")[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((doc_id, len(words(text)), len(own), weight, weight + noise))
    able = sorted((r for r in scored if r[1] >= 5), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = able[: 60 * len(able) // 100]
    got = importance_resample(docs, target, percent=60, longest=longest, buckets=500, least_words=5)
    rows = [tuple(r) for r in got.collect()]
    assert Counter(r[:5] for r in rows) == Counter(scored)
    assert [r[:5] for r in sorted((r for r in rows if r[5]), key=lambda r: r[5])] == drawn
    assert sorted(r[5] for r in rows if r[5]) == list(range(1, len(drawn) + 1))
    assert importance_resample(empty, target, longest=longest).count() == 0
    assert importance_resample(docs, target.limit(0), longest=longest).count() == len(ROWS)


def test_words_come_with_their_offsets_in_the_whole_text():
    text = "Ünï-9z  " * 400 + "END"
    own = list(words_with_offsets(text, word_splitter()))
    assert len(own) == 801 and all(text[a:b].lower().replace("ü", "Ü") == w for w, (a, b) in own)
