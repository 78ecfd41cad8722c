"""Corpus operators against brute force, exact round trips and hand-made rows."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reliefspark.llm import lm_score, ngram_join
from reliefspark.llm.attention import AttentionModel
from reliefspark.llm.exact_dedup import exact_duplicates
from reliefspark.llm.labelled import kept_back, labelled_texts
from reliefspark.llm.lm_score import corpus_scores
from reliefspark.llm.ngram_join import similar_documents
from reliefspark.llm.packing import best_cuts, packed_pieces
from reliefspark.llm.piece_dropout import PieceCoder, piece_segmentations
from reliefspark.llm.quality import quality_scores
from reliefspark.llm.sharding import balanced_shards
from reliefspark.llm.token_files import HashIndex, read_token_files, write_token_files
from reliefspark.llm.tokens import Encoder, tokenizer_file
from reliefspark.llm.toxicity import toxicity_scores
from reliefspark.llm.vector_join import CoverTree, close_pairs, similar_vectors
from reliefspark.llm.words import fold

SCHEMA = "doc_id long, text string, score string, token int"
LONG = " ".join(f"word{i % 977} then{i % 13}" for i in range(20_000))
NEAR = " ".join(f"w{i}" for i in range(200))
# Made up for the test: nulls, blanks, repeated texts, wide gaps and a very long text.
TEXTS = [None, "", "  \n\t", "One", "one", "A b c d e f g", "A b  c d\ne f g", NEAR, NEAR.replace("w100", "x"), NEAR,
         LONG, "Ünï cödé   gap \n\n end ", "a\0b ▁ c", "日本語 テキスト"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return (text or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))).split()


@pytest.mark.parametrize("hashed", [F.md5, lambda body: F.length(body).cast("string")])
def test_exact_duplicates_keep_the_longest_even_when_hashes_collide(docs, empty, hashed):
    rows = by_id(exact_duplicates(docs, hashed))
    bodies = {i: "".join(c for c in t or "" if c not in " \t\n\v\f\r") for i, t in enumerate(TEXTS)}
    for i, body in bodies.items():
        same = [j for j in bodies if bodies[j] == body]
        best = min(same, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert (rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) == (best, len(same), i == best)
    assert exact_duplicates(empty).count() == 0


def test_similar_documents_match_brute_force(spark, empty):
    rng = np.random.default_rng(3)
    base = [[f"t{x}" for x in rng.integers(0, 400, n)] for n in (5, 40, 120, 300)]
    texts = list(TEXTS)
    for b in base:
        for changes in range(12):
            own = list(b)
            for at in rng.integers(0, len(b), changes):
                own[at] = f"z{rng.integers(0, 9)}"
            texts.append(" ".join(own))
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i: i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    rows = by_id(similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 80))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in rows.items()} == {
        i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert similar_documents(empty).count() == 0


def test_documents_that_share_only_some_phrases_leave_the_search(spark, monkeypatch):
    searched, groups = [], ngram_join._groups
    monkeypatch.setattr(ngram_join, "_groups", lambda docs, linked: searched.append(docs.count()) or groups(docs, linked))
    phrases = [" ".join(f"p{i}x{k}" for k in range(22)) for i in range(10)]
    texts = [" ".join([*(f"d{i}x{k}" for k in range(260)), phrases[i % 10], "and", phrases[(i + 1) % 10]]) for i in range(40)]
    near = texts[7].replace("d7x100 ", "other ")
    rows = by_id(similar_documents(spark.createDataFrame(list(enumerate([*texts, near])), "doc_id long, text string"), 3, 90,
                                   frequent_size=1))
    assert [rows[i]["component_id"] for i in range(41)] == [*range(40), 7]
    assert searched == [2]


def test_linked_sets_share_enough_first_tokens_though_shortened_ones_collide():
    rng, none = np.random.default_rng(5), (np.zeros(0, np.uint64), np.zeros(0, np.int32))
    tokens = lambda n: rng.integers(0, 1 << 12, n, dtype=np.uint64) << np.uint64(32) | rng.integers(0, 1 << 32, n, dtype=np.uint64)
    for _ in range(50):
        common = tokens(900)
        a, b = (np.unique(np.concatenate([common, tokens(50)])) for _ in range(2))
        first = [ngram_join._rare_first(s, 90, none) for s in (a, b)]
        assert len(np.intersect1d(*first)) >= ngram_join._least_shared(min(len(a), len(b)), 90)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates])
def test_duplicate_stages_keep_one_row_a_group_whatever_the_ids(spark, tmp_path, stage):
    other = " ".join(f"v{i}" for i in range(50))
    rows = [(None, "only here, without an id"), (7, NEAR), (7, NEAR), (3, NEAR), (None, NEAR), (7, other), (None, "a b"), (None, "a b")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "docs"))
    kept = stage(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    assert Counter(map(tuple, kept)) == Counter({rows[0], rows[3], rows[5], rows[6]})


def test_shards_are_gapless_and_nearly_equal(spark, docs, empty):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 90).cast("int")).alias("text"))
    rows = balanced_shards(many, 7, range_bytes=50_000).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 5000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert balanced_shards(docs, 3).count() == len(TEXTS) and balanced_shards(empty).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_tokenizers_ids(name):
    own = Tokenizer.from_file(tokenizer_file(name.replace("tiktoken", "json")))
    ids, sizes = Encoder(tokenizer_file(name)).encode(TEXTS, 7)
    expected = [own.encode(t or "", add_special_tokens=False).ids + [7] for t in TEXTS]
    assert sizes.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_takes_special_tokens_in_texts_as_text(name):
    own = Tokenizer.from_file(tokenizer_file(name))
    own.encode_special_tokens = True
    texts = ["one two", "a <|endoftext|> b", "<|startoftext|>", "J\u030c caf\u0065\u0301 two"]  # made up for the test
    ids, sizes = Encoder(tokenizer_file(name)).encode(texts)
    expected = [own.encode(t, add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_a_word_is_encoded_once_whatever_signs_follow(name):
    coder = Encoder(tokenizer_file(name))
    texts = ["so Été's don't, \u201cwait\u201d. H\u0331a! \u00d7, 12th", "so\u00a0far\t, so", "\n so,\n", "", None, "\u0130x. \u00e9\u0301."]  # made up
    own = Tokenizer.from_file(tokenizer_file(name.replace("tiktoken", "json")))
    ids, sizes = coder.encode(texts)
    expected = [own.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == [len(e) for e in expected]
    coder.encode(["a thornbush , .", "a thornbush ."])
    known = coder.known.count
    coder.encode(["a thornbush, a thornbush."])
    assert coder.known.count <= known + 2  # the signs without a blank before them


def test_cuts_cost_least():
    places, costs = np.array([3, 5, 8, 9, 12, 15]), np.array([0, 4, 1, 0, 2, 0])
    best = {0: 0}
    for p, c in zip(places, costs):
        best[p] = min(v + 7 - (p - q) + c for q, v in best.items() if 0 < p - q <= 7)
    cuts = best_cuts(places, costs, 7)
    paid = sum(7 - n for n in np.diff(cuts, prepend=0)) + sum(costs[np.searchsorted(places, cuts)])
    assert paid == best[15] and cuts[-1] == 15


def test_packed_pieces_hold_each_id_once(docs, empty):
    own = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = [own.encode(t or "", add_special_tokens=False).ids + [0] for t in TEXTS]
    rows = packed_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), 64).toPandas()
    for i, own_rows in rows.sort_values("start").groupby("doc_id"):
        assert own_rows["length"].sum() == len(ids[i]) == own_rows["doc_tokens"].iloc[0]
        for r in own_rows.itertuples():
            assert zlib.crc32(np.array(ids[i][r.start: r.start + r.length], "<u4").tobytes()) == r.ids_crc32
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()
        assert sequence["length"].sum() <= 64
    assert packed_pieces(empty, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_token_files_give_back_each_document(spark, docs, empty, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    write_token_files(docs, str(tmp_path / "a"), path)
    asked = spark.createDataFrame([(i,) for i in [*range(len(TEXTS)), 99]], "doc_id long")
    rows, start = by_id(read_token_files(spark, str(tmp_path / "a"), asked)), 0
    for i, t in enumerate(TEXTS):
        ids = Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [1]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (rows[i]["start"], rows[i]["n_tokens"], rows[i]["ids_crc32"]) == (start, len(ids), crc)
        start += len(ids)
    assert rows[99]["start"] is None
    assert write_token_files(empty, str(tmp_path / "b"), path)["shards"] == []


def test_hash_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    index = HashIndex.build(keys)
    assert sorted(index.slots(keys)) == list(range(5000))
    assert (index.slots(keys + np.uint64(1)) == -1).all()


def test_pieces_without_dropout_are_the_models_and_all_decode(docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    own, plain = SentencePieceProcessor(model_file=path), PieceCoder(path, dropout=0)
    for t in TEXTS[3:10] + [TEXTS[13]]:
        assert plain.encode(t) == own.encode(t)
    rows = piece_segmentations(docs, path, 0.3).collect()
    assert all(r["lossless"] for r in rows) and len(rows) == len(TEXTS)
    assert rows[7]["ids"] != plain.encode(NEAR)
    assert piece_segmentations(empty, path).count() == 0


def test_dropout_varies_a_word_within_a_document_and_between_documents(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    texts = spark.createDataFrame([(i, "international " * 300 + "end") for i in (2, 4)], "doc_id long, text string")
    first, second = (r["ids"] for r in piece_segmentations(texts, path).orderBy("doc_id").collect())
    coder = PieceCoder(path)
    forms = Counter("".join(f"{'/' if p[0] == '▁' else ' '}{p}" for p in map(coder.pieces.__getitem__, first)).split("/"))
    assert len(forms) > 5 and first != second
    assert coder.encode("international " * 300 + "end", 4) == second  # whatever is remembered
    assert coder.encode("international " * 300 + "end", 2) == first
    assert abs(np.mean(np.array(coder._first_skips(7, 100_000)[0]) == 0) - 0.1) < 0.005


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((12, 6))
    points = [*(base[i % 12] + rng.standard_normal(6) * 0.15 for i in range(150)), base[0], base[0], np.zeros(6)]
    rows = [(i, [float(x) for x in p], i % 2) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [math.nan] * 6, 1), (903, rows[0][1], None), (904, [], 0)]
    got = {r["vec_id"]: r for r in similar_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), 0.93, 16).collect()}
    unit = np.array([p / (np.linalg.norm(p) or 1) for p in points])
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(points))[:, None] % 2 == np.arange(len(points)) % 2)
    np.fill_diagonal(linked, False)
    label = np.arange(len(points))
    for _ in points:
        label = np.minimum(label, np.where(linked, label, 10**6).min(axis=1))
    for i in range(len(points)):
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum(), label[i])
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, *_ in odd)


def test_cover_trees_keep_only_useful_levels_and_find_all_pairs():
    rng = np.random.default_rng(7)
    scattered = rng.standard_normal((700, 40))
    scattered[500:] = scattered[:200] + rng.standard_normal((200, 40)) * 0.1
    crowded = np.hstack([rng.standard_normal((600, 3)), rng.standard_normal((600, 37)) * 0.01])
    mixed = np.vstack([scattered[:300] * 1.01, crowded[:300] * 1.01, crowded[:5], crowded[:5]])
    trees = [CoverTree(x / np.linalg.norm(x, axis=1, keepdims=True)) for x in (scattered, crowded, mixed, scattered[:1])]
    assert [len(t.centres) for t in trees] == [1, 3, 1, 1]
    for t in trees:
        assert all(2 * len(few) <= len(many) for few, many in zip(t.centres, t.centres[1:]))
        for other in trees:
            rows, columns, pairs = close_pairs(t, other, 0.93)
            found = np.zeros((len(t.points), len(other.points)), dtype=bool)
            found[np.ix_(rows, columns)] = pairs
            expected = t.points @ other.points.T >= 0.93
            if t is other:
                np.fill_diagonal(expected, False)
            assert (found == expected).all()


def test_words_merged_together_are_cut_as_those_merged_alone():
    coder = PieceCoder(tokenizer_file("piece_bpe_32k.model"), dropout=0.3)
    words = ["international", "a", "", "of", "reading", "Straßenbahn", "x" * 60, "日本語", "preparedness"] * 50
    skip, state = coder._first_skips(3, len(words))
    alone = [coder._segment("▁" + w, *draw)[1] for w, *draw in zip(words, skip.tolist(), state.tolist())]
    assert len(set(alone)) > 20
    _, starts, sizes, ids = coder._cut(words, skip.copy(), state.copy())
    assert [tuple(ids[a: a + n].tolist()) for a, n in zip(starts, sizes)] == alone


def test_language_model_counts_are_exact_and_scores_are_finite(docs, empty):
    rows = by_id(corpus_scores(docs, tokenizer_file("byte_bpe_50k.tiktoken"), kept_back(2, 7)))
    held = {i for i in range(len(TEXTS)) if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in enumerate(TEXTS) if i not in held for w in [*words(t), None])
    total, kinds = sum(counts.values()), len(counts)
    for i, t in enumerate(TEXTS):
        own = [*words(t), None]
        assert (rows[i]["held_out"], rows[i]["n_tokens"], rows[i]["train_tokens"]) == (i in held, len(own), total)
        assert rows[i]["n_known"] == sum(counts[w] > 0 for w in own)
        assert math.isclose(rows[i]["base_score"], sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own),
                            rel_tol=1e-9)
        assert rows[i]["score"] < 0
    assert corpus_scores(empty, tokenizer_file("byte_bpe_50k.tiktoken"), kept_back(2, 7)).count() == 0


def test_scores_use_the_counts_of_rare_words_and_all_pairs(spark, docs, monkeypatch):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    whole = by_id(corpus_scores(docs, path, kept_back(2, 7)))
    monkeypatch.setattr(lm_score, "BROADCAST_WORDS", 3)
    joined = by_id(corpus_scores(docs, path, kept_back(2, 7)))
    assert all(math.isclose(joined[i][c], whole[i][c], rel_tol=1e-6) for i in whole for c in ("score", "base_score"))
    symbols = spark.range(300_000).selectExpr("1 kind", "id key", "1L n")
    none = spark.createDataFrame([], "key long, n long, symbols array<int>")
    assert lm_score._train(none, symbols, path, 10).attention.seen == 300_000


def test_attention_predicts_whole_words_from_the_text_before(spark):
    right, wrong = "red blue1 green blue2 " * 16, "red blue2 green blue1 " * 16  # made up for the test
    texts = spark.createDataFrame([(0, right), (1, wrong), *((i, right) for i in range(2, 2000))], "doc_id long, text string")
    rows = by_id(corpus_scores(texts, tokenizer_file("byte_bpe_50k.tiktoken"), F.col("doc_id") < 2))
    assert rows[0]["score"] > rows[1]["score"] + 10


def test_attention_gives_odds_that_sum_to_one():
    counts = np.array([900, 500, 300, 90, 80, 70, 20, 9, 5, 4, 3, 2, 1, 1, 0, 0, 0])
    model = AttentionModel(counts, inputs=4, window=8)
    x = np.random.default_rng(5).integers(0, len(counts), (40, 8))
    model.train(x, np.minimum(x, 13)[:, ::-1], epochs=20)
    odds = [np.exp(model.log_odds(x, np.full(x.shape, y))) for y in range(len(counts))]
    assert np.allclose(sum(odds), 1, atol=1e-5) and min(o.min() for o in odds) > 0


def test_odds_are_computed_once_for_each_symbol(monkeypatch):
    counts = np.arange(60, 0, -1)
    model = lm_score.CorpusModel(np.arange(60), AttentionModel(counts))
    sizes = np.array([1, 600, 33, 32])
    symbols, asked, log_odds = np.random.default_rng(3).integers(0, 60, sizes.sum()), [], AttentionModel.log_odds
    monkeypatch.setattr(AttentionModel, "log_odds", lambda self, x, y: asked.append((y >= 0).sum()) or log_odds(self, x, y))
    assert (model.sequence(symbols, sizes) < 0).all() and sum(asked) == len(symbols)


def test_attention_learns_along_the_slope_of_its_odds():
    rng = np.random.default_rng(4)
    model = AttentionModel(np.array([50, 40, 30, 20, 9, 5, 4, 3, 2, 1]), inputs=4, window=6, size=3)
    x, y = rng.integers(0, 10, (2, 8, 6))
    model.train(x, y, epochs=30)
    before, mean = model.weights().astype(float), model.weights() * 0.0
    model.steps, model.first, model.second = 0, *({k: np.zeros_like(v) for k, v in model.p.items()} for _ in range(2))
    model.train(x, y, epochs=1)
    learned = np.concatenate([v.ravel() for v in model.first.values()])
    for i in range(len(mean)):
        odds = []
        for step in (0.01, -0.01):
            row = before.copy()
            row[i] += step
            model.set_weights(row)
            odds.append(model.log_odds(x, y).mean())
        mean[i] = (odds[1] - odds[0]) / 0.02
    assert np.abs(mean).max() > 0.01 and np.allclose(learned, mean, atol=1e-3)


def test_words_have_the_ids_that_the_tokenizer_gives_them_alone():
    coder = Encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = ["Reading, reading; don't  STOP", None, "", "caf\u00e9\u00a0noir 12ab34 \u2003 x\u1680", "reading stop, \u65e5\u672c\u8a9e reading"]
    found = lm_score._words(coder, texts)
    ends = np.cumsum(found.sizes)
    ids = [found.ids[ends[i] - found.sizes[i]: ends[i]].tolist() for i in found.of]
    folded = [w.decode() for text in texts for w in fold(text).split()]
    assert ids == [coder._encode(w) for w in folded] and found.counts.tolist() == [4, 0, 0, 4, 4]


def test_scores_do_not_depend_on_how_rows_are_split(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "PART", 20_000)
    texts = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    texts = texts.union(spark.createDataFrame([(None, "a lone line"), (None, None), (7, ""), (7, "")], texts.schema))
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    one, other = (sorted((r.doc_id or -1, r.n_tokens, r.score) for r in corpus_scores(
        texts.repartition(n, F.xxhash64("text")), path, kept_back(2, 7), max_windows=500).collect()) for n in (2, 9))
    assert len(one) == len(other) == texts.count()
    assert all(a[:2] == b[:2] and math.isclose(a[2], b[2], rel_tol=1e-4) for a, b in zip(one, other))


def test_pieces_hold_each_symbol_once_after_the_one_before():
    sizes = np.array([1, 600, 256, 257, 3])
    symbols = np.arange(sizes.sum())
    text, number, pieces = lm_score._pieces(symbols, sizes, -5)
    assert text.tolist() == [0, 1, 1, 1, 2, 3, 3, 4] and number.tolist() == [0, 0, 1, 2, 0, 0, 1, 0]
    before, own = lm_score._windows(pieces, 32)
    assert own[own >= 0].tolist() == symbols.tolist()
    first = np.isin(own, np.cumsum(sizes) - sizes)
    assert (before[first] == -5).all() and (before[(own >= 0) & ~first] == own[(own >= 0) & ~first] - 1).all()


def test_attention_learns_from_all_texts_not_from_the_first_windows_alone(spark):
    cycle = "red green blue black white brown pink grey".split() * 9  # made up for the test
    texts = spark.createDataFrame([(i, " ".join(cycle[i % 8: i % 8 + 64])) for i in range(20_000)], "doc_id long, text string")
    rows = corpus_scores(texts, tokenizer_file("byte_bpe_50k.tiktoken"), kept_back(2, 7), max_windows=10)
    assert rows.where("held_out").agg(F.sum("score") / F.sum("n_tokens")).first()[0] > -0.5


def test_labels_of_absent_documents_take_no_place_in_the_sample(spark):
    few = spark.range(30).selectExpr("id doc_id", "string(id) text")
    labels = spark.range(3000).selectExpr("id doc_id", "int(id % 2) label")
    texts, marks = labelled_texts(few, labels, 20)
    assert len(set(texts)) == 20 and marks.tolist() == [int(t) % 2 for t in texts]


def test_quality_is_learned_and_holds_for_unseen_documents(spark, docs, empty):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    marks = spark.read.parquet(f"{root}/labels.parquet")
    for scores, label, least in ((quality_scores, "quality", 0.98), (toxicity_scores, "toxic", 0.92)):
        labels = marks.select("doc_id", F.col(label).alias("label"))
        seen = texts.join(labels.where(kept_back(2, 4)), "doc_id")
        model_rows = scores(texts, labels, ~kept_back(2, 4)).join(seen.select("doc_id", "label"), "doc_id")
        assert model_rows.agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0] >= least
        assert scores(docs, labels.limit(0)).select("token", "score").where("score = 0.5").count() == len(TEXTS)
        assert scores(empty, labels.limit(0)).count() == 0
