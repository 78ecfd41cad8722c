"""The corpus pipeline as a whole, and classifiers that must judge each text by itself."""

import numpy as np
import pytest

import corpus_pipeline
from reliefspark.llm.quality import QualityModel

# Names that the stages use themselves.
OTHERS = "file string, row int, score double, predicted int, number long, place string, `a.b` string"


def _texts():
    """Made up for the test: good prose of one vocabulary, junk of another, and toxic lines of a third."""
    rng = np.random.default_rng(8)

    def text(stem, n):
        return " ".join(f"{stem}{x}" for x in rng.integers(0, 30, n))

    good, junk, toxic = ([text(stem, 60) for _ in range(60)] for stem in ("word", "xq#", "vile"))
    near = good[0].replace("word1 ", "word2 ", 1)
    return good, junk, toxic, [good[1], good[2] + "  ", near]


def test_pipeline_packs_what_is_good_clean_and_single_whatever_other_columns_hold(spark, tmp_path):
    good, junk, toxic, copies = _texts()
    texts = [*good, *junk, *toxic, *copies]
    rows = [(i, t, "f", 1, 7.0, 5, 3, "p", "q") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, f"doc_id long, text string, {OTHERS}").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(not 60 <= i < 120), int(120 <= i < 180)) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(str(tmp_path / f"stage-{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage-{number}"))
    assert all(tuple(r)[2:] == rows[0][2:] for r in docs.collect())

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    stay = {*range(60), 181} - {2}  # of equal texts, the longest
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in docs.collect()} == stay
    for doc_id in stay:
        own = [r for r in pieces if r["doc_id"] == doc_id]
        assert sum(r["length"] for r in own) == own[0]["doc_tokens"]


def test_pipeline_of_an_empty_table_is_empty(spark, tmp_path):
    spark.createDataFrame([], f"doc_id long, text string, {OTHERS}").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("before", ["", "a b", "a x", "b", "b b"])
def test_a_text_is_scored_by_itself(before):
    weights = np.random.default_rng(1).standard_normal(2_000_000)
    model = QualityModel(weights, 0.1)
    alone = model.score(["b c d"])[0]
    assert np.isclose(model.score([before, "b c d"])[1], alone, atol=1e-9) and np.isclose(model.score(["b c d", before])[0], alone, atol=1e-9)
