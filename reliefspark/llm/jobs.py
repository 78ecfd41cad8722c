"""The corpus operators as jobs of (spark, root) over the tables in a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyarrow import fs

from reliefspark.llm.exact_dedup import exact_duplicates
from reliefspark.llm.fill_in_middle import fill_in_middle, restored
from reliefspark.llm.labelled import kept_back
from reliefspark.llm.lm_score import corpus_scores
from reliefspark.llm.ngram_join import similar_documents
from reliefspark.llm.packing import packed_pieces
from reliefspark.llm.passages import without_repeated_passages
from reliefspark.llm.piece_dropout import piece_segmentations
from reliefspark.llm.quality import quality_scores
from reliefspark.llm.resampling import importance_resample
from reliefspark.llm.sharding import balanced_shards
from reliefspark.llm.token_files import read_token_files, write_token_files
from reliefspark.llm.tokens import tokenizer_file
from reliefspark.llm.toxicity import toxicity_scores
from reliefspark.llm.vector_join import similar_vectors
from reliefspark.session import checkpoint_dir, checkpointed


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def _labels(spark: SparkSession, root: str, label: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col(label).alias("label"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose sets of three-word shingles have a Jaccard similarity of 90 % or more."""
    return similar_documents(_documents(spark, root), words=3, percent=90)


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to binary files and look each document up in them.

    The files lie in the shared checkpoint folder and are removed after the reading.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    docs = _documents(spark, root)
    write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    found = checkpointed(read_token_files(spark, folder, docs.select("doc_id")))
    files, path = fs.FileSystem.from_uri(folder)
    files.delete_dir(path)
    return found


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the one that stays of all with its text."""
    return exact_duplicates(_documents(spark, root))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all documents, learned from six sevenths of them."""
    return corpus_scores(_documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"), kept_back(2, 7))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labels."""
    held_out = kept_back(2, 4)
    return (toxicity_scores(_documents(spark, root), _labels(spark, root, "toxic"), ~held_out)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learned from three quarters of the labels."""
    held_out = kept_back(2, 4)
    return (quality_scores(_documents(spark, root), _labels(spark, root, "quality"), ~held_out)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    return packed_pieces(_documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return balanced_shards(_documents(spark, root), n_shards=40)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with the same label and a cosine of 0.93 or more."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), cosine=0.93)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents in SentencePiece segmentations with a tenth of the merges dropped."""
    return piece_segmentations(_documents(spark, root), tokenizer_file("piece_bpe_32k.model"), dropout=0.1)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 35 words that occur elsewhere: word counts, and a digest of what is left."""
    return (without_repeated_passages(_documents(spark, root), length=35)
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def fill_in_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in fill-in-middle form, with digests of the output and of the text restored from it."""
    rows = fill_in_middle(_documents(spark, root), seed=1, percent=90, suffix_first=20)
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of all documents of 20 words or more, drawn by how much their words are like those of `benchmark`."""
    target = spark.read.parquet(f"{root}/benchmark.parquet").select("text")
    return (importance_resample(_documents(spark, root), target, percent=10, longest=1)
            .select("doc_id", "n_features", "weight", "score", "rank"))
