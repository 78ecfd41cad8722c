"""From raw documents to training sequences: the stages of corpus preparation in order.

Each stage reads all documents that the one before kept and returns those that it
keeps, with the columns of `documents`; the last returns the pieces of packed
sequences. Stages hand over Parquet tables, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefspark.llm.exact_dedup import exact_duplicates
from reliefspark.llm.labelled import kept_back
from reliefspark.llm.ngram_join import similar_documents
from reliefspark.llm.packing import packed_pieces
from reliefspark.llm.quality import quality_scores
from reliefspark.llm.tokens import tokenizer_file
from reliefspark.llm.toxicity import toxicity_scores
from reliefspark.session import checkpoint_dir


def _labels(spark: SparkSession, sf_dir: str, label: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col(label).alias("label"))


def set_aside(docs: DataFrame) -> tuple[DataFrame, list]:
    """The documents with all columns but doc_id and text under names that no stage uses, and the
    columns that give them back as they were."""
    names = {c: c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)}
    return (docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]),
            [F.col(f"`{n}`").alias(c) for c, n in names.items()])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Null texts count as empty and empty ones are scored by
    the share of good labels; an empty table stays one."""
    rows, columns = set_aside(docs)
    return quality_scores(rows, _labels(spark, sf_dir, "quality"), ~kept_back(2, 4)).where("predicted = 1").select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't found toxic. Nulls, empty texts and empty tables are treated as for quality."""
    rows, columns = set_aside(docs)
    return toxicity_scores(rows, _labels(spark, sf_dir, "toxic"), ~kept_back(2, 4)).where("predicted = 0").select(*columns)


def numbered(docs: DataFrame) -> DataFrame:
    """A table read from Parquet with `row`: a number of each row's own, the same in every scan."""
    docs = docs.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = sorted(r["file"] for r in docs.select("file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(zip(files, range(len(files)))), "file string, number long")
    return (docs.join(F.broadcast(numbers), "file").withColumn("row", F.shiftleft("number", 36) + F.col("place"))
            .drop("file", "place", "number"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, also where ids are missing or repeated. All null and empty texts are equal."""
    rows, columns = set_aside(docs)
    rows = numbered(rows)
    key = F.struct(F.col("doc_id").isNull().alias("gap"), "doc_id", "row")  # of equal texts, the smallest doc_id stays
    kept = exact_duplicates(rows.select(key.alias("doc_id"), "text")).where("kept").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, or any if none has one.
    Texts without words are near to no other and stay."""
    rows, columns = set_aside(docs)
    rows = numbered(rows)
    groups = similar_documents(rows.select(F.col("row").alias("doc_id"), "text"), words=5, percent=80)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("gap"), "doc_id", "row"))
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
            .groupBy("component_id").agg(first.alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in sequences of at most 1024 tokens."""
    return packed_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each to the table that the one before wrote."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
