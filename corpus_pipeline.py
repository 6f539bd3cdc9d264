"""Prepare a corpus for training: five stages over the ``documents`` of a folder.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with their columns; the last one returns the packed pieces. Between stages the
documents are written and read again. The first stage gives an id to those
without one, so that the others can tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import contamination
from reelhouse.llm.language_id import identify_languages
from reelhouse.llm.line_dedup import repeated_lines, without_lines
from reelhouse.llm.near_dedup import near_duplicates
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.queries import tokenizer_file
from reelhouse.llm.tables import match, stored, with_ids


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones."""
    return match(docs, stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti", row_bytes=32)


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: no letters, or unlike any text of a known one."""
    docs = with_ids(docs)
    return _without(docs, identify_languages(docs).filter("rejected"))


def lines_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeated lines; a document of nothing else goes as a whole."""
    docs = with_ids(docs)
    name = "dropped"
    while name in docs.columns:
        name += "_"
    drops = stored(repeated_lines(docs).withColumnRenamed("dropped", name), "dropped-lines")
    dropped = F.col(name)
    cleaned = match(docs, drops, "doc_id", "left", row_bytes=128).withColumn("text", without_lines(F.col("text"), dropped))
    cleaned = cleaned.filter(dropped.isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(dropped.isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return cleaned.select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each that is left.

    Rows that share an id but not the text are no repeats and stay.
    """
    docs = with_ids(docs)
    groups = stored(near_duplicates(docs), "near-duplicates")
    left = _without(docs, groups.filter("NOT kept"))
    repeated = stored(groups.filter("kept").groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return left
    once = match(left, repeated, "doc_id", "left_semi", row_bytes=32).dropDuplicates(["doc_id", "text"])
    return match(left, repeated, "doc_id", "left_anti", row_bytes=32).unionByName(once)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    docs = with_ids(docs)
    return _without(docs, contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).filter("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", identified),
    ("line dedup", lines_once),
    ("near dedup", distinct_documents),
    ("decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
