"""Jobs of this package, each over the whole tables of a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import contamination
from reelhouse.llm.hard_negatives import hard_negatives
from reelhouse.llm.language_id import identify_languages
from reelhouse.llm.line_dedup import deduplicate_lines
from reelhouse.llm.multi_index import nearest_by_index
from reelhouse.llm.near_dedup import near_duplicates
from reelhouse.llm.packing import pack_documents
from reelhouse.llm.phrases import collocations
from reelhouse.llm.resampling import resample
from reelhouse.llm.sharding import shard_documents
from reelhouse.llm.token_files import token_file_digest
from reelhouse.llm.top_k import nearest_by_product, quantized


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to, and whether it is the one to keep."""
    return near_duplicates(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the corpus into eight shards and list every document's place."""
    return shard_documents(table(spark, folder, "documents"))


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as a packed token-id file and list what is read back for every document."""
    return token_file_digest(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return nearest_by_product(vectors, F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models of the labelled ones."""
    return identify_languages(table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document by its likeness to those labelled as good, and select half of them."""
    good = table(spark, folder, "labels").filter("quality = 1")
    return resample(table(spark, folder, "documents"), good)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return deduplicate_lines(table(spark, folder, "documents"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; a seventh of the labels moves on by one first, as noise that mining must bear."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, folder, "embeddings").select("vec_id", moved.alias("label"), quantized(F.col("embedding")).alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that are bound together most in each language."""
    return collocations(table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty of the nearest vectors for every twentieth one."""
    return nearest_by_index(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
