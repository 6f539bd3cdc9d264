"""Seeded shuffle of a corpus into shards that can grow, in two passes over external storage.

The first pass scatters the records of each shard over buckets that fit in
memory; the second shuffles every bucket on its own and writes it. Reading a
shard's buckets one after the other then gives a uniformly shuffled order.

A record's shard depends on its key and the number of shards alone: the shard
whose hash with the key is the greatest has it. With one more shard, records
move only into the new one. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import match
from reelhouse.sources.workspace import new_run_dir


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, that a key belongs to among ``shards``; a null key belongs to shard 0."""
    contest = F.array(*[F.struct(F.xxhash64(key, F.lit(seed), F.lit(i)).alias("hash"), F.lit(i).alias("shard")) for i in range(shards)])
    return F.when(key.isNull(), 0).otherwise(F.array_max(contest)["shard"]).cast("int")


def write_shards(documents: DataFrame, path: str, shards: int = 8, seed: int = 0, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Shuffle ``doc_id`` and ``text`` into ``shards`` folders under ``path``, which must not exist.

    ``bucket_bytes`` is the text that one task holds at a time. Other columns
    are ignored; rows with null texts and repeated rows each keep their place;
    an empty table writes an empty shard set. Shards and buckets follow from
    the seed and the rows; the order within a bucket also from the task that
    shuffled it, and is fixed once written. Returns the shards as
    :func:`read_shards` does.
    """
    records = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = records.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    # The text takes part in the hash, so that rows that share an id are scattered too.
    scattered = records.withColumn("shard", shard_of(F.col("doc_id"), shards, seed)).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1), "text"), F.lit(buckets)).cast("int")
    )
    # Spark's shuffle of an array swaps each element with a random one of those not yet placed (Fisher-Yates).
    bucket = F.shuffle(F.collect_list(F.struct("doc_id", "text")), F.lit(seed))
    # Every bucket is a partition of its own, so no task holds two of them.
    apart = scattered.withColumn("number", F.col("shard") * F.lit(buckets).cast("int") + F.col("bucket")).repartitionById(int(shards * buckets), "number")
    shuffled = apart.groupBy("number").agg(F.first("shard").alias("shard"), F.first("bucket").alias("bucket"), bucket.alias("records"))
    shuffled.select("shard", "bucket", F.posexplode("records").alias("place", "record")).select(
        "shard", "bucket", "place", "record.*"
    ).write.partitionBy("shard").parquet(path)
    return read_shards(records.sparkSession.read.schema("bucket int, place int, doc_id long, text string, shard int").parquet(path))


def read_shards(written: DataFrame) -> DataFrame:
    """The records of written shards: ``shard``, ``slot`` (from 0, without gaps in a shard), ``doc_id`` and ``text``."""
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return match(written, starts, ["shard", "bucket"], "inner").select("shard", (F.col("start") + F.col("place")).alias("slot"), "doc_id", "text")


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Write the shards of a corpus and list every record's place in them.

    ``size`` is the text's UTF-8 bytes plus 1, ``grown_shard`` the shard with
    one more of them.
    """
    written = write_shards(documents, new_run_dir(documents.sparkSession, "shards"), shards)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
