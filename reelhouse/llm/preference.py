"""Preference pairs for training: one shared prompt and two masked completions.

A pair has a chosen and a rejected conversation. The turns that both begin with
are rendered once as the prompt; what is left of each is its completion, cut in
segments that say whether a model is trained on them. That holds for what the
assistant says and the mark that ends its turn. Everything runs on built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def preference_pairs(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Join the two sides by ``conv_id`` and format each pair.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns follow each other by ``turn``, null first, then
    role and text; repeated rows are turns of their own. A null role or text
    is rendered as empty. Only conversations on both sides make a pair; those
    that are equal have no completions. Returns ``conv_id``, ``prompt``,
    ``prompt_turns``, and ``chosen`` and ``rejected``: arrays of segments with
    ``text`` and ``trained``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda rows, name: rows.filter("conv_id IS NOT NULL").select("conv_id", F.lit(name).alias("side"), turn.alias("said"))
    together = side(chosen, "chosen").unionByName(side(rejected, "rejected"))
    turns = lambda name: F.transform(
        F.array_sort(F.collect_list(F.when(F.col("side") == name, F.col("said")))), lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))
    )
    pairs = together.groupBy("conv_id").agg(turns("chosen").alias("a"), turns("rejected").alias("b")).filter("size(a) > 0 AND size(b) > 0")
    shared = F.aggregate(
        F.sequence(F.lit(0), F.least(F.size("a"), F.size("b")) - 1),
        F.lit(0),
        lambda length, i: F.when((length == i) & (F.get(F.col("a"), i) == F.get(F.col("b"), i)), length + 1).otherwise(length),
    )
    return pairs.withColumn("prompt_turns", shared).select(
        "conv_id",
        F.array_join(F.transform(F.slice("a", F.lit(1), F.col("prompt_turns")), lambda x: F.concat(_head(x), x["text"], F.lit(f"{TURN_END}\n"))), "").alias("prompt"),
        "prompt_turns",
        _completion(F.col("a"), trained_role).alias("chosen"),
        _completion(F.col("b"), trained_role).alias("rejected"),
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _completion(turns: Column, trained_role: str) -> Column:
    """The turns after the prompt as segments: the head of each, its words with the end mark, and the line feed."""
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    rest = F.slice(turns, F.col("prompt_turns") + 1, F.size(turns))
    return F.flatten(
        F.transform(
            rest,
            lambda x: F.array(
                segment(_head(x), F.lit(False)), segment(F.concat(x["text"], F.lit(TURN_END)), x["role"] == trained_role), segment(F.lit("\n"), F.lit(False))
            ),
        )
    )
