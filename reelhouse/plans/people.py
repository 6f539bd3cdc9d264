"""Find people that the catalogue lists under several ids."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import MISSING_TOKEN
from reelhouse.operators.groups import connected_groups
from reelhouse.sources.sinks import materialize


def folded(names: pd.Series) -> pd.Series:
    """Names without accents, case and surplus white space; NULL where nothing is left."""

    def fold(name: str | None) -> str | None:
        if name is None:
            return None
        plain = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c) != "Mn")
        return " ".join(plain.lower().split()) or None

    return names.map(fold)


def person_master_ids(current_people: DataFrame, out_dir: str) -> DataFrame:
    """Give every person id the least id of its person, and the number of ids that person has.

    ``current_people`` has one row per ``person_id`` with ``primary_name`` and
    ``birth_year``. Two ids are alike when the years are equal and the folded
    names (see :func:`folded`) differ by one character at most: replaced, put in
    or left out. A person is everybody that a chain of alike ids joins. Ids
    without a name or year stay alone.

    Names are matched by key instead of pair by pair. Names that differ by one
    character agree once that character is taken out of both, or out of the
    longer one, so each name gives a key for every character left out, and one
    for itself. A key stands for its place too, which rules out that two
    different characters were taken out.
    """

    def fold_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(name=folded(batch["name"]))

    missing = F.col("primary_name") == MISSING_TOKEN
    named = current_people.where(F.col("primary_name").isNotNull() & ~missing & F.col("birth_year").isNotNull())
    names = named.select("person_id", "birth_year", F.col("primary_name").alias("name")).mapInPandas(
        fold_all, "person_id string, birth_year int, name string"
    )
    names = materialize(names.where("name IS NOT NULL"), f"{out_dir}/names")

    # Equal names first, so that a name held by very many ids is compared once.
    holders = materialize(names.groupBy("birth_year", "name").agg(F.min("person_id").alias("first_id")), f"{out_dir}/holders")
    equal = names.join(holders, ["birth_year", "name"]).select(F.col("person_id").alias("a"), F.col("first_id").alias("b"))

    size = F.length("name")
    without = F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.struct(i.alias("place"), F.concat(F.col("name").substr(F.lit(1), i - 1), F.col("name").substr(i + 1, size)).alias("rest")),
    )
    shorter = holders.select("first_id", "birth_year", F.explode(without).alias("key")).select("first_id", "birth_year", "key.*")
    # One character replaced: the same rest with the character missing at the same place.
    replaced = shorter.groupBy("birth_year", "place", "rest").agg(F.min("first_id").alias("least"))
    replaced = shorter.join(replaced, ["birth_year", "place", "rest"]).select(F.col("first_id").alias("a"), F.col("least").alias("b"))
    # One character more: the rest is another whole name.
    whole = holders.select("birth_year", F.col("name").alias("rest"), F.col("first_id").alias("b"))
    longer = shorter.join(whole, ["birth_year", "rest"]).select(F.col("first_id").alias("a"), "b")

    links = equal.unionByName(replaced).unionByName(longer).where("a <> b").distinct()
    groups = connected_groups(links, f"{out_dir}/groups")
    own = current_people.select("person_id").distinct().join(groups.withColumnRenamed("node", "person_id"), "person_id", "left")
    masters = own.select("person_id", F.coalesce("least", "person_id").alias("master_id"))
    sizes = masters.groupBy("master_id").agg(F.count(F.lit(1)).alias("ids"))
    return masters.join(sizes, "master_id").select("person_id", "master_id", "ids")
