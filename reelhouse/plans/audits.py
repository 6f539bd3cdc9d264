"""Data-quality audits and profiles of the feeds and the star schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import is_missing, parse_int, trim_spaces
from reelhouse.operators import profiling
from reelhouse.operators.changes import change_type
from reelhouse.operators.joins import missing_keys
from reelhouse.operators.quality import count_copies, quality_gate, reconcile_counts, with_record_hash
from reelhouse.sources.schemas import FEED_COLUMNS

# Title types the catalogue knows, exactly as spelled in the feeds.
TITLE_TYPES = [
    "movie", "short", "tvSeries", "tvEpisode", "tvMovie", "video", "videoGame",
    "tvMiniSeries", "tvSpecial", "tvShort", "tvPilot",
]

# Audit threshold: titles dated at or before this year are suspiciously early.
EARLY_YEAR = 1890

# Plausible ranges checked by the title quality gate.
YEAR_RANGE = (1874, 2025)
RUNTIME_RANGE = (1, 1440)


def audit_orphan_codes(title_akas_silver: DataFrame, dim_region: DataFrame, dim_language: DataFrame) -> DataFrame:
    """Observed codes absent from their dimension; empty when the dimensions are complete."""
    regions = missing_keys(title_akas_silver, dim_region, "region", "region_code").select(
        F.lit("region").alias("kind"), F.col("region").alias("code")
    )
    languages = missing_keys(title_akas_silver, dim_language, "language", "language_code").select(
        F.lit("language").alias("kind"), F.col("language").alias("code")
    )
    return regions.unionByName(languages)


def audit_early_or_undated_titles(raw: DataFrame) -> DataFrame:
    """Raw title rows whose start year is missing or parses to at most 1890.

    Present but unparseable years are left out; one row per raw row.
    """
    year = parse_int("startYear", "int")
    missing = is_missing("startYear")
    return raw.where(missing | (year <= EARLY_YEAR)).select(
        F.col("tconst").alias("title_id"),
        F.col("titleType").alias("title_type"),
        F.col("primaryTitle").alias("primary_title"),
        F.when(~missing, year).alias("start_year"),
        "load_dt",
        "source_file_name",
    )


def person_professions_audit(name_profession_silver: DataFrame) -> DataFrame:
    """Distinct person, trimmed name and normalised profession."""
    return name_profession_silver.select(
        "person_id",
        trim_spaces("primary_name").alias("person_name"),
        F.lower(trim_spaces("profession")).alias("primary_profession"),
    ).distinct()


def duplicate_lines_from_counts(copies: DataFrame, feed: str, n_col: str) -> DataFrame:
    """The duplicate report from one row per distinct row and its copy count."""
    return copies.groupBy("source_file_name").agg(
        F.sum(n_col).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(feed).alias("feed"),
        "source_file_name",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("surplus_rows"),
    )


def feed_cells(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Long-form data cells of several raw feeds (lineage excluded)."""
    out = None
    for feed, raw in raws.items():
        cols = FEED_COLUMNS[feed.removesuffix("_raw")]
        cells = profiling.long_cells(raw, cols, feed)
        out = cells if out is None else out.unionByName(cells)
    return out


def title_record_hash(raw: DataFrame) -> DataFrame:
    """Content hash of each raw title row, ignoring lineage."""
    hashed = with_record_hash(raw, FEED_COLUMNS["title_basics"], "record_hash")
    return hashed.select(F.col("tconst").alias("title_id"), "load_dt", "source_file_name", "record_hash")


def title_quality_rules(raw: DataFrame) -> dict[str, Column]:
    """Rules a raw title row must pass, judged on raw and typed values."""
    start = parse_int("startYear", "int")
    runtime = parse_int("runtimeMinutes", "int")
    return {
        "id_format": F.col("tconst").rlike(r"^tt[0-9]{7,}\z"),
        "title_present": trim_spaces("primaryTitle") != "",
        "type_known": F.col("titleType").isin(*TITLE_TYPES),
        "year_parsed": (F.col("startYear") == F.lit("\\N")) | start.isNotNull(),
        "year_range": start.isNull() | start.between(*YEAR_RANGE),
        "runtime_parsed": (F.col("runtimeMinutes") == F.lit("\\N")) | runtime.isNotNull(),
        "runtime_range": runtime.isNull() | runtime.between(*RUNTIME_RANGE),
    }


def judged_titles(raw: DataFrame) -> DataFrame:
    """Every raw title row, whole, with its failed rule names and a pass flag."""
    return quality_gate(raw, title_quality_rules(raw), "failed_rules")


def verdicts(judged: DataFrame) -> DataFrame:
    """Which title row passed, and the rules that the others failed."""
    return judged.select(F.col("tconst").alias("title_id"), "load_dt", "source_file_name", "passed", "failed_rules")


def title_reconcile_counts(
    raw: DataFrame,
    title_basics_silver: DataFrame,
    dim_title: DataFrame,
    ratings: DataFrame,
    credits: DataFrame,
) -> DataFrame:
    """Distinct titles per stage, raw to facts, and the loss against each parent.

    ``ratings`` and ``credits`` are the rows of the facts; their ids are not needed.
    """
    titles = dim_title.select("title_key", "title_id")
    rated = ratings.select("title_key").distinct().join(titles, "title_key")
    credited = credits.select("title_key").distinct().join(titles, "title_key")
    return reconcile_counts(
        [
            ("raw", None, raw.select(F.col("tconst").alias("title_id"))),
            ("silver", "raw", title_basics_silver),
            ("current", "silver", dim_title),
            ("rated", "current", rated),
            ("credited", "current", credited),
        ],
        "title_id",
    )


def _pk(table: str, df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    bad = F.sum(F.when(F.col(key).isNull() | (F.col("__n") > 1), F.col("__n")).otherwise(0))
    return counts.agg(F.coalesce(bad, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit(f"pk_{key}").alias("constraint_name"),
        F.lit("primary_key").alias("constraint_type"),
        "violations",
    )


def _fk(table: str, df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows with a non-NULL value absent from the parent."""
    ref = parent.select(F.col(parent_col).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    # Counting rows per value first collapses hot values before the join.
    per_value = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    orphans = per_value.join(ref, F.col(col) == F.col("__ref"), "left_anti")
    return orphans.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit(f"fk_{col}").alias("constraint_name"),
        F.lit("foreign_key").alias("constraint_type"),
        "violations",
    )


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts of the star schema's primary and foreign keys."""
    t = tables
    checks = [
        _pk("dim_year", t["dim_year"], "year_key"),
        _pk("dim_genre", t["dim_genre"], "genre_key"),
        _pk("dim_role", t["dim_role"], "role_key"),
        _pk("dim_person", t["dim_person"], "person_key"),
        _pk("dim_title", t["dim_title"], "title_key"),
        _pk("dim_language", t["dim_language"], "language_code"),
        _pk("dim_region", t["dim_region"], "region_code"),
        _pk("fact_title_credit", t["fact_title_credit"], "title_credit_id"),
        _pk("fact_title_rating", t["fact_title_rating"], "rating_id"),
        _pk("bridge_title_genre", t["bridge_title_genre"], "title_genre_key"),
        _pk("bridge_title_region_language", t["bridge_title_region_language"], "title_region_language_key"),
        _fk("fact_title_credit", t["fact_title_credit"], "title_key", t["dim_title"], "title_key"),
        _fk("fact_title_credit", t["fact_title_credit"], "person_key", t["dim_person"], "person_key"),
        _fk("fact_title_credit", t["fact_title_credit"], "role_key", t["dim_role"], "role_key"),
        _fk("fact_title_credit", t["fact_title_credit"], "year_key", t["dim_year"], "year_key"),
        _fk("fact_title_rating", t["fact_title_rating"], "title_key", t["dim_title"], "title_key"),
        _fk("fact_title_rating", t["fact_title_rating"], "year_key", t["dim_year"], "year_key"),
        _fk("bridge_title_genre", t["bridge_title_genre"], "title_key", t["dim_title"], "title_key"),
        _fk("bridge_title_genre", t["bridge_title_genre"], "genre_key", t["dim_genre"], "genre_key"),
        _fk("bridge_title_region_language", t["bridge_title_region_language"], "title_key", t["dim_title"], "title_key"),
        _fk("bridge_title_region_language", t["bridge_title_region_language"], "region_code", t["dim_region"], "region_code"),
        _fk("bridge_title_region_language", t["bridge_title_region_language"], "language_code", t["dim_language"], "language_code"),
        _fk("dim_title", t["dim_title"], "parent_title_id", t["dim_title"], "title_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


#: Columns that the star schema declares as required.
REQUIRED_COLUMNS = {
    "dim_title": ["title_key", "title_id", "effective_start_date", "effective_end_date", "is_current_flag"],
    "dim_person": ["person_key", "person_id"],
    "dim_genre": ["genre_key"],
    "dim_role": ["role_key"],
    "dim_year": ["year_key"],
    "dim_region": ["region_code"],
    "dim_language": ["language_code"],
    "fact_title_credit": ["title_credit_id", "title_key", "person_key", "role_key", "year_key"],
    "fact_title_rating": ["rating_id", "title_key", "year_key"],
    "bridge_title_genre": ["title_genre_key", "title_key", "genre_key"],
    "bridge_title_region_language": ["title_region_language_key", "title_key", "region_code", "language_code"],
}


def required_columns_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values in each required column; every table is read once for all of its columns."""

    def one(name: str, columns: list[str]) -> DataFrame:
        counts = tables[name].agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        return counts.unpivot("rows", columns, "column_name", "missing").select(F.lit(name).alias("table_name"), "column_name", "rows", "missing")

    return reduce(DataFrame.unionByName, [one(name, columns) for name, columns in REQUIRED_COLUMNS.items()])


SNAPSHOT_ATTRIBUTES = [
    "title_type", "primary_title", "original_title", "is_adult", "start_year", "end_year",
    "runtime_minutes", "genres",
]


def _newest_by(at: dt.datetime) -> Column:
    """Aggregate: the newest of a title's rows loaded by ``at``, NULL if there is none.

    Ties go to the greatest file name, then the greatest attributes.
    """
    row = F.struct("load_dt", "source_file_name", *SNAPSHOT_ATTRIBUTES)
    return F.max(F.when(F.col("load_dt") <= F.lit(at).cast("timestamp"), row))


def title_state_at(prep_title_basics: DataFrame, at: dt.datetime) -> DataFrame:
    """The catalogue's title rows as of instant ``at`` (newest load not after it)."""
    best = prep_title_basics.groupBy("title_id").agg(_newest_by(at).alias("__s")).where("__s IS NOT NULL")
    return best.select("title_id", *[F.col(f"__s.{a}").alias(a) for a in SNAPSHOT_ATTRIBUTES])


def title_snapshot_changes(prep_title_basics: DataFrame, old_at: dt.datetime, new_at: dt.datetime) -> DataFrame:
    """Titles inserted, updated or deleted between two instants, from one pass over the rows."""
    states = prep_title_basics.groupBy("title_id").agg(_newest_by(old_at).alias("old"), _newest_by(new_at).alias("new"))
    attributes = [F.struct(*[F.col(f"{state}.{a}") for a in SNAPSHOT_ATTRIBUTES]) for state in ("old", "new")]
    change = change_type(F.col("old").isNotNull(), F.col("new").isNotNull(), attributes[0].eqNullSafe(attributes[1]))
    return states.select("title_id", change.alias("change_type")).where("change_type IS NOT NULL")


def load_changes(raw: DataFrame, feed: str) -> DataFrame:
    """Per landed file of a feed: rows, and how many records were new, changed or merely resent.

    A record is all rows of a file with the same id (and ordering, where the
    feed has one). Its content is the set of its distinct rows, compared by
    two 64-bit hashes and their number, so a record of any size is one row.
    """
    load = ["load_dt", "source_file_name"]
    data = [c for c in raw.columns if c not in load]
    key = [data[0], *[c for c in data[1:] if c == "ordering"]]
    # Hashes skip NULLs; the flags tell which cells they were in.
    cells = [*data, *[F.col(c).isNull() for c in data]]
    # Hashed before the shuffle, so no text moves.
    hashed = raw.select(*load, *key, F.xxhash64(F.lit(1), *cells).alias("first"), F.xxhash64(F.lit(2), *cells).alias("second"))
    lines = hashed.groupBy(*hashed.columns).agg(F.count(F.lit(1)).alias("copies"))
    content = F.struct(F.count(F.lit(1)).alias("lines"), F.bit_xor("first").alias("first"), F.bit_xor("second").alias("second"))
    records = lines.groupBy(*load, *key).agg(F.sum("copies").alias("copies"), content.alias("content"))
    before = F.lag("content").over(Window.partitionBy(*key).orderBy(*load))
    return (
        records.withColumn("before", before)
        .groupBy(*load)
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("before").isNull()).alias("new_records"),
            F.count_if(F.col("before") != F.col("content")).alias("changed_records"),
            F.count_if(F.col("before") == F.col("content")).alias("unchanged_records"),
        )
        .select(F.lit(feed).alias("feed"), "*")
    )


__all__ = [
    "audit_early_or_undated_titles",
    "audit_orphan_codes",
    "check_constraints",
    "duplicate_lines_from_counts",
    "feed_cells",
    "load_changes",
    "person_professions_audit",
    "judged_titles",
    "verdicts",
    "title_quality_rules",
    "title_record_hash",
    "title_reconcile_counts",
    "title_snapshot_changes",
    "title_state_at",
]
