"""Raw tab-separated feeds: reading as text, and streaming with file lineage."""

import os

from pyspark.sql import functions as F

from reelhouse.plans.prep import prep_title_basics
from reelhouse.sources.feeds import read_code_list, read_feed
from reelhouse.sources.schemas import feed_schema
from reelhouse.sources.sinks import materialize
from reelhouse.streaming.ingest import ingest_files, with_lineage

HEADER = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"
# Invented title lines; the second starts its title with a lone quote.
LINES = [
    "tt0000001\tmovie\tAlpha\tAlpha\t0\t1999\t\\N\t120\tDrama,Comedy\n",
    'tt0000002\tmovie\t"Beta\t"Beta\t1\t 1999\t\\N\t90 min\t\\N\n',
]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(lines))


def test_read_feed_keeps_leading_quote_and_token(spark, scratch):
    _write(scratch, "title_basics_2025-01-01.tsv", LINES)
    raw = read_feed(spark, scratch, feed_schema("title_basics", with_lineage=False))
    rows = {r.tconst: r for r in raw.collect()}
    assert rows["tt0000002"].primaryTitle == '"Beta'
    assert rows["tt0000002"].genres == "\\N"
    clean = {r.title_id: r for r in prep_title_basics(raw).collect()}
    assert clean["tt0000002"].start_year == 1999
    assert clean["tt0000002"].runtime_minutes is None
    assert clean["tt0000002"].genres is None


def test_stream_tsv_files_with_lineage(spark, scratch):
    landing = f"{scratch}/landing"
    _write(landing, "title_basics_2025-01-01.tsv", LINES[:1])

    def to_bronze(df):
        return prep_title_basics(with_lineage(df))

    def ingest():
        return ingest_files(
            spark, landing, feed_schema("title_basics", with_lineage=False), f"{scratch}/bronze",
            f"{scratch}/checkpoint", transform=to_bronze, file_glob="*.tsv", fmt="tsv",
        )

    assert ingest() == 1
    _write(landing, "title_basics_2025-02-01.tsv", LINES[1:])
    assert ingest() == 1
    assert ingest() == 0
    bronze = spark.read.parquet(f"{scratch}/bronze")
    files = {r.title_id: r.source_file_name for r in bronze.collect()}
    assert files == {"tt0000001": "title_basics_2025-01-01.tsv", "tt0000002": "title_basics_2025-02-01.tsv"}
    assert bronze.where(F.col("load_dt").isNull()).count() == 0


def test_empty_cells_stay_text_and_short_lines_give_null(spark, scratch):
    header = "titleId\tordering\ttitle\tregion\tlanguage\ttypes\tattributes\tisOriginalTitle\n"
    # Invented lines: a blank region, then a line cut short before its last column.
    body = "tt0000001\t1\tA\t\t\\N\t\\N\t\\N\t1\r\ntt0000002\t2\tB\tUS\ten\t\\N\t\\N\n"
    with open(os.path.join(scratch, "akas.tsv"), "w", encoding="utf-8", newline="") as f:
        f.write(header + body)
    rows = {r.titleId: r for r in read_feed(spark, scratch, feed_schema("title_akas", with_lineage=False), lineage=True).collect()}
    assert rows["tt0000001"].region == ""
    assert rows["tt0000001"].isOriginalTitle == "1"
    assert rows["tt0000002"].isOriginalTitle is None
    assert rows["tt0000002"].source_file_name == "akas.tsv"


def test_lines_are_read_without_regular_expressions(spark, scratch):
    folder = os.path.join(scratch, "feed", "source_file_name=a=people.tsv")
    os.makedirs(folder)
    for name in ["part-0", "other.tsv"]:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("tt1\t5\t7\r\n")
    rows = read_feed(spark, os.path.join(scratch, "feed"), feed_schema("title_ratings", with_lineage=False), lineage=True)
    assert {r.source_file_name for r in rows.collect()} == {"people.tsv", "other.tsv"}
    # They would run for every line and take longer than all the rest.
    assert "regexp" not in rows._jdf.queryExecution().toString()


def test_code_list_infers_types_without_schema(spark, scratch):
    path = os.path.join(scratch, "languages.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("language,code\nEnglish,en\nFrench,fr\n")
    df = read_code_list(spark, path)
    assert sorted(r.code for r in df.collect()) == ["en", "fr"]


def test_stored_tables_are_compressed_with_zstd(spark, scratch):
    materialize(spark.range(10), f"{scratch}/table")
    files = [name for name in os.listdir(f"{scratch}/table") if name.startswith("part-")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
