"""A catalogue warehouse: raw feeds in, bronze, silver and gold tables out.

:class:`Warehouse` builds each table on first use from its inputs and keeps
the resulting DataFrame, so one job reuses a dimension instead of rebuilding
it. Surrogate keys are frozen in stored tables as they are computed, which
stores the expensive work once and cuts the lineage, so a lost executor only
recomputes from the last stored table. With ``write_all`` every silver and
gold table is written under the warehouse root and read back.

Bronze is either the streaming ingest of the landed feeds (see
:meth:`Warehouse.ingest_bronze`) or, for one-off analytics, the prep job
applied directly to the landed rows; both hold exactly the same rows.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.plans import gold, prep, silver
from reelhouse.sources.feeds import read_raw, read_raw_code_list
from reelhouse.sources.schemas import FEEDS, LINEAGE, feed_schema
from reelhouse.sources.sinks import TABLE_OPTIONS, materialize
from reelhouse.sources.workspace import landing, new_run_dir
from reelhouse.streaming.ingest import finish_ingest, start_ingest, with_lineage

SILVER_TABLES = [
    "name_profession_silver", "person_knownfor_title_silver", "title_basics_silver",
    "title_director_silver", "title_writer_silver", "title_episode_silver",
    "title_rating_silver", "title_akas_silver", "title_principals_silver",
]

GOLD_TABLES = [
    "dim_year", "dim_genre", "dim_role", "dim_person", "dim_language", "dim_region",
    "dim_title_history", "dim_title", "fact_title_credit", "fact_title_rating",
    "bridge_title_genre", "bridge_title_region_language",
]

# Surrogate keys are always frozen in stored tables (see dense_key), which
# already cuts the lineage of every keyed table; other tables are written
# only when the warehouse publishes them.

LAYERS = {name: "silver" for name in SILVER_TABLES} | {name: "gold" for name in GOLD_TABLES}

# Keyed inputs of each table. Inputs that are not built yet are started
# together, so independent key assignments run at the same time.
KEYED_INPUTS = {
    "resolved_credits": ["dim_title", "dim_person", "dim_role"],
    "fact_title_credit": ["dim_title", "dim_person", "dim_role"],
    "resolved_ratings": ["dim_title"],
    "fact_title_rating": ["dim_title"],
    "bridge_title_genre": ["dim_title", "dim_genre"],
    "bridge_title_region_language": ["dim_title", "dim_region", "dim_language"],
    "fact_title_crew": ["dim_title", "dim_person"],
}


class Warehouse:
    """Lazily built catalogue tables over one folder of landed feeds.

    ``raw_dir`` holds ``<feed>_raw.parquet`` tables; ``root`` receives the
    written tables (a fresh folder under the session's shared folder when
    omitted). ``as_of`` fixes the year dimension so results do not follow the
    wall clock. With ``text_dir`` the feeds are taken from raw tab-separated
    files in ``<text_dir>/<feed>/`` and only the code lists from ``raw_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        root: str | None = None,
        as_of: dt.date | None = None,
        write_all: bool = False,
        tables_dir: str | None = None,
        text_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.raw_dir = raw_dir
        self.root = root or new_run_dir(spark, "warehouse")
        self.tables_dir = tables_dir or f"{self.root}/tables"
        self.as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
        self.write_all = write_all
        self.text_dir = text_dir
        self._built: dict[str, DataFrame] = {}
        self._bronze: dict[str, DataFrame] = {}
        self._counts: dict[str, Observation] = {}
        self._guard = threading.Lock()
        self._locks: dict[str, threading.Lock] = {}

    # -- inputs -----------------------------------------------------------

    def raw(self, feed: str) -> DataFrame:
        """The landed rows of a feed as text."""
        return read_raw(self.spark, self.raw_dir, feed)

    def code_list(self, name: str) -> DataFrame:
        """A landed code list (``language_codes`` or ``region_codes``)."""
        return read_raw_code_list(self.spark, self.raw_dir, name)

    def prep(self, feed: str) -> DataFrame:
        """The prep job of a feed over all landed rows."""
        return prep.PREP_JOBS[feed](self.raw(feed))

    def ingest_bronze(self, feed: str) -> DataFrame:
        """Stream newly landed rows of a feed into its bronze table and return the table."""
        return self.ingest_all_bronze([feed])[feed]

    def ingest_all_bronze(
        self, feeds: list[str] | None = None, max_files_per_trigger: int | None = None
    ) -> dict[str, DataFrame]:
        """Ingest several feeds with concurrently running streams; return their bronze tables.

        ``max_files_per_trigger`` splits a large backlog of landed files into
        several micro-batches, each committed on its own.
        """
        feeds = list(feeds or FEEDS)
        started = {}
        for feed in feeds:
            src, glob = self._landing(feed)
            started[feed] = start_ingest(
                self.spark,
                src,
                self._landed_schema(feed),
                self._bronze_path(feed),
                f"{self.root}/_checkpoints/{feed}_bronze",
                transform=self._to_bronze(feed),
                file_glob=glob,
                fmt="tsv" if self.text_dir else "parquet",
                max_files_per_trigger=max_files_per_trigger,
            )
        for query in started.values():
            finish_ingest(query)
        for feed in feeds:
            # The explicit schema also reads a bronze table that no file has reached yet.
            landed = self.spark.createDataFrame([], self._landed_schema(feed))
            if self.text_dir:
                landed = landed.withColumns({"load_dt": F.current_timestamp(), "source_file_path": F.lit(""), "source_file_name": F.lit("")})
            schema = prep.PREP_JOBS[feed](landed).schema
            self._bronze[feed] = self.spark.read.schema(schema).parquet(self._bronze_path(feed))
        return {feed: self._bronze[feed] for feed in feeds}

    def take_loads(self, until: dt.date) -> dict[str, DataFrame]:
        """Append to bronze what was loaded by the end of ``until`` (UTC) and is not there yet.

        A load is a source file at one load time. Which loads were taken is
        read from bronze itself, so progress and rows cannot disagree. Use it
        instead of the streaming ingest, not beside it in one ``root``.
        """
        end = dt.datetime.combine(until + dt.timedelta(days=1), dt.time(), dt.timezone.utc)

        def take(feed: str) -> DataFrame:
            rows, path = self.prep(feed), self._bronze_path(feed)
            self.spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(path)
            bronze = self.spark.read.schema(rows.schema)
            # Stored, the list has a known size, by which Spark decides whether to broadcast it.
            taken = materialize(bronze.parquet(path).select(*LINEAGE).distinct(), new_run_dir(self.spark, "taken-loads"))
            new = rows.where(F.col("load_dt") < F.lit(end)).join(taken, LINEAGE, "left_anti")
            new.select(*rows.columns).write.mode("append").options(**TABLE_OPTIONS).parquet(path)
            return bronze.parquet(path)

        with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
            self._bronze |= dict(zip(FEEDS, pool.map(take, FEEDS)))
        return dict(self._bronze)

    def _landing(self, feed: str) -> tuple[str, str | None]:
        """Where a feed's files land: its own folder of files, or one file in ``raw_dir``."""
        if self.text_dir:
            return f"{self.text_dir}/{feed}", None
        return landing(self.spark, self.raw_dir, f"{feed}_raw")

    def _to_bronze(self, feed: str) -> Callable[[DataFrame], DataFrame]:
        clean = prep.PREP_JOBS[feed]
        return (lambda lines: clean(with_lineage(lines))) if self.text_dir else clean

    def _landed_schema(self, feed: str) -> StructType:
        # Text files have no lineage columns; the ingest adds them.
        return feed_schema(feed, with_lineage=not self.text_dir)

    def _bronze_path(self, feed: str) -> str:
        return f"{self.root}/bronze/{feed}_bronze"

    def bronze(self, feed: str) -> DataFrame:
        """Bronze rows of a feed: the ingested table when present, else prep of the landed rows."""
        if feed in self._bronze:
            return self._bronze[feed]
        return self.prep(feed)

    # -- row counts -------------------------------------------------------

    def count_bronze(self) -> None:
        """Have the ingested rows of each feed counted, as ``bronze_<feed>``, when a table is built from them."""
        self._bronze = {feed: self._counted(f"bronze_{feed}", df) for feed, df in self._bronze.items()}

    def rows(self, name: str) -> int:
        """Rows of a written table, or of a feed in bronze, as counted on the way: the table isn't read again."""
        return self._counts[name].get["rows"]

    def _counted(self, name: str, df: DataFrame) -> DataFrame:
        self._counts[name] = Observation()
        return df.observe(self._counts[name], F.count(F.lit(1)).alias("rows"))

    # -- table registry ---------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """Build (once) and return a silver or gold table by name.

        Safe to call from several threads: each table is built by one of them.
        """
        self.prepare(KEYED_INPUTS.get(name, []))
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._built:
                df = self._builders()[name]()
                if self.write_all and name in LAYERS:
                    df = materialize(self._counted(name, df), f"{self.tables_dir}/{LAYERS[name]}/{name}")
                self._built[name] = df
        return self._built[name]

    def prepare(self, names: list[str]) -> None:
        """Build the given tables, submitting their Spark jobs at the same time."""
        missing = [n for n in names if n not in self._built]
        if len(missing) > 1:
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                list(pool.map(self.table, missing))
        elif missing:
            self.table(missing[0])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._builders():
            return self.table(name)
        raise AttributeError(name)

    def _builders(self) -> dict[str, Callable[[], DataFrame]]:
        t = self.table
        return {
            "name_profession_silver": lambda: silver.name_profession_silver(self.bronze("name_basics")),
            "person_knownfor_title_silver": lambda: silver.person_knownfor_title_silver(self.bronze("name_basics")),
            "title_basics_silver": lambda: silver.title_basics_silver(self.bronze("title_basics")),
            "title_director_silver": lambda: silver.title_director_silver(self.bronze("title_crew")),
            "title_writer_silver": lambda: silver.title_writer_silver(self.bronze("title_crew")),
            "title_episode_silver": lambda: silver.title_episode_silver(self.bronze("title_episode")),
            "title_rating_silver": lambda: silver.title_rating_silver(self.bronze("title_ratings")),
            "title_akas_silver": lambda: silver.title_akas_silver(self.bronze("title_akas")),
            "title_principals_silver": lambda: silver.title_principals_silver(self.bronze("title_principals")),
            "prep_language_codes": lambda: prep.prep_language_codes(self.code_list("language_codes")),
            "prep_region_codes": lambda: prep.prep_region_codes(self.code_list("region_codes")),
            "dim_year": lambda: gold.dim_year(self.spark, self.as_of),
            "dim_genre": lambda: gold.dim_genre(t("title_basics_silver")),
            "dim_role": lambda: gold.dim_role(t("title_principals_silver"), t("name_profession_silver")),
            "dim_person": lambda: gold.dim_person(t("name_profession_silver"), t("person_knownfor_title_silver")),
            "dim_language": lambda: gold.dim_language(t("prep_language_codes"), t("title_akas_silver")),
            "dim_region": lambda: gold.dim_region(t("prep_region_codes"), t("title_akas_silver")),
            "dim_title_history": lambda: gold.dim_title_history(t("title_basics_silver"), t("title_episode_silver")),
            "dim_title": lambda: gold.dim_title(t("current_titles")),
            "current_titles": self._current_titles,
            "resolved_credits": lambda: gold.resolved_credits(
                t("title_principals_silver"), t("dim_title"), t("dim_person"), t("dim_role"), t("dim_year")
            ),
            "fact_title_credit": lambda: gold.fact_title_credit(
                t("title_principals_silver"), t("dim_title"), t("dim_person"), t("dim_role"), t("dim_year")
            ),
            "resolved_ratings": lambda: gold.resolved_ratings(t("title_rating_silver"), t("dim_title"), t("dim_year")),
            "fact_title_rating": lambda: gold.fact_title_rating(t("title_rating_silver"), t("dim_title"), t("dim_year")),
            "bridge_title_genre": lambda: gold.bridge_title_genre(t("title_basics_silver"), t("dim_title"), t("dim_genre")),
            "bridge_title_region_language": lambda: gold.bridge_title_region_language(
                t("title_akas_silver"), t("dim_title"), t("dim_region"), t("dim_language")
            ),
            "crew_members": lambda: gold.crew_members(t("title_director_silver"), t("title_writer_silver")),
            "fact_title_crew": lambda: gold.fact_title_crew(t("crew_members"), t("dim_title"), t("dim_person")),
            "latest_ratings": lambda: gold.latest_ratings(self.bronze("title_ratings")),
        }

    def _current_titles(self) -> DataFrame:
        """Current title rows: read from the written history if there is one, else built without it."""
        if self.write_all:
            return self.table("dim_title_history").where("is_current_flag = 1")
        return gold.current_titles(self.table("title_basics_silver"), self.table("title_episode_silver"))
