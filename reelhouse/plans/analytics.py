"""Analytics over the star schema: ratings, genres, regions, crews and series.

Shared definitions:

* a *movie* is a current title (``dim_title``) whose type is exactly ``movie``;
* a title's *current rating* is its :func:`~reelhouse.plans.gold.latest_ratings` row;
* a title's *genres* are the distinct trimmed, non-blank items of its genre list;
* a movie's *release regions* (languages) are the distinct validated codes of
  its alternate titles over all loads.

Titles, their genres and their release codes are distinct before they are
grouped, so a title counts once per group without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.aggregates import weighted_mean
from reelhouse.operators.cleansing import list_items
from reelhouse.operators.profiling import exact_median

EPISODE_BANDS = [(1, 9, "1-9"), (10, 49, "10-49"), (50, 199, "50-199"), (200, None, "200+")]


def movies(dim_title: DataFrame, latest: DataFrame) -> DataFrame:
    """Current movies with their current rating (NULL when unrated).

    ``dim_title`` may also be the current titles without surrogate keys.
    """
    cols = ["title_id", "primary_title", "year", "is_adult", "runtime_minutes", "genres"]
    m = dim_title.where(F.col("title_type") == "movie").select(*cols)
    return m.join(latest.select("title_id", "average_rating", "num_votes"), "title_id", "left")


def title_genres(titles: DataFrame) -> DataFrame:
    """One row per title and distinct genre item."""
    return titles.withColumn("genre", F.explode(list_items("genres")))


def release_codes(titles: DataFrame, title_akas_silver: DataFrame, code: str, out: str) -> DataFrame:
    """One row per title and distinct validated region or language code."""
    codes = (
        title_akas_silver.where(F.col(code).isNotNull() & F.col("title_id").isNotNull())
        .select("title_id", F.col(code).alias(out))
        .distinct()
    )
    return titles.join(codes, "title_id")


def _performance(grouped: DataFrame, keys: list[str]) -> DataFrame:
    return grouped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("average_rating").alias("rated_movies"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.avg("average_rating").alias("mean_rating"),
    )


def movie_performance_by_genre(m: DataFrame) -> DataFrame:
    """Movies, votes and mean rating per genre."""
    return _performance(title_genres(m), ["genre"])


def movie_performance_by_year(m: DataFrame) -> DataFrame:
    """Movies, votes and mean rating per release year."""
    return _performance(m.where(F.col("year").isNotNull()), ["year"])


def movie_performance_by_rating_band(m: DataFrame) -> DataFrame:
    """Movies, votes and mean rating per whole-point band of current rating."""
    rated = m.where(F.col("average_rating").isNotNull()).withColumn(
        "rating_band", F.floor("average_rating").cast("int")
    )
    return _performance(rated, ["rating_band"])


def movie_performance_by_region(m: DataFrame, title_akas_silver: DataFrame) -> DataFrame:
    """Movies, votes and mean rating per release region."""
    return _performance(release_codes(m, title_akas_silver, "region", "region_code"), ["region_code"])


def _weighted(grouped: DataFrame, keys: list[str]) -> DataFrame:
    rated = grouped.where(F.col("average_rating").isNotNull())
    return rated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rated_movies"),
        F.sum("num_votes").cast("bigint").alias("total_votes"),
        weighted_mean("average_rating", "num_votes").alias("weighted_rating"),
    )


def weighted_rating_by_genre(m: DataFrame) -> DataFrame:
    """Vote-weighted rating of movies per genre."""
    return _weighted(title_genres(m), ["genre"])


def weighted_rating_by_year(m: DataFrame) -> DataFrame:
    """Vote-weighted rating of movies per release year (movies without a year left out)."""
    return _weighted(m.where(F.col("year").isNotNull()), ["year"])


def weighted_rating_by_region(m: DataFrame, title_akas_silver: DataFrame) -> DataFrame:
    """Vote-weighted rating of movies per release region."""
    return _weighted(release_codes(m, title_akas_silver, "region", "region_code"), ["region_code"])


def adjusted_movie_ratings(m: DataFrame) -> DataFrame:
    """Ratings of movies within each of their genres, drawn to the genre's mean the fewer votes there are.

    The genre's mean rating weighs as much as the median number of votes in
    it, so how far a rating moves follows from the data and no vote minimum is
    needed.
    """
    rated = title_genres(m.where(F.col("average_rating").isNotNull() & (F.col("num_votes") >= 1)))
    usual = rated.groupBy("genre").agg(F.avg("average_rating").alias("genre_rating"))
    median = exact_median(rated.select("genre", "num_votes"), ["genre"], "num_votes", "genre_votes")
    votes, weight = F.col("num_votes"), F.col("genre_votes")
    adjusted = (votes * F.col("average_rating") + weight * F.col("genre_rating")) / (votes + weight)
    return rated.join(usual.join(median, "genre"), "genre").select(
        "genre", "title_id", "primary_title", "average_rating", "num_votes", "genre_rating", "genre_votes", adjusted.alias("adjusted_rating")
    )


def movie_cube(m: DataFrame, title_akas_silver: DataFrame) -> DataFrame:
    """Movies, votes and weighted rating for every combination of genre, region and decade, with all subtotals.

    A column that a cell does not fix is NULL. Every movie gives one row for
    each cell it belongs to: its genres, its regions and its decade, each with
    "all" (NULL) beside them. So it counts once everywhere, subtotals included,
    and a single grouping without distinct counts does the rest.
    """
    regions = release_codes(m.select("title_id"), title_akas_silver, "region", "region_code").groupBy("title_id").agg(F.collect_set("region_code").alias("regions"))
    everything = F.array(F.lit(None).cast("string"))
    genre = F.concat(F.coalesce(list_items("genres"), F.array().cast("array<string>")), everything)
    region = F.concat(F.coalesce("regions", F.array().cast("array<string>")), everything)
    decade = _decade(F.col("year"))
    decades = F.when(decade.isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.array(decade, F.lit(None).cast("int")))
    cells = (
        m.join(regions, "title_id", "left")
        .select("average_rating", "num_votes", F.explode(genre).alias("genre"), "regions", "year")
        .select("average_rating", "num_votes", "genre", F.explode(region).alias("region_code"), "year")
        .select("average_rating", "num_votes", "genre", "region_code", F.explode(decades).alias("decade"))
    )
    return cells.groupBy("genre", "region_code", "decade").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("average_rating").alias("rated_movies"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        weighted_mean("average_rating", "num_votes").alias("weighted_rating"),
    )


def top_rated_movies(m: DataFrame, k: int = 10, min_votes: int = 100) -> DataFrame:
    """Top ``k`` movies per (year, genre) by rating, votes, then title id.

    Filtering on ``row_number() <= k`` lets Spark keep only the best ``k``
    rows per group on each executor before the shuffle, so a huge group
    never reaches one task whole.
    """
    candidates = m.where(
        F.col("year").isNotNull()
        & F.col("average_rating").isNotNull()
        & (F.col("num_votes") >= min_votes)
    )
    w = Window.partitionBy("year", "genre").orderBy(
        F.col("average_rating").desc(), F.col("num_votes").desc(), F.col("title_id").asc()
    )
    ranked = title_genres(candidates).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "year", "genre", F.col("rank").cast("int").alias("rank"), "title_id", "primary_title",
        "average_rating", "num_votes",
    )


def rating_vote_distribution(m: DataFrame) -> DataFrame:
    """Movies per whole rating point and order of magnitude of votes."""
    rated = m.where(F.col("average_rating").isNotNull() & (F.col("num_votes") >= 1))
    return rated.groupBy(
        F.floor("average_rating").cast("int").alias("rating_point"),
        # Digits minus one is floor(log10(votes)) without floating-point error.
        (F.length(F.col("num_votes").cast("string")) - 1).cast("int").alias("votes_magnitude"),
    ).agg(F.count(F.lit(1)).alias("movies"))


def _decade(year: Column) -> Column:
    return (F.floor(year / 10) * 10).cast("int")


def runtime_by_decade(m: DataFrame) -> DataFrame:
    """Count, mean and exact median movie runtime per decade."""
    dated = m.where(F.col("year").isNotNull()).withColumn("decade", _decade(F.col("year")))
    stats = dated.groupBy("decade").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("runtime_minutes").alias("timed_movies"),
        F.avg("runtime_minutes").alias("mean_runtime"),
    )
    median = exact_median(dated.select("decade", "runtime_minutes"), ["decade"], "runtime_minutes", "median_runtime")
    return stats.join(median, "decade", "left").select(
        "decade", "movies", "timed_movies", "mean_runtime", "median_runtime"
    )


def runtime_by_genre(m: DataFrame) -> DataFrame:
    """Count, mean and exact median movie runtime per genre, each movie once per genre."""
    per_genre = title_genres(m)
    stats = per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("runtime_minutes").alias("timed_movies"),
        F.avg("runtime_minutes").alias("mean_runtime"),
    )
    median = exact_median(per_genre.select("genre", "runtime_minutes"), ["genre"], "runtime_minutes", "median_runtime")
    return stats.join(median, "genre", "left").select(
        "genre", "movies", "timed_movies", "mean_runtime", "median_runtime"
    )


def adult_share_by_year(m: DataFrame) -> DataFrame:
    """Adult and other movie counts and the adult share per year."""
    dated = m.where(F.col("year").isNotNull())
    adult = F.coalesce(F.col("is_adult") == 1, F.lit(False))
    return dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count_if(adult).alias("adult_movies"),
        F.count_if(~adult).alias("other_movies"),
    ).withColumn("adult_share", F.col("adult_movies") / F.col("movies"))


def year_over_year(per_year: DataFrame, measure: str, year: str = "year") -> DataFrame:
    """Add the previous calendar year's value, the change and the relative change.

    The previous value is NULL when the year before has no row, so a gap is
    never bridged; the relative change is NULL when the previous value is
    NULL or 0. A self-join on ``year - 1`` keeps this parallel, unlike a
    window over all years.
    """
    prev = per_year.select((F.col(year) + 1).alias(year), F.col(measure).alias(f"previous_{measure}"))
    out = per_year.join(prev, year, "left")
    change = F.col(measure) - F.col(f"previous_{measure}")
    return out.select(
        *per_year.columns,
        F.col(f"previous_{measure}"),
        change.alias("change"),
        F.when(F.col(f"previous_{measure}") != 0, change / F.col(f"previous_{measure}")).alias("relative_change"),
    )


def votes_year_over_year(m: DataFrame) -> DataFrame:
    """Current movie votes per year with the change from the previous calendar year."""
    per_year = (
        m.where(F.col("year").isNotNull() & F.col("average_rating").isNotNull())
        .groupBy("year")
        .agg(F.sum("num_votes").cast("bigint").alias("total_votes"))
    )
    return year_over_year(per_year, "total_votes").withColumnRenamed(
        "previous_total_votes", "previous_votes"
    )


def rating_year_over_year(m: DataFrame) -> DataFrame:
    """Vote-weighted rating per release year with the change from the previous calendar year.

    A change below 1e-9 is given as 0: it comes from the order of addition.
    """
    per_year = weighted_rating_by_year(m).select("year", "weighted_rating")
    out = year_over_year(per_year, "weighted_rating").withColumnRenamed("previous_weighted_rating", "previous_rating")
    change = F.when(F.abs("change") < 1e-9, 0.0).otherwise(F.col("change"))
    relative = F.when(F.col("previous_rating") != 0, change / F.col("previous_rating"))
    return out.withColumns({"change": change, "relative_change": relative})


def movies_year_over_year(m: DataFrame) -> DataFrame:
    """Movies per release year with the change from the previous calendar year."""
    per_year = m.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("movies"))
    return year_over_year(per_year, "movies")


def releases_by_region(m: DataFrame, title_akas_silver: DataFrame) -> DataFrame:
    """Distinct movies per release region."""
    rel = release_codes(m, title_akas_silver, "region", "region_code")
    return rel.groupBy("region_code").agg(F.count(F.lit(1)).alias("movies"))


def releases_by_language(m: DataFrame, title_akas_silver: DataFrame) -> DataFrame:
    """Distinct movies per release language."""
    rel = release_codes(m, title_akas_silver, "language", "language_code")
    return rel.groupBy("language_code").agg(F.count(F.lit(1)).alias("movies"))


def regional_dominance_by_decade(m: DataFrame, title_akas_silver: DataFrame) -> DataFrame:
    """Each region's share and rank of movie releases per decade."""
    dated = m.where(F.col("year").isNotNull()).withColumn("decade", _decade(F.col("year")))
    rel = release_codes(dated, title_akas_silver, "region", "region_code")
    counts = rel.groupBy("decade", "region_code").agg(F.count(F.lit(1)).alias("movies"))
    by_decade = Window.partitionBy("decade")
    ranked = Window.partitionBy("decade").orderBy(F.col("movies").desc())
    return counts.select(
        "decade",
        "region_code",
        "movies",
        (F.col("movies") / F.sum("movies").over(by_decade)).alias("share"),
        F.rank().over(ranked).cast("int").alias("rank"),
    )


def _distinct_values(col: str) -> Column:
    """Count the distinct values of a small group.

    Several ``count_distinct`` would multiply the rows and shuffle them again.
    """
    return F.size(F.collect_set(col)).cast("bigint")


def title_locale_diversity(title_akas_silver: DataFrame) -> DataFrame:
    """Distinct validated languages, regions and alternate titles per title.

    The rows are dealt by title before anything is counted: most are distinct,
    so counting them first would only fill the memory of the tasks that read.
    """
    return (
        title_akas_silver.where(F.col("title_id").isNotNull())
        .repartition("title_id")
        .groupBy("title_id")
        .agg(
            _distinct_values("region").alias("regions"),
            _distinct_values("language").alias("languages"),
            _distinct_values("ordering").alias("akas"),
        )
    )


def crew_roles_per_title(title_principals_silver: DataFrame) -> DataFrame:
    """Per title and category: credits, people, jobs, characters and credit share.

    The rows are dealt by title once, before anything is counted, and all else
    follows in that partitioning. Texts are compared by 64-bit hashes within
    their title and category, so that no task has to hold them.
    """
    rows = title_principals_silver.where(F.col("title_id").isNotNull() & F.col("category").isNotNull())
    others = [c for c in rows.columns if c not in ("title_id", "category")]
    # A hash skips NULLs, so flags tell which cells they were in.
    whole = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    hashed = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in ("person_id", "job", "characters")]
    credits = rows.select("title_id", "category", whole.alias("credit"), *hashed).repartition("title_id")
    per_role = credits.groupBy("title_id", "category").agg(
        _distinct_values("credit").alias("credits"),
        _distinct_values("person_id").alias("people"),
        _distinct_values("job").alias("jobs"),
        _distinct_values("characters").alias("characters"),
    )
    title_total = F.sum("credits").over(Window.partitionBy("title_id"))
    return per_role.withColumn("credit_share", F.col("credits") / title_total)


def multi_profession_people(dim_person: DataFrame) -> DataFrame:
    """People whose profession list has two or more items."""
    n = F.size(F.split(F.col("profession"), ",", -1))
    return dim_person.where(n >= 2).select(
        "person_id", "person_name", "profession", n.cast("int").alias("professions")
    )


def popular_crew(
    crew: DataFrame, current_titles: DataFrame, people: DataFrame, latest: DataFrame, role: str, k: int = 20
) -> DataFrame:
    """Top ``k`` people in a crew role by total current votes of their movies.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a
    merge of ``k`` rows per partition, never a global sort.
    """
    films = movies(current_titles, latest).select("title_id", "average_rating", "num_votes")
    per_person = (
        crew.where(F.col("crew_role") == role)
        .join(films, "title_id")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.coalesce(F.sum("num_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
            weighted_mean("average_rating", "num_votes").alias("weighted_rating"),
        )
    )
    named = per_person.join(people.select("person_id", "person_name"), "person_id")
    top = named.orderBy(F.col("total_votes").desc(), F.col("person_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_votes").desc(), F.col("person_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "person_id", "person_name", "movies", "total_votes", "weighted_rating",
    )


def seasons_vs_episodes(dim_title: DataFrame) -> DataFrame:
    """Per series: distinct seasons, episodes and episodes per season."""
    episodes = dim_title.where(F.col("parent_title_id").isNotNull())
    per_series = episodes.groupBy("parent_title_id").agg(
        F.count_distinct("season_number").alias("seasons"),
        F.count(F.lit(1)).alias("episodes"),
    )
    parents = dim_title.select(F.col("title_id").alias("parent_title_id"), F.col("primary_title").alias("series_title"))
    return per_series.join(parents, "parent_title_id", "left").select(
        "parent_title_id",
        "series_title",
        "seasons",
        "episodes",
        F.when(F.col("seasons") > 0, F.col("episodes") / F.col("seasons")).alias("episodes_per_season"),
    )


def _band(episodes: Column) -> Column:
    out = None
    for lo, hi, label in EPISODE_BANDS:
        cond = episodes >= lo if hi is None else (episodes >= lo) & (episodes <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def episode_volume_vs_rating(seasons: DataFrame, dim_title: DataFrame, latest: DataFrame) -> DataFrame:
    """Series count and the series' own ratings per band of episode count."""
    series = seasons.join(
        dim_title.select(F.col("title_id").alias("parent_title_id")), "parent_title_id"
    ).withColumn("band", _band(F.col("episodes")))
    rated = series.join(
        latest.select(F.col("title_id").alias("parent_title_id"), "average_rating", "num_votes"),
        "parent_title_id",
        "left",
    )
    return rated.where(F.col("band").isNotNull()).groupBy("band").agg(
        F.count(F.lit(1)).alias("series"),
        F.count("average_rating").alias("rated_series"),
        F.avg("average_rating").alias("mean_rating"),
        weighted_mean("average_rating", "num_votes").alias("weighted_rating"),
    )


def fact_episode_metrics(dim_title: DataFrame, latest: DataFrame) -> DataFrame:
    """Per series and season: episodes, rated episodes, votes, mean and weighted rating."""
    episodes = dim_title.where(F.col("parent_title_id").isNotNull()).select(
        "title_id", "parent_title_id", "season_number"
    )
    rated = episodes.join(latest.select("title_id", "average_rating", "num_votes"), "title_id", "left")
    per_season = rated.groupBy("parent_title_id", "season_number").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count("average_rating").alias("rated_episodes"),
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
        F.avg("average_rating").alias("mean_rating"),
        weighted_mean("average_rating", "num_votes").alias("weighted_rating"),
    )
    parents = dim_title.select(F.col("title_id").alias("parent_title_id"), F.col("title_key").alias("series_title_key"))
    return per_season.join(parents, "parent_title_id", "left").select(
        "parent_title_id", "series_title_key", "season_number", "episodes", "rated_episodes",
        "total_votes", "mean_rating", "weighted_rating",
    )


def series_preference_trend(dim_title: DataFrame, latest: DataFrame) -> DataFrame:
    """Votes and weighted rating of series per start year and genre."""
    series = dim_title.where(
        F.col("title_type").isin("tvSeries", "tvMiniSeries") & F.col("year").isNotNull()
    ).select("title_id", "year", "genres")
    rated = title_genres(series).join(
        latest.select("title_id", "average_rating", "num_votes"), "title_id", "left"
    )
    return rated.groupBy("year", "genre").agg(
        F.count(F.lit(1)).alias("series"),
        F.count("average_rating").alias("rated_series"),
        F.sum("num_votes").cast("bigint").alias("total_votes"),
        weighted_mean("average_rating", "num_votes").alias("weighted_rating"),
    )


def rating_history(prep_title_ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Every title's ratings over time, with the votes gained and the title details then in force.

    One row per title and load instant; of several, the one with the greatest
    file name, votes and rating. Ratings and title versions are merged into
    one timeline per title, so no range join is needed: a rating takes the
    last version loaded up to its own instant, or NULLs if there is none.
    """
    complete = F.col("title_id").isNotNull() & F.col("average_rating").isNotNull() & F.col("num_votes").isNotNull()
    ratings = (
        prep_title_ratings.where(complete)
        .groupBy("title_id", "load_dt")
        .agg(F.max(F.struct("source_file_name", "num_votes", "average_rating")).alias("rating"))
        .select("title_id", "load_dt", "rating", F.lit(True).alias("is_rating"))
    )
    details = F.struct(F.col("version_number").alias("title_version"), "primary_title", "genres")
    versions = history.where(F.col("load_ts").isNotNull()).select(
        "title_id", F.col("load_ts").alias("load_dt"), F.lit(False).alias("is_rating"), details.alias("details")
    )
    timeline = ratings.unionByName(versions, allowMissingColumns=True).repartition("title_id")
    in_force = Window.partitionBy("title_id").orderBy("load_dt", "is_rating", "details.title_version")
    loads = Window.partitionBy("title_id", "is_rating").orderBy("load_dt")
    rating = F.col("rating.average_rating")
    votes = F.col("rating.num_votes")
    return (
        timeline.withColumn("details", F.last("details", ignorenulls=True).over(in_force))
        .where("is_rating")
        .select(
            "title_id",
            "load_dt",
            rating.alias("average_rating"),
            votes.alias("num_votes"),
            (votes - F.lag(votes).over(loads)).alias("votes_gained"),
            (rating - F.lag(rating).over(loads)).alias("rating_change"),
            "details.*",
        )
    )


def missing_episodes(current_titles: DataFrame) -> DataFrame:
    """Runs of episode numbers that no episode of a season has, below the season's greatest number."""
    season = ["parent_title_id", "season_number"]
    numbers = (
        current_titles.where(F.col("parent_title_id").isNotNull() & F.col("season_number").isNotNull() & (F.col("episode_number") >= 1))
        .select(*season, "episode_number")
        .distinct()
    )
    previous = F.coalesce(F.lag("episode_number").over(Window.partitionBy(*season).orderBy("episode_number")), F.lit(0))
    gaps = numbers.withColumn("previous", previous).where("episode_number > previous + 1")
    series = current_titles.select(F.col("title_id").alias("parent_title_id"), F.col("primary_title").alias("series_title"))
    return gaps.join(series, "parent_title_id", "left").select(
        "parent_title_id",
        "series_title",
        "season_number",
        (F.col("previous") + 1).alias("first_missing"),
        (F.col("episode_number") - 1).alias("last_missing"),
        (F.col("episode_number") - F.col("previous") - 1).cast("bigint").alias("missing"),
    )


def person_careers(credits: DataFrame, dim_person: DataFrame, dim_role: DataFrame) -> DataFrame:
    """Per credited person: titles, first and last year, and the role held in most titles.

    ``credits`` are the resolved credits, whose year key is the year. Role
    keys follow the order of role names, so the smallest key settles ties.
    """
    per_title = credits.groupBy("person_key", "title_key", "year_key").agg(F.collect_set("role_key").alias("roles"))
    # Beside its roles each title counts once without one, so one pass gives both totals.
    counted = F.explode(F.concat(F.array(F.lit(None).cast("int")), "roles")).alias("role_key")
    per_role = per_title.select("person_key", "year_key", counted).groupBy("person_key", "role_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("year_key").alias("first"), F.max("year_key").alias("last")
    )
    total = lambda column: F.max(F.when(F.col("role_key").isNull(), F.col(column)))
    main = F.max(F.when(F.col("role_key").isNotNull(), F.struct("n", (-F.col("role_key")).alias("minus_key"))))
    careers = per_role.groupBy("person_key").agg(
        total("n").alias("titles"), total("first").alias("first_year"), total("last").alias("last_year"), main.alias("main")
    )
    return (
        careers.withColumns({"main_role_titles": F.col("main.n"), "role_key": -F.col("main.minus_key")})
        .join(dim_person.select("person_key", "person_id", "person_name"), "person_key")
        .join(dim_role.select("role_key", F.col("role_name").alias("main_role")), "role_key")
        .select("person_id", "person_name", "titles", "first_year", "last_year", "main_role", "main_role_titles")
    )
