"""Parse the catalog and credits JSON arrays into typed rows and run data quality checks on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count_if,
    explode_outer,
    expr,
    first,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from reelkin.functions.json_text import parse_json_array
from reelkin.functions.tokens import (
    concat_tokens,
    distinct_names,
    names_by_role,
    normalize_alnum,
    normalize_spaces,
)
from reelkin.operators.catalog import join_on_title
from reelkin.operators.skew import join_spread
from reelkin.schemas import CAST_LIST, CREW_LIST, JOB_LIST, NAME_LIST, TAG_LIST
from reelkin.sources.scratch import materialize

_CREDIT_COLUMNS = (
    "movie_id",
    "section",
    "pos",
    "credit_id",
    "id AS person_id",
    "name",
    "gender",
    "cast_id",
    "character AS character_name",
    "`order` AS cast_order",
    "department",
    "job",
)


def unpack_credits(credits: DataFrame) -> DataFrame:
    """Return one row per film and non-null cast or crew entry, with its ``section`` and zero-based position."""
    films = credits.select("movie_id", "cast_json", "crew_json")

    def explode_section(section: str, schema: str) -> DataFrame:
        deduped = films.select("movie_id", f"{section}_json").dropDuplicates(
            ["movie_id"]
        )
        exploded = deduped.select(
            "movie_id", posexplode(parse_json_array(f"{section}_json", schema))
        )
        return exploded.where("col IS NOT NULL").selectExpr(
            "movie_id", f"'{section}' AS section", "pos", "col.*"
        )

    combined = explode_section("cast", CAST_LIST).unionByName(
        explode_section("crew", CREW_LIST), allowMissingColumns=True
    )
    return combined.selectExpr(*_CREDIT_COLUMNS)


def unpack_tags(films: DataFrame, n_used: int = 3) -> DataFrame:
    """Return one row per film and non-null keyword or genre entry. ``used`` flags those that become tokens."""
    tag_arrays = films.select(
        "id",
        parse_json_array("keywords", TAG_LIST).alias("keyword"),
        parse_json_array("genres", TAG_LIST).alias("genre"),
    ).unpivot("id", ["keyword", "genre"], "kind", "entries")
    named_positions = "array_compact(transform(entries, (entry, pos) -> if(entry.name <> '', pos, NULL)))"
    with_positions = tag_arrays.withColumn(
        "used_positions", expr(f"slice({named_positions}, 1, {n_used})")
    )
    return (
        with_positions.selectExpr(
            "id", "kind", "used_positions", "posexplode(entries) AS (pos, entry)"
        )
        .where("entry IS NOT NULL")
        .selectExpr(
            "id",
            "kind",
            "pos",
            "entry.id AS tag_id",
            "entry.name",
            "array_contains(used_positions, pos) AS used",
        )
    )


def validate_credits(credits: DataFrame) -> DataFrame:
    """Deduplicate credits by ``movie_id``, adding ``n_copies`` and each list's parse state and entry count.

    The state is ``missing``, ``ok`` (a complete JSON array or object) or ``broken``. Empty titles become null.
    """
    record = expr(
        "first(struct(nullif(title, '') AS title, cast_json, crew_json)) AS record"
    )
    films = credits.groupBy("movie_id").agg(record, F.count("*").alias("n_copies"))
    films = films.select("movie_id", "record.*", "n_copies")
    return films.select("*", _validate_credit_list("cast")).select(
        "*", _validate_credit_list("crew")
    )


def _validate_credit_list(section: str) -> Column:
    raw_json = col(f"{section}_json")

    def summarize_entries(entries: Column) -> Column:
        state = (
            when(entries.isNotNull(), "ok")
            .when(raw_json != "", "broken")
            .otherwise("missing")
        )
        count = coalesce(array_size(array_compact(entries)), lit(0))
        return struct(state.alias(f"{section}_state"), count.alias(f"n_{section}"))

    return inline(
        transform(array(parse_json_array(raw_json, NAME_LIST)), summarize_entries)
    )


def reconcile_credits(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Return both titles, the credits row count and a match ``status`` for each id in either table."""
    credit_counts = credits.groupBy(col("movie_id").alias("id")).agg(
        first("title").alias("credits_title"), F.count("*").alias("copies")
    )
    return (
        films.selectExpr("id", "title", "true AS in_catalog")
        .join(credit_counts, "id", "full")
        .selectExpr(
            "id",
            "title",
            "credits_title",
            "coalesce(copies, 0) AS n_credit_rows",
            "CASE WHEN copies IS NULL THEN 'no_credits' WHEN in_catalog IS NULL THEN 'no_film' "
            "WHEN title <=> credits_title THEN 'ok' ELSE 'title_differs' END AS status",
        )
    )


def extract_credit_names(credits: DataFrame) -> DataFrame:
    """Extract the film ``id`` and the names of all ``actors`` and ``directors`` from each credits row."""
    return credits.select(
        col("movie_id").alias("id"),
        parse_json_array("cast_json", NAME_LIST)["name"].alias("actors"),
        names_by_role(parse_json_array("crew_json", JOB_LIST)).alias("directors"),
    )


def find_director_actor_teams(credits: DataFrame, min_films: int = 2) -> DataFrame:
    """Find ``director`` and ``actor`` pairs sharing at least ``min_films`` films, with the director's film count."""
    name_columns = {
        name: distinct_names(normalize_spaces(name)) for name in ("actors", "directors")
    }
    films = materialize(
        extract_credit_names(credits).withColumns(name_columns).dropDuplicates(["id"])
    )
    director_films = films.selectExpr("explode(directors) AS director", "actors")
    director_counts = director_films.groupBy("director").agg(
        F.count("*").alias("director_films")
    )
    teams = director_films.selectExpr("director", "explode(actors) AS actor").groupBy(
        "director", "actor"
    )
    teams = teams.agg(F.count("*").alias("n_films")).where(col("n_films") >= min_films)
    return join_spread(
        teams, director_counts.where(col("director_films") >= min_films), ["director"]
    )


def compute_genre_coverage(films: DataFrame, credits: DataFrame) -> DataFrame:
    """Count films and their credits and poster coverage by genre and decade. Nulls become ``(none)`` and -1."""
    film_attributes = films.select(
        "id",
        distinct_names(
            normalize_spaces(parse_json_array("genres", NAME_LIST)["name"])
        ).alias("genres"),
        expr(
            "coalesce(year(release_date) - pmod(year(release_date), 10), -1) AS decade"
        ),
        expr("poster IS NOT NULL AS has_poster"),
    )
    credit_flags = credits.selectExpr(
        "movie_id AS id", "true AS has_credits"
    ).distinct()
    film_genres = film_attributes.join(credit_flags, "id", "left").withColumn(
        "genre", explode_outer("genres")
    )
    return film_genres.groupBy(
        expr("coalesce(genre, '(none)') AS genre"), "decade"
    ).agg(
        F.count("*").alias("n_films"),
        F.count("has_credits").alias("n_with_credits"),
        count_if("has_poster").alias("n_with_poster"),
    )


def audit_title_matches(
    films: DataFrame, credits: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return the cast and director overlap and a match ``verdict`` for each film and document with the same title."""

    def merge_names(*columns: str) -> Column:
        return distinct_names(normalize_alnum(concat_tokens(*columns)))

    credit_names = (
        extract_credit_names(credits)
        .select("id", merge_names("actors", "directors").alias("people"))
        .dropDuplicates(["id"])
    )
    film_people = films.select("id", "title").join(credit_names, "id", "left")
    film_people = materialize(
        film_people.select("id", "title", concat_tokens("people").alias("film_people"))
    )
    doc_people = docs.select(
        "doc_oid", "title", merge_names("cast_names", "directors").alias("doc_people")
    )
    return join_on_title(film_people, doc_people).selectExpr(
        "id",
        "doc_oid",
        "title",
        "size(film_people) AS n_film_people",
        "size(doc_people) AS n_doc_people",
        "size(array_intersect(film_people, doc_people)) AS n_shared",
        "CASE WHEN least(n_film_people, n_doc_people) = 0 THEN 'unknown' WHEN n_shared > 0 THEN 'same' "
        "ELSE 'different' END AS verdict",
    )
