"""Film-catalogue jobs: cleaning, release years, genre tags and their encodings.

Titles arrive with stray white space, missing or malformed years and the same
title under two ids; genres are ``|``-joined tags with repeats, odd case and nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import release_year, strip_space, tag_set, tokens
from tessera.operators.reshape import multi_hot, sorted_vocabulary_column
from tessera.operators.sampling import seeded_sample
from tessera.session import run_dir
from tessera.sources.csv_io import read_csv, write_csv
from tessera.sources.tables import read_table, write_parquet

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("year", T.StringType(), True),
    T.StructField("genre_count", T.IntegerType(), True),
])


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def with_tags(df: DataFrame) -> DataFrame:
    """Add ``tags``: the distinct stripped genre tags of each title (case-sensitive)."""
    return df.withColumn("tags", tag_set("genres"))


def movie_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long (movie_id, genre) table, one row per distinct tag of each title."""
    return with_tags(movies(spark, base_dir)).select("movie_id", F.explode("tags").alias("genre"))


def clean_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """movie_id, stripped title, release year text (2050 when absent) and tag count."""
    m = with_tags(movies(spark, base_dir))
    return m.select(
        "movie_id",
        strip_space("title").alias("title"),
        release_year("title").alias("year"),
        F.size("tags").cast("int").alias("genre_count"),
    )


def movie_catalogue_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned catalogue and the (movie_id, genre) table; return the catalogue."""
    out = run_dir(spark, "movie_catalogue")
    write_parquet(clean_catalogue(spark, base_dir), f"{out}/catalogue")
    write_parquet(movie_tags(spark, base_dir), f"{out}/movie_genres")
    return spark.read.schema(CATALOGUE_SCHEMA).parquet(f"{out}/catalogue")


def release_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per release year; titles without a final (dddd) year count under 2050."""
    return movies(spark, base_dir).groupBy(release_year("title").alias("year")).agg(
        F.count(F.lit(1)).alias("titles")
    )


def genre_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct genre tag with the number of titles carrying it."""
    return movie_tags(spark, base_dir).groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))


def multi_hot_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 flags per title over the whole sorted tag vocabulary, plus the vocabulary.

    The vocabulary is a scalar subquery inside the plan, so the encoding stays
    lazy and never round-trips through the driver.
    """
    m = with_tags(movies(spark, base_dir))
    # Subqueries may not sit inside a lambda, so the vocabulary is projected first.
    m = m.withColumn("genres_sorted", sorted_vocabulary_column(m, "tags"))
    return m.select("movie_id", multi_hot(F.col("tags"), F.col("genres_sorted")).alias("flags"), "genres_sorted")


def genre_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of genre indicators over all titles.

    For 0/1 indicators it follows from how many titles have each tag and each pair
    of tags.  A constant indicator (a tag on every title) gives null.
    """
    m = with_tags(movies(spark, base_dir)).select("tags")
    titles = m.agg(F.count(F.lit(1)).cast("double")).scalar()
    pairs = m.select(F.explode("tags").alias("genre_a"), "tags").select("genre_a", F.explode("tags").alias("genre_b"))
    both = pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_both"))
    single = both.where("genre_a = genre_b").select("genre_a", F.col("n_both").alias("n_a"))
    every = single.agg(F.collect_list(F.struct(F.col("genre_a").alias("genre_b"), F.col("n_a").alias("n_b")))).scalar()
    cells = single.withColumn("others", every).select("genre_a", "n_a", F.inline("others"))
    cells = cells.join(both, ["genre_a", "genre_b"], "left").withColumn("titles", titles)
    spread = F.sqrt(F.col("n_a") * (F.col("titles") - F.col("n_a"))) * F.sqrt(F.col("n_b") * (F.col("titles") - F.col("n_b")))
    shared = F.col("titles") * F.coalesce("n_both", F.lit(0)) - F.col("n_a") * F.col("n_b")
    corr = F.when(F.col("genre_a") == F.col("genre_b"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), shared / spread)))
    return cells.select("genre_a", "genre_b", F.when(spread > 0, corr).alias("corr"))


def title_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """White-space tokens of every title with 0-based position and length in code points."""
    return movies(spark, base_dir).select("movie_id", F.posexplode(tokens("title")).alias("position", "token")).select(
        "movie_id", F.col("position").cast("int"), "token", F.length("token").cast("int").alias("length")
    )


def seeded_catalogue_sample(spark: SparkSession, base_dir: str, seed: int = 7, n: int = 100) -> DataFrame:
    """Exactly ``n`` catalogue rows (all if fewer), the smallest seeded draws."""
    return seeded_sample(movies(spark, base_dir), seed, "movie_id", n)


def catalogue_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned catalogue as headed CSV and read it back with its schema."""
    out = run_dir(spark, "catalogue_csv")
    write_csv(clean_catalogue(spark, base_dir), out)
    return read_csv(spark, out, schema=CATALOGUE_SCHEMA)


# ------------------------------------------------------- expected-result SQL
# DuckDB statements of the same results over a view named ``movies``.

_STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

RELEASE_YEAR_COUNTS_SQL = """
WITH t AS (SELECT """ + _STRIP.format("title") + """ AS t FROM movies)
SELECT CASE WHEN regexp_matches(t, '\\((\\d{4})\\)\\z') THEN regexp_extract(t, '\\((\\d{4})\\)\\z', 1) ELSE '2050' END
       AS year, count(*) AS titles
FROM t GROUP BY 1
"""

GENRE_VOCABULARY_SQL = """
WITH tags AS (SELECT DISTINCT movie_id, """ + _STRIP.format("g") + """ AS genre
              FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies))
SELECT genre, count(*) AS titles FROM tags WHERE genre <> '' GROUP BY genre
"""

SEEDED_SAMPLE_SQL = """
SELECT movie_id, title, genres FROM movies
ORDER BY ('0x' || substr(md5('7:' || movie_id::VARCHAR), 1, 8))::UBIGINT, movie_id LIMIT 100
"""

CLEAN_CATALOGUE_SQL = """
WITH m AS (SELECT movie_id, """ + _STRIP.format("title") + """ AS t FROM movies),
tags AS (SELECT DISTINCT movie_id, """ + _STRIP.format("g") + """ AS genre
         FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies)),
c AS (SELECT movie_id, count(*) AS n FROM tags WHERE genre <> '' GROUP BY movie_id)
SELECT m.movie_id, m.t AS title,
       CASE WHEN regexp_matches(m.t, '\\((\\d{4})\\)\\z') THEN regexp_extract(m.t, '\\((\\d{4})\\)\\z', 1) ELSE '2050' END
         AS year,
       coalesce(c.n, 0)::INT AS genre_count
FROM m LEFT JOIN c USING (movie_id)
"""

# White space as in the tokenizer: ASCII spaces and controls plus every Unicode
# separator (the RE2 spelling of Java's Unicode white-space class).
TITLE_TOKENS_SQL = """
WITH t AS (SELECT movie_id, regexp_extract_all(title, '[^\\s\\x{0B}\\x{85}\\pZ]+') AS toks FROM movies),
u AS (SELECT movie_id, toks, unnest(range(len(toks))) AS p FROM t)
SELECT movie_id, p::INT AS position, toks[p + 1] AS token, length(toks[p + 1])::INT AS length FROM u
"""

MULTI_HOT_GENRES_SQL = """
WITH tags AS (SELECT DISTINCT movie_id, """ + _STRIP.format("g") + """ AS genre
              FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies)),
per AS (SELECT movie_id, list(genre) AS tags FROM tags WHERE genre <> '' GROUP BY movie_id),
vocab AS (SELECT list_sort(list(DISTINCT genre)) AS v FROM tags WHERE genre <> '')
SELECT m.movie_id,
       list_transform(vocab.v, lambda x: CASE WHEN list_contains(coalesce(per.tags, []), x) THEN 1 ELSE 0 END)
         AS flags,
       vocab.v AS genres_sorted
FROM movies m CROSS JOIN vocab LEFT JOIN per USING (movie_id)
"""

# Pearson correlation of 0/1 indicators from counts: with N titles, n_a and n_b
# titles per tag and n_ab titles with both,
# (N n_ab - n_a n_b) / sqrt(n_a (N - n_a) n_b (N - n_b)).
GENRE_CORRELATION_SQL = """
WITH tags AS (SELECT DISTINCT movie_id, """ + _STRIP.format("g") + """ AS genre
              FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies)),
t AS (SELECT * FROM tags WHERE genre <> ''),
n AS (SELECT count(*)::DOUBLE AS n FROM movies),
c AS (SELECT genre, count(*)::DOUBLE AS k FROM t GROUP BY genre),
co AS (SELECT a.genre AS ga, b.genre AS gb, count(*)::DOUBLE AS k FROM t a JOIN t b USING (movie_id) GROUP BY ALL)
SELECT ca.genre AS genre_a, cb.genre AS genre_b,
       CASE WHEN ca.k < n.n AND cb.k < n.n THEN
            CASE WHEN ca.genre = cb.genre THEN 1.0
                 ELSE greatest(-1.0, least(1.0, (n.n * coalesce(co.k, 0) - ca.k * cb.k)
                                                 / sqrt(ca.k * (n.n - ca.k) * cb.k * (n.n - cb.k)))) END END AS corr
FROM c ca CROSS JOIN c cb CROSS JOIN n LEFT JOIN co ON co.ga = ca.genre AND co.gb = cb.genre
"""
