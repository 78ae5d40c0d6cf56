"""Ratings jobs: ingestion, current ratings, activity profiles and popularity.

Two feeds: bulk ``ratings`` (epoch seconds) and hand-typed ``manual_ratings``
(local time as text in a few formats).  A rating is valid when it is a half
step from 0.5 to 5.0; raw feeds repeat rows, which count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import epoch_to_utc_ntz, is_half_step, parse_ntz_any, strip_space
from tessera.operators.aggregate import top_k
from tessera.operators.distribution import gaussian_kde
from tessera.operators.profile import describe_by_group, value_counts
from tessera.session import run_dir, stable_dir
from tessera.sources import versioned
from tessera.sources.tables import read_table, table_path, write_parquet

#: Formats accepted for hand-typed rating times, tried in this order.
MANUAL_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm", "yyyy-MM-dd"]

RATING_EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("rated_at", T.TimestampNTZType(), True),
    T.StructField("source", T.StringType(), True),
])

CURRENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("movie_id", T.LongType(), True),
    T.StructField("rating", T.DoubleType(), True),
    T.StructField("rated_at", T.TimestampNTZType(), True),
    T.StructField("events", T.LongType(), True),
])


# ------------------------------------------------------------------ inputs
def bulk_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bulk rating rows as stored."""
    return read_table(spark, base_dir, "ratings").dropDuplicates()


def valid_bulk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bulk rows with a valid rating."""
    return bulk_ratings(spark, base_dir).where(is_half_step("rating"))


def _bulk_events(spark, base_dir):
    return bulk_ratings(spark, base_dir).select(
        "user_id", "movie_id", "rating", epoch_to_utc_ntz("rated_epoch").alias("rated_at"),
        F.lit("bulk").alias("source"),
    )


def _manual_events(spark, base_dir):
    m = read_table(spark, base_dir, "manual_ratings").dropDuplicates()
    return m.select(
        "user_id", "movie_id", "rating",
        parse_ntz_any(strip_space("rated_at"), MANUAL_TIME_FORMATS).alias("rated_at"),
        F.lit("manual").alias("source"),
    )


def _with_reason(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "reason",
        F.when(F.col("rating").isNull(), "rating_missing")
        .when(~is_half_step("rating"), "rating_out_of_range")
        .when(F.col("rated_at").isNull(), "time_unparsable"),
    )


def rating_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rating events of both feeds with a zone-free ``rated_at`` and their source.

    Exact repeats inside a feed count once; re-ratings stay as separate events.
    """
    both = _bulk_events(spark, base_dir).unionByName(_manual_events(spark, base_dir))
    return _with_reason(both).where(F.col("reason").isNull()).drop("reason")


# ---------------------------------------------------------------- ingestion
def ratings_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the combined ratings table and a quarantine of invalid rows with reasons."""
    out = run_dir(spark, "ratings_ingest")
    both = _with_reason(_bulk_events(spark, base_dir).unionByName(_manual_events(spark, base_dir)))
    write_parquet(both.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    write_parquet(both.where(F.col("reason").isNull()).drop("reason"), f"{out}/ratings")
    return spark.read.schema(RATING_EVENT_SCHEMA).parquet(f"{out}/ratings")


def newest_ratings(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` ratings of both feeds in time order, numbered from the earliest."""
    order = ["rated_at", "user_id", "movie_id", "rating", "source"]
    last = rating_events(spark, base_dir).orderBy(*[F.desc(c) for c in order]).limit(n)
    numbered = last.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("position", "user_id", "movie_id", "rating", "rated_at", "source")


def latest_per_pair(events: DataFrame) -> DataFrame:
    """Latest event per (user, title), the highest rating breaking a time tie, and the event count."""
    return events.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("latest"),
        F.count(F.lit(1)).alias("events"),
    ).select("user_id", "movie_id", "latest.rating", "latest.rated_at", "events")


#: Hash buckets of the current-ratings table; an upsert rewrites only the
#: buckets holding keys it changes.
CURRENT_BUCKETS = 64


def _bucket_of() -> Column:
    return F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(CURRENT_BUCKETS)).cast("int")


def merge_latest_ratings(spark: SparkSession, incoming: DataFrame, root: str) -> DataFrame:
    """Upsert rating events into the keyed current-ratings table under ``root``.

    ``root/log`` is an append-only log of distinct events and ``root/current``
    holds one row per (user, title), split into hash buckets.  Only events not
    yet in the log are applied: the pairs they touch are recomputed from the
    log, and only the buckets holding those pairs are rewritten as a new
    version.  The current version is committed before the log delta, so a job
    that dies in between is repaired by running it again, and running it twice
    with the same input changes nothing.
    """
    events = incoming.select("user_id", "movie_id", "rating", "rated_at").distinct()
    log_schema = T.StructType(RATING_EVENT_SCHEMA.fields[:4])
    # A log without a current table (an interrupted first run) is rebuilt from
    # scratch; history is de-duplicated, so events already logged count once.
    has_current = bool(versioned.latest_buckets(spark, f"{root}/current"))
    log = versioned.read_all(spark, f"{root}/log", log_schema) if has_current else None
    fresh = events if log is None else events.join(log, ["user_id", "movie_id", "rating", "rated_at"], "left_anti")
    fresh_path = f"{root}/staging/{versioned.next_version_path(spark, f'{root}/log').rsplit('/', 1)[-1]}"
    fresh.write.mode("overwrite").parquet(fresh_path)
    fresh = spark.read.schema(log_schema).parquet(fresh_path)
    keys = fresh.select("user_id", "movie_id").distinct().withColumn("bucket", _bucket_of())
    # At most CURRENT_BUCKETS numbers reach the driver.
    touched = {r[0] for r in keys.select("bucket").distinct().collect()}
    if touched:
        history = fresh if log is None else log.unionByName(fresh)
        recomputed = latest_per_pair(
            history.join(keys.drop("bucket"), ["user_id", "movie_id"], "left_semi").distinct()
        )
        current = versioned.read_buckets(spark, f"{root}/current", CURRENT_SCHEMA, touched)
        kept = None if current is None else current.join(keys.drop("bucket"), ["user_id", "movie_id"], "left_anti")
        rewritten = recomputed if kept is None else kept.unionByName(recomputed)
        versioned.commit_buckets(rewritten.withColumn("bucket", _bucket_of()), f"{root}/current")
        versioned.commit(fresh, f"{root}/log")
    current = versioned.read_buckets(spark, f"{root}/current", CURRENT_SCHEMA)
    return current if current is not None else spark.createDataFrame([], CURRENT_SCHEMA)


def latest_ratings_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current rating per (user, title) from all valid events, kept in a keyed table."""
    root = stable_dir(
        spark, "latest_ratings", table_path(base_dir, "ratings"), table_path(base_dir, "manual_ratings")
    )
    return merge_latest_ratings(spark, rating_events(spark, base_dir), root)


# ---------------------------------------------------------------- profiles
def ratings_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of valid ratings per user and per title: count, mean, std, quartiles, extremes."""
    v = valid_bulk(spark, base_dir)
    per = v.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select(F.lit("user").alias("entity"), "n").unionByName(
        v.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).select(F.lit("movie").alias("entity"), "n")
    )
    return describe_by_group(per, ["entity"], "n").select(
        "entity", F.col("count").alias("entities"), "mean", "std", F.col("min").cast("long"),
        "q25", "q50", "q75", F.col("max").cast("long"),
    )


def ratings_time_of_day(spark: SparkSession, base_dir: str, zone: str = "Asia/Seoul") -> DataFrame:
    """Valid ratings per weekday (Monday is 1) and hour on clocks in ``zone``, whatever the session's zone."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_utc_ntz("rated_epoch"))
    timed = valid_bulk(spark, base_dir).select(local.alias("at"))
    return timed.groupBy((F.weekday("at") + 1).alias("weekday"), F.hour("at").alias("hour")).agg(F.count(F.lit(1)).alias("ratings"))


def rating_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw frequency of every non-null rating value, invalid ones included, ranked."""
    r = read_table(spark, base_dir, "ratings")
    return value_counts(r, "rating", "ratings").select("rating", "ratings", F.col("rank").cast("int"))


def _counts_per_movie(spark, base_dir):
    return valid_bulk(spark, base_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))


def popular_movies(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-rated titles (ties: smaller id) with their stripped catalogue titles."""
    top = top_k(_counts_per_movie(spark, base_dir), [F.desc("ratings"), F.asc("movie_id")], k)
    titles = read_table(spark, base_dir, "movies").select("movie_id", strip_space("title").alias("title"))
    return top.join(titles, "movie_id", "left").select(
        F.col("rank").cast("int"), "movie_id", "title", "ratings"
    )


#: The ten valid rating values.
RATING_VALUES = [i / 2 for i in range(1, 11)]


def rater_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most-rated title's harshest rater, and their rating histogram beside everyone's.

    The title and the rater are one-row results used as scalar subqueries; the
    two histograms come from one pass over the valid ratings.
    """
    v = valid_bulk(spark, base_dir)
    target = _counts_per_movie(spark, base_dir).orderBy(F.desc("ratings"), F.asc("movie_id")).limit(1)
    movie = target.select("movie_id").scalar()
    rater = v.where(F.col("movie_id") == movie).orderBy("rating", "rated_epoch", "user_id").limit(1)
    user = rater.select("user_id").scalar()
    hist = v.groupBy("rating").agg(
        F.count_if(F.col("user_id") == user).alias("user_ratings"), F.count(F.lit(1)).alias("all_ratings")
    )
    values = spark.createDataFrame([(x,) for x in RATING_VALUES], "rating double")
    return values.join(hist, "rating", "left").select(
        "rating",
        F.coalesce("user_ratings", F.lit(0)).cast("long").alias("user_ratings"),
        F.coalesce("all_ratings", F.lit(0)).cast("long").alias("all_ratings"),
        movie.alias("movie_id"),
        user.alias("user_id"),
    )


def ratings_per_user_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of valid ratings per user on a 200-point grid."""
    per_user = valid_bulk(spark, base_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    return gaussian_kde(per_user, "c", 200)


def approx_rating_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Deciles of valid ratings from a mergeable sketch; rank error at most n / accuracy."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    v = valid_bulk(spark, base_dir)
    q = v.agg(F.percentile_approx("rating", F.array(*[F.lit(p) for p in probs]), accuracy).alias("v"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("v").alias("value"))))



# ------------------------------------------------------- expected-result SQL
# DuckDB statements of the same results over views named after the tables.

_VALID = "rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)"

RATING_VALUE_COUNTS_SQL = """
SELECT rating, count(*) AS ratings, (row_number() OVER (ORDER BY count(*) DESC, rating))::INT AS rank
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""

POPULAR_MOVIES_SQL = """
WITH v AS (SELECT DISTINCT * FROM ratings WHERE """ + _VALID + """),
c AS (SELECT movie_id, count(*) AS ratings FROM v GROUP BY movie_id),
t AS (SELECT movie_id, ratings, row_number() OVER (ORDER BY ratings DESC, movie_id) AS rank FROM c)
SELECT t.rank::INT AS rank, t.movie_id, regexp_replace(m.title, '^\\s+|\\s+$', '', 'g') AS title, t.ratings
FROM t LEFT JOIN movies m USING (movie_id) WHERE t.rank <= 10
"""

ACTIVITY_PROFILE_SQL = """
WITH v AS (SELECT DISTINCT * FROM ratings WHERE """ + _VALID + """),
a AS (SELECT 'user' AS entity, count(*) AS n FROM v GROUP BY user_id
      UNION ALL SELECT 'movie', count(*) FROM v GROUP BY movie_id)
SELECT entity, count(*) AS entities, avg(n) AS mean, stddev_samp(n) AS std, min(n)::BIGINT AS min,
       quantile_cont(n::DOUBLE, 0.25) AS q25, quantile_cont(n::DOUBLE, 0.5) AS q50,
       quantile_cont(n::DOUBLE, 0.75) AS q75, max(n)::BIGINT AS max
FROM a GROUP BY entity
"""

RATER_DRILLDOWN_SQL = """
WITH v AS (SELECT DISTINCT * FROM ratings WHERE """ + _VALID + """),
tm AS (SELECT movie_id FROM v GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1),
tu AS (SELECT user_id FROM v WHERE movie_id = (SELECT movie_id FROM tm) ORDER BY rating, rated_epoch, user_id LIMIT 1),
vals AS (SELECT i / 2.0 AS rating FROM range(1, 11) r(i))
SELECT vals.rating::DOUBLE AS rating,
       (SELECT count(*) FROM v WHERE v.rating = vals.rating AND v.user_id = (SELECT user_id FROM tu)) AS user_ratings,
       (SELECT count(*) FROM v WHERE v.rating = vals.rating) AS all_ratings,
       (SELECT movie_id FROM tm) AS movie_id, (SELECT user_id FROM tu) AS user_id
FROM vals
"""

RATINGS_PER_USER_DENSITY_SQL = """
WITH v AS (SELECT DISTINCT * FROM ratings WHERE """ + _VALID + """),
c AS (SELECT user_id, count(*)::DOUBLE AS c FROM v GROUP BY user_id),
s AS (SELECT count(*) AS n, stddev_samp(c) * pow(count(*)::DOUBLE, -0.2) AS h, min(c) AS lo, max(c) AS hi FROM c),
g AS (SELECT i AS point,
             CASE WHEN i = 199 THEN hi + 3 * h
                  ELSE i * (((hi + 3 * h) - (lo - 3 * h)) / 199.0) + (lo - 3 * h) END AS x
      FROM s, range(0, 200) r(i))
SELECT g.point::INT AS point, g.x, sum(exp(-pow(g.x - c.c, 2) / (2 * s.h * s.h))) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g CROSS JOIN c CROSS JOIN s GROUP BY g.point, g.x, s.n, s.h
"""

# Valid rating events of both feeds: bulk epoch seconds as UTC wall time, and
# hand-typed text in exactly one of the three accepted shapes.
EVENTS_CTE = """
b AS (SELECT user_id, movie_id, rating, (to_timestamp(rated_epoch) AT TIME ZONE 'UTC') AS rated_at, 'bulk' AS source
      FROM (SELECT DISTINCT * FROM ratings)),
m AS (SELECT user_id, movie_id, rating, regexp_replace(rated_at, '^\\s+|\\s+$', '', 'g') AS t
      FROM (SELECT DISTINCT * FROM manual_ratings)),
mp AS (SELECT user_id, movie_id, rating,
              CASE WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
                   WHEN regexp_full_match(t, '\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}') THEN try_strptime(t, '%Y/%m/%d %H:%M')
                   WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(t, '%Y-%m-%d') END AS rated_at,
              'manual' AS source FROM m),
ev AS (SELECT * FROM (SELECT * FROM b UNION ALL SELECT * FROM mp)
       WHERE """ + _VALID + """ AND rated_at IS NOT NULL)
"""

RATINGS_INGEST_SQL = "WITH " + EVENTS_CTE + " SELECT user_id, movie_id, rating, rated_at, source FROM ev"

LATEST_RATINGS_SQL = "WITH " + EVENTS_CTE + """
, d AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ev),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS k,
             count(*) OVER (PARTITION BY user_id, movie_id) AS events FROM d)
SELECT user_id, movie_id, rating, rated_at, events FROM r WHERE k = 1
"""

#: Korea has kept UTC+9 since 1988.
RATINGS_TIME_OF_DAY_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)),
t AS (SELECT make_timestamp(rated_epoch * 1000000) + INTERVAL 9 HOUR AS local FROM r)
SELECT isodow(local)::INT AS weekday, hour(local)::INT AS hour, count(*) AS ratings FROM t GROUP BY ALL
"""
