"""Rating prediction jobs on a seeded 90/10 split of all valid ratings.

The split hashes ``33:<user_id>:<movie_id>``, so every rating of a pair lands
on the same side and reruns give the same split on any cluster layout.
Predictors: constants, the training mean, per-user and per-title means, and a
content-based mean of the user's genre profile over the title's tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import is_half_step, strip_space
from tessera.operators import recommend as rec
from tessera.operators.factors import factor_predictions
from tessera.operators.sampling import exact_folds, seeded_split
from tessera.plans.movies import movie_tags, with_tags
from tessera.plans.ratings import EVENTS_CTE, latest_per_pair, rating_events
from tessera.session import run_dir
from tessera.sources.tables import read_table, snapshot, write_parquet

SPLIT_SEED = 33
TEST_FRACTION = 0.1


def valid_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user, title, rating) of both feeds with a valid rating; exact repeats once per feed."""
    bulk = read_table(spark, base_dir, "ratings").dropDuplicates()
    manual = read_table(spark, base_dir, "manual_ratings").dropDuplicates()
    cols = ["user_id", "movie_id", "rating"]
    return bulk.where(is_half_step("rating")).select(*cols).unionByName(
        manual.where(is_half_step("rating")).select(*cols)
    )


def rating_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid rating labelled 'train' or 'test' by the seeded pair hash."""
    return seeded_split(valid_ratings(spark, base_dir), SPLIT_SEED, ["user_id", "movie_id"], TEST_FRACTION)


def _sides(spark, base_dir):
    # Every predictor reads the split several times (test rows, training means,
    # profiles, the global mean).  Left lazy, each read would re-scan and
    # re-de-duplicate both feeds with its own filter pushed below the
    # de-duplication; writing the split makes that shuffle happen once, and each
    # read opens only the folder and the columns it needs.
    path = run_dir(spark, "rating_split")
    write_parquet(rating_split(spark, base_dir), path, ["split"])
    s = spark.read.parquet(path)
    train = s.where(F.col("split") == "train").drop("split")
    test = s.where(F.col("split") == "test").drop("split")
    return train, test


def baseline_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global, user and title mean predictions for every test rating."""
    train, test = _sides(spark, base_dir)
    return rec.baseline_predictions(train, test)


def baseline_predictor_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """MSE and RMSE of the constant, global, user and title mean predictors."""
    p = baseline_predictions(spark, base_dir)
    return rec.squared_error_summary(
        p, "rating",
        {
            "constant_0_5": F.lit(0.5),
            "constant_5": F.lit(5.0),
            "global_mean": F.col("pred_global"),
            "user_mean": F.col("pred_user"),
            "item_mean": F.col("pred_item"),
        },
        {"user_mean": ~F.col("user_seen"), "item_mean": ~F.col("item_seen")},
    )


def cold_start_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test ratings whose user, title or both have no training rating."""
    p = baseline_predictions(spark, base_dir)
    return p.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(~F.col("user_seen")).alias("unseen_user_rows"),
        F.count_if(~F.col("item_seen")).alias("unseen_item_rows"),
        F.count_if(~F.col("user_seen") & ~F.col("item_seen")).alias("unseen_both_rows"),
    )


def rating_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall sample deviation of training ratings beside the mean per-user deviation."""
    train, _ = _sides(spark, base_dir)
    per_user = train.groupBy("user_id").agg(F.stddev_samp("rating").alias("sd"))
    overall = train.select(F.stddev_samp("rating")).scalar()
    return per_user.agg(
        F.avg("sd").alias("mean_user_std"),
        F.count(F.lit(1)).alias("users"),
        F.count("sd").alias("users_with_std"),
    ).select(overall.alias("overall_std"), "mean_user_std", "users", "users_with_std")


# ----------------------------------------------------------- content-based
def _catalogued_sides(spark, base_dir):
    """Train and test rows restricted to titles present in the catalogue."""
    train, test = _sides(spark, base_dir)
    ids = read_table(spark, base_dir, "movies").select("movie_id")
    return train.join(ids, "movie_id", "left_semi"), test.join(ids, "movie_id", "left_semi")


def user_genre_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's mean training rating per genre tag, with the number of ratings."""
    train, _ = _catalogued_sides(spark, base_dir)
    return rec.tag_profile(train, movie_tags(spark, base_dir))


def content_based_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean of the user's profile over the title's tags, else the training mean."""
    train, test = _catalogued_sides(spark, base_dir)
    tags = movie_tags(spark, base_dir)
    profile = rec.tag_profile(train, tags)
    return rec.content_predictions(test, tags, profile, rec.global_mean(train))


def content_based_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of the content-based predictor, with scored and fallback row counts."""
    p = content_based_predictions(spark, base_dir)
    return p.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("tags_used") == 0).alias("fallback_rows"),
        F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"),
    ).withColumn("rmse", F.sqrt("mse")).select("test_rows", "fallback_rows", "mse", "rmse")


def explain_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-tag profile scores behind every content-based test prediction."""
    train, test = _catalogued_sides(spark, base_dir)
    tags = movie_tags(spark, base_dir)
    profile = rec.tag_profile(train, tags)
    return rec.explain_predictions(test, tags, profile, rec.global_mean(train))


def recommend_titles(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` catalogue titles that suit each user's genre profile best, among those not rated yet."""
    movies = with_tags(read_table(spark, base_dir, "movies"))
    path = run_dir(spark, "recommend_titles")
    ratings = valid_ratings(spark, base_dir).join(movies.select("movie_id"), "movie_id", "left_semi")
    write_parquet(ratings, f"{path}/ratings")
    ratings = spark.read.parquet(f"{path}/ratings")
    profile = rec.tag_profile(ratings, movie_tags(spark, base_dir)).select("user_id", F.col("genre").alias("tag"), "score")
    write_parquet(profile, f"{path}/profile")
    profile = spark.read.parquet(f"{path}/profile")
    popular = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    titles = movies.join(popular, "movie_id", "left").select("movie_id", "tags", F.coalesce("n", F.lit(0)).alias("popular"))
    write_parquet(titles, f"{path}/titles")
    titles = spark.read.parquet(f"{path}/titles")
    best = rec.best_titles(profile, titles.where(F.size("tags") > 0), ratings.select("user_id", "movie_id").distinct(), k)
    named = best.join(movies.select("movie_id", strip_space("title").alias("title")), "movie_id")
    write_parquet(named.select("user_id", "rank", "movie_id", "title", "score"), f"{path}/recommendations")
    return spark.read.parquet(f"{path}/recommendations")


# ----------------------------------------------------------- latent factors
def factor_model_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every test rating from latent factors of users and titles.

    Also writes the model's error on the test ratings beside that of the training mean.
    """
    train, test = _sides(spark, base_dir)
    path = run_dir(spark, "factor_model")
    write_parquet(factor_predictions(train, test), f"{path}/predictions")
    predictions = spark.read.parquet(f"{path}/predictions")
    errors = rec.squared_error_summary(
        predictions, "rating", {"factors": F.col("prediction"), "global_mean": rec.global_mean(train)}, {"factors": ~F.col("known")}
    )
    write_parquet(errors, f"{path}/errors")
    return predictions


# --------------------------------------------------------- cross validation
def predictor_cross_validation(spark: SparkSession, base_dir: str, folds: int = 10) -> DataFrame:
    """Error of the mean predictors on each of ``folds`` equal parts of the current ratings.

    Writes every rating with its fold.  Each fold is predicted from all others.
    """
    path = run_dir(spark, "cross_validation")
    # Dealing out the folds reads the ratings several times.
    current = snapshot(latest_per_pair(rating_events(spark, base_dir)).select("user_id", "movie_id", "rating"), f"{path}/current")
    write_parquet(exact_folds(current, SPLIT_SEED, ["user_id", "movie_id"], folds), f"{path}/folds")
    rows = spark.read.parquet(f"{path}/folds")
    overall = rec.left_out_means(rows, "fold")
    means = overall.withColumn("predictor", F.lit("global_mean"))
    for key, name in (("user_id", "user_mean"), ("movie_id", "item_mean")):
        of_key = rec.left_out_means(rows, "fold", key).drop(key)
        means = means.unionByName(of_key.withColumn("predictor", F.lit(name)))
    # One row per fold, so it stays small.
    means = means.join(F.broadcast(overall.select("fold", F.col("mean").alias("overall"))), "fold")
    error = rec.squared_error_of(F.coalesce("mean", "overall"))
    return means.groupBy("fold", "predictor").agg(
        F.sum("ratings").alias("test_rows"), F.sqrt(F.sum(error) / F.sum("ratings")).alias("rmse")
    )


# ------------------------------------------------------- expected-result SQL
# DuckDB statements of the same results over views named after the tables.

_SPLIT_CTE = """
v AS (SELECT user_id, movie_id, rating FROM (SELECT DISTINCT * FROM ratings)
      WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
      UNION ALL
      SELECT user_id, movie_id, rating FROM (SELECT DISTINCT * FROM manual_ratings)
      WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)),
sp AS (SELECT *, CASE WHEN ('0x' || substr(md5('33:' || user_id::VARCHAR || ':' || movie_id::VARCHAR), 1, 8))::UBIGINT
                           < 429496730 THEN 'test' ELSE 'train' END AS split FROM v),
tr AS (SELECT * FROM sp WHERE split = 'train'),
te AS (SELECT * FROM sp WHERE split = 'test')
"""

RATING_SPLIT_SQL = "WITH " + _SPLIT_CTE + " SELECT user_id, movie_id, rating, split FROM sp"

COLD_START_COUNTS_SQL = "WITH " + _SPLIT_CTE + """
, u AS (SELECT DISTINCT user_id FROM tr), i AS (SELECT DISTINCT movie_id FROM tr)
SELECT count(*) AS test_rows,
       count_if(u.user_id IS NULL) AS unseen_user_rows,
       count_if(i.movie_id IS NULL) AS unseen_item_rows,
       count_if(u.user_id IS NULL AND i.movie_id IS NULL) AS unseen_both_rows
FROM te LEFT JOIN u USING (user_id) LEFT JOIN i USING (movie_id)
"""

BASELINE_PREDICTIONS_SQL = "WITH " + _SPLIT_CTE + """
, g AS (SELECT avg(rating) AS g FROM tr),
um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
im AS (SELECT movie_id, avg(rating) AS m FROM tr GROUP BY movie_id)
SELECT te.user_id, te.movie_id, te.rating, g.g AS pred_global, coalesce(um.m, g.g) AS pred_user,
       coalesce(im.m, g.g) AS pred_item, um.m IS NOT NULL AS user_seen, im.m IS NOT NULL AS item_seen
FROM te CROSS JOIN g LEFT JOIN um USING (user_id) LEFT JOIN im USING (movie_id)
"""

RATING_DISPERSION_SQL = "WITH " + _SPLIT_CTE + """
, pu AS (SELECT user_id, stddev_samp(rating) AS sd FROM tr GROUP BY user_id)
SELECT (SELECT stddev_samp(rating) FROM tr) AS overall_std, avg(sd) AS mean_user_std,
       count(*) AS users, count(sd) AS users_with_std FROM pu
"""

BASELINE_PREDICTOR_EVAL_SQL = "WITH " + _SPLIT_CTE + """
, g AS (SELECT avg(rating) AS g FROM tr),
um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
im AS (SELECT movie_id, avg(rating) AS m FROM tr GROUP BY movie_id),
p AS (SELECT te.rating, g.g AS pg, coalesce(um.m, g.g) AS pu, coalesce(im.m, g.g) AS pi,
             um.m IS NULL AS user_cold, im.m IS NULL AS item_cold
      FROM te CROSS JOIN g LEFT JOIN um USING (user_id) LEFT JOIN im USING (movie_id))
SELECT 'constant_0_5' AS predictor, avg((rating - 0.5) ^ 2) AS mse, sqrt(avg((rating - 0.5) ^ 2)) AS rmse,
       count(*) AS test_rows, 0::BIGINT AS fallback_rows FROM p
UNION ALL SELECT 'constant_5', avg((rating - 5.0) ^ 2), sqrt(avg((rating - 5.0) ^ 2)), count(*), 0 FROM p
UNION ALL SELECT 'global_mean', avg((rating - pg) ^ 2), sqrt(avg((rating - pg) ^ 2)), count(*), 0 FROM p
UNION ALL SELECT 'user_mean', avg((rating - pu) ^ 2), sqrt(avg((rating - pu) ^ 2)), count(*), count_if(user_cold) FROM p
UNION ALL SELECT 'item_mean', avg((rating - pi) ^ 2), sqrt(avg((rating - pi) ^ 2)), count(*), count_if(item_cold) FROM p
"""

_CONTENT_CTE = "WITH " + _SPLIT_CTE + """
, tags AS (SELECT DISTINCT movie_id, regexp_replace(g, '^\\s+|\\s+$', '', 'g') AS genre
           FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies)
           WHERE regexp_replace(g, '^\\s+|\\s+$', '', 'g') <> ''),
ctr AS (SELECT * FROM tr WHERE movie_id IN (SELECT movie_id FROM movies)),
cte AS (SELECT * FROM te WHERE movie_id IN (SELECT movie_id FROM movies)),
prof AS (SELECT user_id, genre, avg(rating) AS score, count(*) AS ratings FROM ctr JOIN tags USING (movie_id)
         GROUP BY user_id, genre),
gm AS (SELECT avg(rating) AS g FROM ctr),
pairs AS (SELECT DISTINCT user_id, movie_id FROM cte),
ps AS (SELECT p.user_id, p.movie_id, t.genre, pr.score FROM pairs p JOIN tags t USING (movie_id)
       LEFT JOIN prof pr ON pr.user_id = p.user_id AND pr.genre = t.genre),
pp AS (SELECT user_id, movie_id, avg(score) AS p, count(score) AS used FROM ps GROUP BY user_id, movie_id),
preds AS (SELECT cte.user_id, cte.movie_id, cte.rating, coalesce(pp.p, gm.g) AS prediction,
                 coalesce(pp.used, 0)::INT AS tags_used
          FROM cte CROSS JOIN gm LEFT JOIN pp USING (user_id, movie_id))
"""

USER_GENRE_PROFILE_SQL = _CONTENT_CTE + "SELECT user_id, genre, score, ratings FROM prof"

CONTENT_BASED_PREDICTIONS_SQL = _CONTENT_CTE + "SELECT user_id, movie_id, rating, prediction, tags_used FROM preds"

CONTENT_BASED_EVAL_SQL = _CONTENT_CTE + """
SELECT count(*) AS test_rows, count_if(tags_used = 0) AS fallback_rows,
       avg((rating - prediction) ^ 2) AS mse, sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM preds
"""

EXPLAIN_PREDICTION_SQL = _CONTENT_CTE + """
SELECT ps.user_id, ps.movie_id, ps.genre, ps.score, coalesce(pp.p, gm.g) AS prediction
FROM ps JOIN pp USING (user_id, movie_id) CROSS JOIN gm
"""

RECOMMEND_TITLES_SQL = "WITH " + _SPLIT_CTE + """
, tags AS (SELECT DISTINCT movie_id, regexp_replace(g, '^\\s+|\\s+$', '', 'g') AS genre
           FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies)
           WHERE regexp_replace(g, '^\\s+|\\s+$', '', 'g') <> ''),
r AS (SELECT * FROM v WHERE movie_id IN (SELECT movie_id FROM movies)),
prof AS (SELECT user_id, genre, avg(rating) AS p FROM r JOIN tags USING (movie_id) GROUP BY user_id, genre),
popular AS (SELECT movie_id, count(*) AS n FROM r GROUP BY movie_id),
scores AS (SELECT user_id, movie_id, round(avg(p), 9) AS score FROM prof JOIN tags USING (genre)
           WHERE (user_id, movie_id) NOT IN (SELECT user_id, movie_id FROM r) GROUP BY user_id, movie_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, coalesce(n, 0) DESC, movie_id) AS rank
           FROM scores LEFT JOIN popular USING (movie_id))
SELECT user_id, rank::INT AS rank, movie_id, regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title, score
FROM ranked JOIN movies USING (movie_id) WHERE rank <= 10
"""

CROSS_VALIDATION_SQL = "WITH " + EVENTS_CTE + """
, latest AS (SELECT user_id, movie_id, max_by(rating, (rated_at, rating)) AS rating FROM ev GROUP BY user_id, movie_id),
dealt AS (SELECT *, (10 * (row_number() OVER (ORDER BY md5('33:' || user_id || ':' || movie_id)) - 1)
                     // count(*) OVER ())::INT AS fold FROM latest),
f AS (SELECT DISTINCT fold FROM dealt),
g AS (SELECT f.fold, avg(rating) AS m FROM f JOIN dealt d ON d.fold <> f.fold GROUP BY f.fold),
u AS (SELECT f.fold, user_id, avg(rating) AS m FROM f JOIN dealt d ON d.fold <> f.fold GROUP BY f.fold, user_id),
i AS (SELECT f.fold, movie_id, avg(rating) AS m FROM f JOIN dealt d ON d.fold <> f.fold GROUP BY f.fold, movie_id),
p AS (SELECT d.fold, d.rating, g.m AS overall, coalesce(u.m, g.m) AS of_user, coalesce(i.m, g.m) AS of_item
      FROM dealt d LEFT JOIN g USING (fold) LEFT JOIN u USING (fold, user_id) LEFT JOIN i USING (fold, movie_id))
SELECT fold, 'global_mean' AS predictor, count(*) AS test_rows, sqrt(avg((rating - overall) ^ 2)) AS rmse FROM p GROUP BY fold
UNION ALL SELECT fold, 'user_mean', count(*), sqrt(avg((rating - of_user) ^ 2)) FROM p GROUP BY fold
UNION ALL SELECT fold, 'item_mean', count(*), sqrt(avg((rating - of_item) ^ 2)) FROM p GROUP BY fold
"""
