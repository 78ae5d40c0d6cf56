"""Streaming versions of the daily-users, page-reach and user-rating jobs.

Each job reads its table as a file stream.  Spark's state store remembers the rows
seen and the totals of every group, so a batch reads only its own files, and writes the
groups that it changed to a keyed table.  Progress and state lie in a checkpoint below the
shared folder: a run processes everything present and stops, and the next one
resumes without counting anything twice.

Late rows are never dropped, so the state has no watermark and holds every
distinct row's key.  For large streams, let the session keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import is_half_step, parse_date
from tessera.plans.web import EVENT_KEY
from tessera.session import stable_dir
from tessera.sources.schemas import RAW_TABLES
from tessera.sources.tables import table_path
from tessera.sources.versioned import _fs
from tessera.streaming.upsert import latest_result, upsert

DAU_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType(), True),
    T.StructField("users", T.LongType(), True),
    T.StructField("events", T.LongType(), True),
])
REACH_SCHEMA = T.StructType([
    T.StructField("page_title", T.StringType(), True),
    T.StructField("views", T.LongType(), True),
    T.StructField("viewers", T.LongType(), True),
])
USER_MEANS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("ratings", T.LongType(), True),
    T.StructField("mean_rating", T.DoubleType(), True),
    T.StructField("last_rated_epoch", T.LongType(), True),
])


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a file stream with its declared schema.

    A table stored as a folder is streamed file by file; a single-file table is
    picked out of its parent folder with a file-name filter.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(RAW_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    parent, _, leaf = path.rpartition("/")
    return reader.option("pathGlobFilter", leaf).parquet(parent)


def keep_current(groups: DataFrame, root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Run ``groups``, a streaming aggregate, to the end of its input and return its current rows."""

    def apply(changed: DataFrame, batch_id: int) -> None:
        upsert(changed, batch_id, root, keys, schema)

    query = (
        groups.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_result(groups.sparkSession, root, schema)


def distinct_totals(stream: DataFrame, group: str, member: str, row: list[str], members: str, rows: str) -> DataFrame:
    """Distinct ``row``s and distinct ``member``s of each group of a stream.

    Every row also stands for its member, with nothing else: whichever comes first is
    counted, and repeats of either are dropped, however far apart they arrive.
    """
    row = [c for c in row if c != member]  # It stands in each row already.
    alone = [F.lit(None).cast(stream.schema[c].dataType).alias(c) for c in row]
    both = F.array(F.struct(F.lit(False).alias("__alone"), *row), F.struct(F.lit(True).alias("__alone"), *alone))
    once = stream.select(group, F.col(member).alias("__member"), F.inline(both)).dropDuplicates()
    return once.groupBy(group).agg(F.count_if("__alone").alias(members), F.count_if(~F.col("__alone")).alias(rows))


# ------------------------------------------------------------- daily users
def streaming_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visitors and events per day, maintained over the export read as a stream."""
    root = stable_dir(spark, "stream_daily_users", table_path(base_dir, "web_event_params"))
    day = parse_date("event_date_kst", "yyyy-MM-dd").alias("event_date")
    rows = stream_table(spark, base_dir, "web_event_params").select(day, *EVENT_KEY)
    totals = distinct_totals(rows, "event_date", "user_pseudo_id", EVENT_KEY, "users", "events")
    return keep_current(totals, root, ["event_date"], DAU_SCHEMA)


# -------------------------------------------------------------- page reach
def streaming_page_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and distinct viewers per page title, upserted as the export streams in."""
    root = stable_dir(spark, "stream_page_reach", table_path(base_dir, "web_event_params"))
    titled = "event_name = 'page_view' and key = 'page_title' and string_value is not null"
    rows = stream_table(spark, base_dir, "web_event_params").where(titled)
    rows = rows.select(F.col("string_value").alias("page_title"), *EVENT_KEY)
    totals = distinct_totals(rows, "page_title", "user_pseudo_id", EVENT_KEY, "viewers", "views")
    return keep_current(totals, root, ["page_title"], REACH_SCHEMA)


# ------------------------------------------------------- user rating means
def streaming_user_rating_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user rating count, mean and latest time, upserted by user as ratings stream in."""
    root = stable_dir(spark, "stream_user_means", table_path(base_dir, "ratings"))
    once = stream_table(spark, base_dir, "ratings").where(is_half_step("rating")).dropDuplicates()
    means = once.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"), F.max("rated_epoch").alias("last_rated_epoch")
    )
    return keep_current(means, root, ["user_id"], USER_MEANS_SCHEMA)


# ------------------------------------------------------- expected-result SQL
# After the whole stream, the per-user table equals this DuckDB statement over
# a view named ``ratings``.
USER_RATING_MEANS_SQL = """
WITH v AS (SELECT DISTINCT user_id, movie_id, rating, rated_epoch FROM ratings
           WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2))
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating, max(rated_epoch) AS last_rated_epoch
FROM v GROUP BY user_id
"""
