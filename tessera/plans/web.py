"""Blog web-analytics jobs over a parameter-per-row event export.

Each input row is one parameter (``key`` with a string or integer value) of
one event; an event is identified by (user_pseudo_id, event_timestamp_kst,
event_name).  Times are local (KST) text and are read as written.  The feed
repeats some rows, delivers a few up to 72 hours late, and one crawler-like
user holds a large share of all rows, so per-user work is split by hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import parse_date, parse_ntz, percent_decode, round_half_even, seconds_between, split_part
from tessera.functions.timefmt import unix_micros_ntz
from tessera.operators.aggregate import share_of_total
from tessera.operators.distribution import box_summary, histogram
from tessera.operators.profile import date_coverage, table_profile
from tessera.operators.reshape import level_set, pivot_long
from tessera.operators.sequence import next_pairs
from tessera.session import cut_lineage, run_dir
from tessera.sources.tables import read_table, write_parquet

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
EVENT_KEY = ["user_pseudo_id", "event_timestamp_kst", "event_name"]
ATTRIBUTES = ["geo_continent", "geo_country", "traffic_source_medium", "traffic_source"]
#: Outbound-link domain of the course site whose clicks ``link_click_report`` breaks down.
COURSE_DOMAIN = "learn.example-course.com"


# ------------------------------------------------------------------ inputs
def raw_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export as stored (repeated rows included)."""
    return read_table(spark, base_dir, "web_event_params")


def params(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export with exact repeated rows removed."""
    return raw_params(spark, base_dir).dropDuplicates()


def param_value(df: DataFrame, key: str, names: list[str] | None = None, value: str = "string_value") -> DataFrame:
    """Distinct (event, value) pairs of one parameter, optionally for some event names only."""
    cond = (F.col("key") == key) & F.col(value).isNotNull()
    if names:
        cond = cond & F.col("event_name").isin(*names)
    return df.where(cond).select(*EVENT_KEY, F.col(value).alias(key)).distinct()


def events(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Distinct events (optionally of some names)."""
    if names:
        df = df.where(F.col("event_name").isin(*names))
    return df.select(*EVENT_KEY).distinct()


# --------------------------------------------------------------- ingestion
def _value_text() -> Column:
    return F.coalesce(F.col("string_value"), F.col("int_value").cast("string"))


def _smallest_per_key(ordered: Column) -> Column:
    """Map of each key to its smallest non-null value (null when it has none).

    ``ordered`` is a sorted array of (key, missing, value) structs, so each
    key's best entry comes first; one linear pass keeps entries whose key
    differs from the previous one.  ``ordered`` must be a plain column:
    the lambda reads it by position.
    """
    first = F.filter(ordered, lambda e, i: (i == 0) | (F.element_at(ordered, i)["key"] != e["key"]))
    return F.map_from_arrays(first["key"], first["value"])


def fold_events(param_rows: DataFrame) -> DataFrame:
    """One row per event, with its parameters as a map, from parameter rows whose times parse."""
    # Rows move once, in order of their event's time, so that each task folds whole events
    # and writes few daily folders.  They move unfolded: folding each input split first
    # would sort it, on disk if it is large, and saves little, as rows of an event compress
    # well together.
    rows = param_rows.withColumn("value", _value_text()).drop("string_value", "int_value")
    dealt = rows.repartitionByRange("event_timestamp_kst", "user_pseudo_id", "event_name")
    # Times stay text until after the aggregate: the fixed-width ISO text sorts like the
    # time it names, so the text minimum is the time minimum, and each value is
    # parsed once per event instead of once per parameter row.  The (key,
    # value) pairs of an event (a few dozen at most) are gathered as a list and
    # reduced to each key's smallest value; exact repeated rows thus fold away
    # with no separate de-duplication pass and no sort-based string aggregate.
    gathered = dealt.groupBy(*EVENT_KEY).agg(
        F.min("event_date_kst").alias("event_date_kst"),
        F.min("user_first_touch_timestamp_kst").alias("first_touch_kst"),
        F.collect_list(F.struct("key", F.col("value").isNull().alias("missing"), "value")).alias("pairs"),
        *[F.min(a).alias(a) for a in ATTRIBUTES],
    )
    # The sorted pairs are projected once, then read by position in the lambda.
    return gathered.withColumn("pairs", F.array_sort("pairs")).select(
        "user_pseudo_id",
        parse_ntz("event_timestamp_kst", TS_FORMAT).alias("event_ts"),
        "event_name",
        parse_date("event_date_kst", DATE_FORMAT).alias("event_date"),
        parse_ntz("first_touch_kst", TS_FORMAT).alias("first_touch_ts"),
        _smallest_per_key(F.col("pairs")).alias("params"),
        *ATTRIBUTES,
    )


def web_events_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold parameters into one row per event and write it partitioned by event date.

    Rows whose times or date do not parse go to a quarantine.  Per event, each
    distinct key keeps its smallest non-null value as text; the attributes keep
    their smallest value.
    """
    out = run_dir(spark, "web_events")
    raw = raw_params(spark, base_dir)
    ok = (
        parse_ntz("event_timestamp_kst", TS_FORMAT).isNotNull()
        & parse_ntz("user_first_touch_timestamp_kst", TS_FORMAT).isNotNull()
        & parse_date("event_date_kst", DATE_FORMAT).isNotNull()
    )
    write_parquet(raw.where(~ok).dropDuplicates().withColumn("reason", F.lit("time_unparsable")),
                  f"{out}/quarantine")
    folded = fold_events(raw.where(ok))
    folded.write.mode("errorifexists").partitionBy("event_date").parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events").select(
        "user_pseudo_id", "event_ts", "event_date", "event_name", "first_touch_ts", "params", *ATTRIBUTES
    )


# ----------------------------------------------------------------- profiles
def table_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, column names, types and null counts of the raw export."""
    return table_profile(raw_params(spark, base_dir))


def event_key_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sorted set of parameter keys seen with each event name."""
    return raw_params(spark, base_dir).groupBy("event_name").agg(
        F.array_sort(F.collect_set("key")).alias("keys")
    ).withColumn("n_keys", F.size("keys").cast("int"))


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visitors and distinct events per calendar day."""
    ev = raw_params(spark, base_dir).select(
        parse_date("event_date_kst", DATE_FORMAT).alias("event_date"), *EVENT_KEY
    ).distinct()
    return ev.groupBy("event_date").agg(
        F.count_distinct("user_pseudo_id").alias("users"), F.count(F.lit(1)).alias("events")
    )


def approx_daily_users(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per day (relative std. error ``rsd``)."""
    return raw_params(spark, base_dir).groupBy(
        parse_date("event_date_kst", DATE_FORMAT).alias("event_date")
    ).agg(F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("users_approx"))


def event_date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last day and timestamp of the export and its number of distinct days."""
    p = raw_params(spark, base_dir).select(
        parse_date("event_date_kst", DATE_FORMAT).alias("d"), parse_ntz("event_timestamp_kst", TS_FORMAT).alias("t")
    )
    return date_coverage(p, "d", "t")


def event_name_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per name and their share of all events, in percent to one decimal."""
    counts = events(raw_params(spark, base_dir)).groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))
    return share_of_total(counts, "events", "pct", 1)


def hourly_event_counts(spark: SparkSession, base_dir: str, name: str = "click") -> DataFrame:
    """Events of one name per local hour of day, with distinct users."""
    ev = events(raw_params(spark, base_dir), [name]).select(
        F.hour(parse_ntz("event_timestamp_kst", TS_FORMAT)).alias("hour"), "user_pseudo_id", *EVENT_KEY[1:]
    ).where(F.col("hour").isNotNull())
    return ev.groupBy("hour").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("users")
    ).select(F.col("hour").cast("int"), "events", "users")


def user_event_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per (user, event name) for every user and every name; absent pairs are 0."""
    raw = raw_params(spark, base_dir)
    names = level_set(raw, "event_name")
    return pivot_long(events(raw), ["user_pseudo_id"], "event_name", {"events": F.count(F.lit(1))}, names,
                      fill={"events": 0}).select("user_pseudo_id", "event_name", F.col("events").cast("long"))


# ------------------------------------------------------------------- pages
def page_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and distinct viewers per page title."""
    views = param_value(raw_params(spark, base_dir), "page_title", ["page_view"])
    return views.groupBy("page_title").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_pseudo_id").alias("viewers")
    )


def page_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scroll and engagement events as percentages of page views per title (1 decimal)."""
    names = ["page_view", "scroll", "user_engagement"]
    ev = param_value(raw_params(spark, base_dir), "page_title", names)
    g = ev.groupBy("page_title").agg(
        *[F.count_if(F.col("event_name") == n).alias(a) for n, a in zip(names, ["views", "scrolls", "engagements"])]
    )
    return g.select(
        "page_title", "views", "scrolls", "engagements",
        round_half_even(F.try_divide(F.col("scrolls") * 100.0, F.col("views")), 1).alias("scroll_rate"),
        round_half_even(F.try_divide(F.col("engagements") * 100.0, F.col("views")), 1).alias("engagement_rate"),
    )


def engagement_time_box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of engagement time per page title."""
    rows = raw_params(spark, base_dir).where(
        (F.col("event_name") == "user_engagement") & F.col("key").isin("engagement_time_msec", "page_title")
    )
    per_event = rows.groupBy(*EVENT_KEY).agg(
        F.min(F.when(F.col("key") == "engagement_time_msec", F.col("int_value"))).alias("msec"),
        F.min(F.when(F.col("key") == "page_title", F.col("string_value"))).alias("page_title"),
    ).where(F.col("msec").isNotNull() & F.col("page_title").isNotNull())
    return box_summary(per_event, "msec", ["page_title"]).select(
        "page_title", "n", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers"
    )


def user_activity_distribution(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Histogram of scroll events per user, each user counted once."""
    per_user = events(raw_params(spark, base_dir), ["scroll"]).groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    return histogram(per_user, "c", bins, "users")


def events_with_scroll_counts(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Every event with the number of scrolls of its user, null for users without any.

    Writes the events, heaviest scrollers first, and beside them the histogram of
    the counts over events, in which busy users weigh more.
    """
    all_events = events(raw_params(spark, base_dir))
    scrolls = all_events.where(F.col("event_name") == "scroll").groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("scroll_count")
    )
    counted = all_events.join(scrolls, "user_pseudo_id", "left").select(
        "user_pseudo_id", parse_ntz("event_timestamp_kst", TS_FORMAT).alias("event_ts"), "event_name", "scroll_count"
    )
    out = run_dir(spark, "events_with_scroll_counts")
    write_parquet(counted.orderBy(F.desc_nulls_last("scroll_count"), "user_pseudo_id", "event_ts", "event_name"), f"{out}/events")
    written = spark.read.parquet(f"{out}/events")
    write_parquet(histogram(written, "scroll_count", bins, "events"), f"{out}/histogram")
    return written


def page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves from each page to the one that the same visitor views next, with their users and share."""
    titled = raw_params(spark, base_dir).where("event_name = 'page_view' and key = 'page_title'")
    views = titled.groupBy(*EVENT_KEY).agg(F.min("string_value").alias("title")).where("title is not null")
    views = views.withColumn("ts", parse_ntz("event_timestamp_kst", TS_FORMAT)).where("ts is not null")
    pairs = next_pairs(views, "user_pseudo_id", unix_micros_ntz("ts"), "title")
    # Counted per user first, so a busy pair of pages is summed from few rows.
    per_user = pairs.groupBy("before", "after", "user_pseudo_id").agg(F.count(F.lit(1)).alias("n"))
    flow = per_user.groupBy(F.col("before").alias("from_title"), F.col("after").alias("to_title")).agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("users")
    )
    return flow.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_title")))


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many visitors first seen on each day are active on it and on later days."""
    day = parse_date("event_date_kst", DATE_FORMAT)
    # A visitor's array holds one entry per active day.
    visitors = raw_params(spark, base_dir).groupBy("user_pseudo_id").agg(F.collect_set(day).alias("days")).where("size(days) > 0")
    active = visitors.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.first("visitors").over(Window.partitionBy("first_day").orderBy("days_later"))
    return counts.withColumn("cohort", cohort).withColumn("retention", F.col("visitors") / F.col("cohort"))


# ------------------------------------------------------------------ clicks
def click_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, clicking users and share of all clicks per country and per traffic medium."""
    dimensions = ["geo_country", "traffic_source_medium"]
    clicks = raw_params(spark, base_dir).where(F.col("event_name") == "click").groupBy(*EVENT_KEY).agg(
        *[F.min(d).alias(d) for d in dimensions]
    )
    total = clicks.agg(F.count(F.lit(1))).scalar()
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    counted = clicks.select("user_pseudo_id", F.inline(entries)).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_pseudo_id").alias("users")
    )
    return counted.withColumn("share", F.col("clicks") / total)


def click_domain_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outbound clicks and distinct clicking users per link domain."""
    c = param_value(raw_params(spark, base_dir), "link_domain", ["click"])
    return c.groupBy("link_domain").agg(
        F.count_distinct(*EVENT_KEY).alias("clicks"), F.count_distinct("user_pseudo_id").alias("users")
    )


def link_click_report(spark: SparkSession, base_dir: str, domain: str = COURSE_DOMAIN) -> DataFrame:
    """Clicks on links to ``domain`` by path category and percent-decoded path detail.

    The domain is matched as a literal substring; the URL's third and fourth
    path pieces give the category and the raw detail.
    """
    urls = param_value(raw_params(spark, base_dir), "link_url", ["click"]).where(
        F.col("link_url").contains(domain)
    )
    parts = urls.select(
        *EVENT_KEY,
        split_part("link_url", "/", 3).alias("category"),
        split_part("link_url", "/", 4).alias("raw_detail"),
    ).where(F.col("category").isNotNull() & F.col("raw_detail").isNotNull())
    return parts.select(*EVENT_KEY, "category", percent_decode("raw_detail").alias("detail")).groupBy(
        "category", "detail"
    ).agg(F.count_distinct(*EVENT_KEY).alias("clicks"))


#: Width of the time slices per-user ordering work is split into (microseconds).
SLICE_MICROS = 3_600 * 1_000_000


def click_to_view_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box summary of seconds from each click to the same user's next page view.

    Pairing is by time, not arrival order.  To keep a very active user from
    landing in one task, the ordering runs per (user, hour slice): a click
    first looks for a later view inside its slice, otherwise it takes the
    earliest view of the user's next slice that has one (found with a window
    over the small per-slice table).
    """
    ev = events(raw_params(spark, base_dir), ["click", "page_view"]).select(
        "user_pseudo_id", "event_name", parse_ntz("event_timestamp_kst", TS_FORMAT).alias("ts")
    ).where(F.col("ts").isNotNull())
    ev = ev.withColumn("us", unix_micros_ntz("ts")).withColumn("slice", F.floor(F.col("us") / SLICE_MICROS))
    is_view = F.col("event_name") == "page_view"
    view_us = F.when(is_view, F.col("us"))
    # Descending time; at equal times clicks come first so a simultaneous view is not "later".
    w = Window.partitionBy("user_pseudo_id", "slice").orderBy(
        F.desc("us"), F.asc(is_view.cast("int"))
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ev.withColumn("next_view", F.last(view_us, ignorenulls=True).over(w)).where(~is_view)
    # One row per (user, slice) holding the slice's earliest view (null if none);
    # a window over this small table finds the nearest later slice with a view.
    slices = ev.groupBy("user_pseudo_id", "slice").agg(F.min(view_us).alias("first_view"))
    ws = Window.partitionBy("user_pseudo_id").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = slices.select(
        "user_pseudo_id", "slice", F.last("first_view", ignorenulls=True).over(ws).alias("later_view")
    )
    paired = local.join(ahead, ["user_pseudo_id", "slice"], "left").select(
        (F.coalesce("next_view", "later_view") - F.col("us")).alias("lat_us")
    ).where(F.col("lat_us").isNotNull())
    # The pairing (two windows and a join) feeds several quantile passes; the
    # latencies, one number per paired click, are checkpointed so it runs once.
    lat = cut_lineage(paired.select((F.col("lat_us") / 1_000_000.0).alias("latency")))
    return box_summary(lat, "latency").select(
        F.col("n").alias("clicks"), "q1", "median", "q3", "low_whisker", "high_whisker", "outliers"
    )


# ---------------------------------------------------------------- sessions
def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start, end, duration, events, page views and engagement of each visit session.

    An event joins the session named by its ``ga_session_id`` parameter, so
    late rows land in the right session whatever their arrival order.
    """
    rows = raw_params(spark, base_dir)
    per_event = rows.groupBy(*EVENT_KEY).agg(
        F.min(F.when(F.col("key") == "ga_session_id", F.col("int_value"))).alias("session_id"),
        F.max((F.col("key") == "session_engaged") & (F.col("int_value") == 1)).alias("engaged"),
    ).where(F.col("session_id").isNotNull()).withColumn("ts", parse_ntz("event_timestamp_kst", TS_FORMAT))
    return per_event.groupBy("user_pseudo_id", "session_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.coalesce(F.max("engaged"), F.lit(False)).alias("engaged"),
    ).select(
        "user_pseudo_id", "session_id", "start_ts", "end_ts",
        seconds_between("start_ts", "end_ts").alias("seconds"), "events", "page_views", "engaged",
    )


# ------------------------------------------------------- expected-result SQL
# DuckDB statements of the same results over a view named ``web_event_params``.

_TS = "try_strptime(event_timestamp_kst, '%Y-%m-%d %H:%M:%S.%f')"
_EVENT_ID = "user_pseudo_id || '|' || event_timestamp_kst || '|' || event_name"

DAILY_ACTIVE_USERS_SQL = """
WITH e AS (SELECT DISTINCT try_strptime(event_date_kst, '%Y-%m-%d')::DATE AS event_date, user_pseudo_id,
                  event_timestamp_kst, event_name FROM web_event_params)
SELECT event_date, count(DISTINCT user_pseudo_id) AS users, count(*) AS events FROM e GROUP BY event_date
"""

EVENT_DATE_COVERAGE_SQL = """
SELECT min(try_strptime(event_date_kst, '%Y-%m-%d')::DATE) AS first_date,
       max(try_strptime(event_date_kst, '%Y-%m-%d')::DATE) AS last_date,
       count(DISTINCT try_strptime(event_date_kst, '%Y-%m-%d')::DATE) AS days,
       min(""" + _TS + """) AS first_ts, max(""" + _TS + """) AS last_ts
FROM web_event_params
"""

EVENT_NAME_SHARE_SQL = """
WITH e AS (SELECT DISTINCT user_pseudo_id, event_timestamp_kst, event_name FROM web_event_params),
c AS (SELECT event_name, count(*) AS events FROM e GROUP BY event_name)
SELECT event_name, events,
       round_even((events::DOUBLE * 100.0 / (SELECT sum(events) FROM c)::DOUBLE) * 10.0, 0) / 10.0 AS pct FROM c
"""

HOURLY_CLICK_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT user_pseudo_id, event_timestamp_kst, event_name FROM web_event_params
           WHERE event_name = 'click')
SELECT hour(""" + _TS + """)::INT AS hour, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM e WHERE """ + _TS + """ IS NOT NULL GROUP BY 1
"""

USER_EVENT_PIVOT_SQL = """
WITH e AS (SELECT DISTINCT user_pseudo_id, event_timestamp_kst, event_name FROM web_event_params),
u AS (SELECT DISTINCT user_pseudo_id FROM web_event_params), n AS (SELECT DISTINCT event_name FROM web_event_params),
c AS (SELECT user_pseudo_id, event_name, count(*) AS events FROM e GROUP BY ALL)
SELECT u.user_pseudo_id, n.event_name, coalesce(c.events, 0)::BIGINT AS events
FROM u CROSS JOIN n LEFT JOIN c ON c.user_pseudo_id = u.user_pseudo_id AND c.event_name = n.event_name
"""

PAGE_REACH_SQL = """
WITH v AS (SELECT DISTINCT user_pseudo_id, event_timestamp_kst, event_name, string_value AS page_title
           FROM web_event_params WHERE event_name = 'page_view' AND key = 'page_title' AND string_value IS NOT NULL)
SELECT page_title, count(*) AS views, count(DISTINCT user_pseudo_id) AS viewers FROM v GROUP BY page_title
"""

PAGE_ENGAGEMENT_SQL = """
WITH v AS (SELECT DISTINCT user_pseudo_id, event_timestamp_kst, event_name, string_value AS page_title
           FROM web_event_params WHERE event_name IN ('page_view', 'scroll', 'user_engagement')
           AND key = 'page_title' AND string_value IS NOT NULL),
c AS (SELECT page_title, count_if(event_name = 'page_view') AS views, count_if(event_name = 'scroll') AS scrolls,
             count_if(event_name = 'user_engagement') AS engagements FROM v GROUP BY page_title)
SELECT page_title, views, scrolls, engagements,
       CASE WHEN views = 0 THEN NULL ELSE round_even((scrolls::DOUBLE * 100.0 / views::DOUBLE) * 10.0, 0) / 10.0 END
         AS scroll_rate,
       CASE WHEN views = 0 THEN NULL ELSE round_even((engagements::DOUBLE * 100.0 / views::DOUBLE) * 10.0, 0) / 10.0 END
         AS engagement_rate
FROM c
"""

CLICK_DOMAIN_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT user_pseudo_id, event_timestamp_kst, event_name, string_value AS link_domain
           FROM web_event_params WHERE event_name = 'click' AND key = 'link_domain' AND string_value IS NOT NULL)
SELECT link_domain, count(DISTINCT """ + _EVENT_ID + """) AS clicks, count(DISTINCT user_pseudo_id) AS users
FROM c GROUP BY link_domain
"""

SESSION_SUMMARY_SQL = """
WITH e AS (SELECT user_pseudo_id, event_timestamp_kst, event_name,
                  min(CASE WHEN key = 'ga_session_id' THEN int_value END) AS session_id,
                  bool_or(key = 'session_engaged' AND int_value = 1) AS engaged
           FROM web_event_params GROUP BY ALL),
s AS (SELECT *, """ + _TS + """ AS ts FROM e WHERE session_id IS NOT NULL)
SELECT user_pseudo_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS seconds, count(*) AS events,
       count_if(event_name = 'page_view') AS page_views, coalesce(bool_or(engaged), false) AS engaged
FROM s GROUP BY user_pseudo_id, session_id
"""

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS \"column\", '{t}' AS type, count(*) AS rows, count({c}) AS non_null, "
    f"count(*) - count({c}) AS nulls FROM web_event_params"
    for i, (c, t) in enumerate([
        ("event_date_kst", "string"), ("user_pseudo_id", "string"), ("event_timestamp_kst", "string"),
        ("user_first_touch_timestamp_kst", "string"), ("event_name", "string"), ("key", "string"),
        ("string_value", "string"), ("int_value", "bigint"), ("geo_continent", "string"),
        ("geo_country", "string"), ("traffic_source_medium", "string"), ("traffic_source", "string"),
    ])
)

EVENT_KEY_CATALOGUE_SQL = """
SELECT event_name, list_sort(list(DISTINCT key)) AS keys, count(DISTINCT key)::INT AS n_keys
FROM web_event_params GROUP BY event_name
"""

ENGAGEMENT_TIME_BOX_SQL = """
WITH e AS (SELECT user_pseudo_id, event_timestamp_kst, event_name,
                  min(CASE WHEN key = 'engagement_time_msec' THEN int_value END) AS v,
                  min(CASE WHEN key = 'page_title' THEN string_value END) AS page_title
           FROM web_event_params WHERE event_name = 'user_engagement' GROUP BY ALL),
x AS (SELECT page_title, v::DOUBLE AS v FROM e WHERE v IS NOT NULL AND page_title IS NOT NULL),
q AS (SELECT page_title, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
             quantile_cont(v, 0.75) AS q3 FROM x GROUP BY page_title)
SELECT q.page_title, q.n, q.q1, q.med AS median, q.q3,
       min(CASE WHEN x.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN x.v END) AS low_whisker,
       max(CASE WHEN x.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN x.v END) AS high_whisker,
       count_if(x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN x USING (page_title) GROUP BY q.page_title, q.n, q.q1, q.med, q.q3
"""

CLICK_TO_VIEW_LATENCY_SQL = """
WITH e AS (SELECT DISTINCT user_pseudo_id, event_name, """ + _TS + """ AS ts FROM web_event_params
           WHERE event_name IN ('click', 'page_view')),
c AS (SELECT user_pseudo_id, ts FROM e WHERE event_name = 'click' AND ts IS NOT NULL),
v AS (SELECT user_pseudo_id, ts AS vts FROM e WHERE event_name = 'page_view' AND ts IS NOT NULL),
l AS (SELECT (epoch_us(v.vts) - epoch_us(c.ts)) / 1000000.0 AS lat
      FROM c ASOF JOIN v ON c.user_pseudo_id = v.user_pseudo_id AND c.ts < v.vts),
q AS (SELECT count(*) AS n, quantile_cont(lat, 0.25) AS q1, quantile_cont(lat, 0.5) AS med,
             quantile_cont(lat, 0.75) AS q3 FROM l)
SELECT q.n AS clicks, q.q1, q.med AS median, q.q3,
       min(CASE WHEN l.lat >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.lat END) AS low_whisker,
       max(CASE WHEN l.lat <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.lat END) AS high_whisker,
       count_if(l.lat < q.q1 - 1.5 * (q.q3 - q.q1) OR l.lat > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q CROSS JOIN l GROUP BY q.n, q.q1, q.med, q.q3
"""

USER_SCROLL_HISTOGRAM_SQL = """
WITH e AS (SELECT DISTINCT user_pseudo_id, event_timestamp_kst FROM web_event_params WHERE event_name = 'scroll'),
c AS (SELECT user_pseudo_id, count(*)::DOUBLE AS c FROM e GROUP BY user_pseudo_id),
s AS (SELECT min(c) AS a, max(c) AS b FROM c),
b AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi FROM s),
edges AS (SELECT i, CASE WHEN i = 20 THEN hi ELSE i * ((hi - lo) / 20.0) + lo END AS edge FROM b, range(0, 21) r(i)),
binned AS (SELECT (SELECT count(*) FROM edges WHERE i BETWEEN 1 AND 19 AND c.c >= edge) AS bin FROM c)
SELECT l.i::INT AS bin, l.edge AS lo, h.edge AS hi, (SELECT count(*) FROM binned WHERE binned.bin = l.i) AS users
FROM edges l JOIN edges h ON h.i = l.i + 1
"""

_ISO = "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\.\\d{6}'"

WEB_EVENTS_SQL = """
WITH r AS (SELECT * FROM web_event_params
           WHERE regexp_full_match(event_timestamp_kst, """ + _ISO + """) AND """ + _TS + """ IS NOT NULL
             AND regexp_full_match(user_first_touch_timestamp_kst, """ + _ISO + """)
             AND try_strptime(user_first_touch_timestamp_kst, '%Y-%m-%d %H:%M:%S.%f') IS NOT NULL
             AND regexp_full_match(event_date_kst, '\\d{4}-\\d{2}-\\d{2}')
             AND try_strptime(event_date_kst, '%Y-%m-%d') IS NOT NULL),
k AS (SELECT user_pseudo_id, event_timestamp_kst, event_name, key,
             min(coalesce(string_value, int_value::VARCHAR)) AS value FROM r GROUP BY ALL),
p AS (SELECT user_pseudo_id, event_timestamp_kst, event_name, map_from_entries(list({'k': key, 'v': value})) AS params
      FROM k GROUP BY ALL),
e AS (SELECT user_pseudo_id, event_timestamp_kst, event_name, min(event_date_kst) AS d,
             min(user_first_touch_timestamp_kst) AS f, min(geo_continent) AS geo_continent,
             min(geo_country) AS geo_country, min(traffic_source_medium) AS traffic_source_medium,
             min(traffic_source) AS traffic_source FROM r GROUP BY ALL)
SELECT e.user_pseudo_id, strptime(e.event_timestamp_kst, '%Y-%m-%d %H:%M:%S.%f') AS event_ts,
       strptime(e.d, '%Y-%m-%d')::DATE AS event_date, e.event_name,
       strptime(e.f, '%Y-%m-%d %H:%M:%S.%f') AS first_touch_ts, p.params,
       e.geo_continent, e.geo_country, e.traffic_source_medium, e.traffic_source
FROM e JOIN p USING (user_pseudo_id, event_timestamp_kst, event_name)
"""

PAGE_FLOW_SQL = """
WITH e AS (SELECT user_pseudo_id AS u, event_timestamp_kst AS t, min(string_value) AS title FROM web_event_params
           WHERE event_name = 'page_view' AND key = 'page_title' AND string_value IS NOT NULL GROUP BY ALL),
m AS (SELECT u, title AS from_title, lead(title) OVER (PARTITION BY u ORDER BY t) AS to_title FROM e)
SELECT from_title, to_title, count(*) AS moves, count(DISTINCT u) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_title) AS share
FROM m WHERE to_title IS NOT NULL GROUP BY from_title, to_title
"""

VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_pseudo_id AS u, event_date_kst::DATE AS d FROM web_event_params),
f AS (SELECT u, min(d) AS first_day FROM a GROUP BY u),
c AS (SELECT first_day, count(*) AS cohort FROM f GROUP BY first_day)
SELECT first_day, (d - first_day)::INT AS days_later, count(*) AS visitors, cohort, count(*) / cohort AS retention
FROM a JOIN f USING (u) JOIN c USING (first_day) GROUP BY first_day, days_later, cohort
"""
