"""Explicit schemas of the raw input tables.

Readers never infer types: a drifting upstream file fails loudly at the scan
instead of silently changing a column's type half way through a job.
"""

from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MOVIES = _schema(("movie_id", _L), ("title", _S), ("genres", _S))

RATINGS = _schema(("user_id", _L), ("movie_id", _L), ("rating", _D), ("rated_epoch", _L))

MANUAL_RATINGS = _schema(("user_id", _L), ("movie_id", _L), ("rating", _D), ("rated_at", _S))

SHOP_ORDERS = _schema(
    ("order_id", _S), ("order_date", _S), ("customer_name", _S), ("state", _S), ("city", _S)
)

ORDER_DETAILS = _schema(
    ("order_id", _S), ("amount", _L), ("profit", _S), ("quantity", _L),
    ("category", _S), ("sub_category", _S),
)

WEB_EVENT_PARAMS = _schema(
    ("event_date_kst", _S), ("user_pseudo_id", _S), ("event_timestamp_kst", _S),
    ("user_first_touch_timestamp_kst", _S), ("event_name", _S), ("key", _S),
    ("string_value", _S), ("int_value", _L), ("geo_continent", _S), ("geo_country", _S),
    ("traffic_source_medium", _S), ("traffic_source", _S),
)

BILLS = _schema(
    ("total_bill", _D), ("tip", _D), ("sex", _S), ("smoker", _S), ("day", _S), ("time", _S),
    ("size", _L),
)

ROSTERS = _schema(
    ("team", _S), ("player_no", _L), ("player_name", _S), ("shirt_name", _S), ("position", _S),
    ("hand", _S), ("height", _D), ("highest_reach_spike", _D), ("highest_reach_block", _D),
    ("date_of_birth", T.DateType()),
)

RALLY_PLAYS = _schema(
    ("match_id", _L), ("set_no", _L), ("rally", _L), ("point_team", _S), ("action_team", _S),
    ("player_no", _L), ("action", _S), ("point_error", _S),
)

AIR_QUALITY = _schema(
    ("date_utc", T.TimestampType()), ("location", _S), ("parameter", _S), ("value", _D),
    ("unit", _S),
)

DIGIT_IMAGES = _schema(
    ("image_id", _L), ("label", _L), ("pixels", T.ArrayType(T.ShortType(), True))
)

POINTS = _schema(("id", _L), ("dataset", _S), ("x", _D), ("y", _D))

#: Table name -> schema, for :func:`tessera.sources.tables.read_table`.
RAW_TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "manual_ratings": MANUAL_RATINGS,
    "shop_orders": SHOP_ORDERS,
    "order_details": ORDER_DETAILS,
    "web_event_params": WEB_EVENT_PARAMS,
    "bills": BILLS,
    "rosters": ROSTERS,
    "rally_plays": RALLY_PLAYS,
    "air_quality": AIR_QUALITY,
    "digit_images": DIGIT_IMAGES,
    "points": POINTS,
}
