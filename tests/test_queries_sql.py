"""Every job that has an expected-result SQL statement, compared with DuckDB.

Run on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys (``odd`` beside the scale folders, when present).
"""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from tessera.plans import air, bills, movies, points, ratings, recommend, shop, volleyball, web

TABLES = ["movies", "ratings", "manual_ratings", "shop_orders", "order_details", "web_event_params", "bills",
          "rosters", "rally_plays", "air_quality", "digit_images", "points"]

CASES = {
    "bills_day_time_pivot": (bills.day_time_pivot, bills.DAY_TIME_PIVOT_SQL),
    "tip_per_guest": (bills.tip_per_guest, bills.TIP_PER_GUEST_SQL),
    "best_day_by_tips": (bills.best_day_by_tips, bills.BEST_DAY_BY_TIPS_SQL),
    "tip_rate_by_group": (bills.tip_rate_by_group, bills.TIP_RATE_BY_GROUP_SQL),
    "bill_dummies": (bills.bill_dummies, bills.BILL_DUMMIES_SQL),
    "bill_histogram": (bills.bill_histogram, bills.BILL_HISTOGRAM_SQL),
    "bill_tip_grid": (bills.bill_tip_grid, bills.BILL_TIP_GRID_SQL),
    "tip_mean_interval": (bills.tip_mean_interval, bills.TIP_MEAN_INTERVAL_SQL),
    "describe_numeric": (bills.describe_bills, bills.DESCRIBE_BILLS_SQL),
    "describe_bills_by_day": (bills.describe_bills_by_day, bills.DESCRIBE_BILLS_BY_DAY_SQL),
    "bill_median_by_day": (bills.bill_median_by_day, bills.BILL_MEDIAN_BY_DAY_SQL),
    "bill_correlation_matrix": (bills.bill_correlation_matrix, bills.BILL_CORRELATION_SQL),
    "bill_size_bands": (bills.bill_size_bands, bills.BILL_SIZE_BANDS_SQL),
    "group_summary": (points.group_summary, points.GROUP_SUMMARY_SQL),
    "release_year_counts": (movies.release_year_counts, movies.RELEASE_YEAR_COUNTS_SQL),
    "movie_catalogue_build": (movies.movie_catalogue_build, movies.CLEAN_CATALOGUE_SQL),
    "catalogue_csv_export": (movies.catalogue_csv_export, movies.CLEAN_CATALOGUE_SQL),
    "genre_vocabulary": (movies.genre_vocabulary, movies.GENRE_VOCABULARY_SQL),
    "seeded_sample": (movies.seeded_catalogue_sample, movies.SEEDED_SAMPLE_SQL),
    "title_tokens": (movies.title_tokens, movies.TITLE_TOKENS_SQL),
    "multi_hot_genres": (movies.multi_hot_genres, movies.MULTI_HOT_GENRES_SQL),
    "genre_correlation": (movies.genre_correlation, movies.GENRE_CORRELATION_SQL),
    "rating_value_counts": (ratings.rating_value_counts, ratings.RATING_VALUE_COUNTS_SQL),
    "ratings_ingest": (ratings.ratings_ingest, ratings.RATINGS_INGEST_SQL),
    "latest_ratings_merge": (ratings.latest_ratings_merge, ratings.LATEST_RATINGS_SQL),
    "popular_movies": (ratings.popular_movies, ratings.POPULAR_MOVIES_SQL),
    "ratings_activity_profile": (ratings.ratings_activity_profile, ratings.ACTIVITY_PROFILE_SQL),
    "rater_drilldown": (ratings.rater_drilldown, ratings.RATER_DRILLDOWN_SQL),
    "ratings_per_user_density": (ratings.ratings_per_user_density, ratings.RATINGS_PER_USER_DENSITY_SQL),
    "rating_split": (recommend.rating_split, recommend.RATING_SPLIT_SQL),
    "cold_start_counts": (recommend.cold_start_counts, recommend.COLD_START_COUNTS_SQL),
    "baseline_predictions": (recommend.baseline_predictions, recommend.BASELINE_PREDICTIONS_SQL),
    "rating_dispersion": (recommend.rating_dispersion, recommend.RATING_DISPERSION_SQL),
    "baseline_predictor_eval": (recommend.baseline_predictor_eval, recommend.BASELINE_PREDICTOR_EVAL_SQL),
    "user_genre_profile": (recommend.user_genre_profile, recommend.USER_GENRE_PROFILE_SQL),
    "content_based_predictions": (recommend.content_based_predictions, recommend.CONTENT_BASED_PREDICTIONS_SQL),
    "content_based_eval": (recommend.content_based_eval, recommend.CONTENT_BASED_EVAL_SQL),
    "explain_prediction": (recommend.explain_prediction, recommend.EXPLAIN_PREDICTION_SQL),
    "recommend_titles": (recommend.recommend_titles, recommend.RECOMMEND_TITLES_SQL),
    "predictor_cross_validation": (recommend.predictor_cross_validation, recommend.CROSS_VALIDATION_SQL),
    "page_flow": (web.page_flow, web.PAGE_FLOW_SQL),
    "visitor_retention": (web.visitor_retention, web.VISITOR_RETENTION_SQL),
    "bought_together": (shop.bought_together, shop.BOUGHT_TOGETHER_SQL),
    "match_scoreboard": (volleyball.match_scoreboard, volleyball.MATCH_SCOREBOARD_SQL),
    "ratings_time_of_day": (ratings.ratings_time_of_day, ratings.RATINGS_TIME_OF_DAY_SQL),
    "order_values_report": (shop.order_values, shop.ORDER_VALUES_SQL),
    "shop_ingest": (shop.shop_ingest, shop.SALES_TABLE_SQL),
    "profit_amount_correlation": (shop.profit_amount_correlation, shop.PROFIT_AMOUNT_CORRELATION_SQL),
    "category_revenue_summary": (shop.category_revenue_summary, shop.CATEGORY_REVENUE_SQL),
    "order_value_zscores": (shop.order_value_zscores, shop.ORDER_VALUE_ZSCORES_SQL),
    "monthly_category_mix": (shop.monthly_category_mix, shop.MONTHLY_CATEGORY_MIX_SQL),
    "monthly_distinct_customers": (shop.monthly_distinct_customers, shop.MONTHLY_DISTINCT_CUSTOMERS_SQL),
    "monthly_amount_month_end": (shop.monthly_amount_month_end, shop.MONTHLY_AMOUNT_MONTH_END_SQL),
    "top_customers_in_year": (shop.top_customers_in_year, shop.TOP_CUSTOMERS_2018_SQL),
    "customer_year_sets": (shop.customer_year_sets, shop.CUSTOMER_YEAR_SETS_SQL),
    "customer_name_variants": (shop.customer_name_variants, shop.CUSTOMER_NAME_VARIANTS_SQL),
    "order_quantity_arrays": (shop.order_quantity_arrays, shop.ORDER_QUANTITY_ARRAYS_SQL),
    "customers_both_years": (shop.customers_both_years, shop.CUSTOMERS_BOTH_YEARS_SQL),
    "customers_either_year": (shop.customers_either_year, shop.CUSTOMERS_EITHER_YEAR_SQL),
    "customers_lost_after_2018": (shop.customers_lost_after_2018, shop.CUSTOMERS_LOST_AFTER_2018_SQL),
    "distinct_counts": (shop.distinct_counts_report, shop.DISTINCT_COUNTS_SQL),
    "describe_non_numeric": (shop.describe_orders_text, shop.DESCRIBE_ORDERS_TEXT_SQL),
    "roster_position_counts": (volleyball.roster_position_counts, volleyball.ROSTER_POSITION_COUNTS_SQL),
    "tallest_players": (volleyball.tallest_players, volleyball.TALLEST_PLAYERS_SQL),
    "scorer_leaderboard": (volleyball.scorer_leaderboard, volleyball.SCORER_LEADERBOARD_SQL),
    "action_success_rate": (volleyball.action_success_rate, volleyball.ACTION_SUCCESS_RATE_SQL),
    "top_scorer_per_team": (volleyball.top_scorer_per_team, volleyball.TOP_SCORER_PER_TEAM_SQL),
    "set_results": (volleyball.set_results, volleyball.SET_RESULTS_SQL),
    "air_quality_daily": (air.air_quality_daily, air.AIR_QUALITY_DAILY_SQL),
    "air_quality_coverage": (air.air_quality_coverage, air.AIR_QUALITY_COVERAGE_SQL),
    "air_quality_monthly": (air.air_quality_monthly, air.AIR_QUALITY_MONTHLY_SQL),
    "web_events_ingest": (web.web_events_ingest, web.WEB_EVENTS_SQL),
    "daily_active_users": (web.daily_active_users, web.DAILY_ACTIVE_USERS_SQL),
    "event_date_coverage": (web.event_date_coverage, web.EVENT_DATE_COVERAGE_SQL),
    "event_name_share": (web.event_name_share, web.EVENT_NAME_SHARE_SQL),
    "hourly_event_counts": (web.hourly_event_counts, web.HOURLY_CLICK_COUNTS_SQL),
    "user_event_pivot": (web.user_event_pivot, web.USER_EVENT_PIVOT_SQL),
    "page_reach": (web.page_reach, web.PAGE_REACH_SQL),
    "page_engagement": (web.page_engagement, web.PAGE_ENGAGEMENT_SQL),
    "click_domain_counts": (web.click_domain_counts, web.CLICK_DOMAIN_COUNTS_SQL),
    "session_summary": (web.session_summary, web.SESSION_SUMMARY_SQL),
    "engagement_time_box_summary": (web.engagement_time_box_summary, web.ENGAGEMENT_TIME_BOX_SQL),
    "click_to_view_latency": (web.click_to_view_latency, web.CLICK_TO_VIEW_LATENCY_SQL),
    "user_activity_distribution": (web.user_activity_distribution, web.USER_SCROLL_HISTOGRAM_SQL),
    "table_profile": (web.table_profile_report, web.TABLE_PROFILE_SQL),
    "event_key_catalogue": (web.event_key_catalogue, web.EVENT_KEY_CATALOGUE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        folder = f"{os.path.dirname(data_root)}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} folder")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, folder).collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)
