"""Volleyball match jobs: set results, roster counts, scorers and success rates.

``rally_plays`` has one row per rally (repeated rows are copies) naming the
team that scored, the team whose action decided the rally, the player and
the action; ``rosters`` lists each team's players and staff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import pad_start
from tessera.operators.aggregate import best_per_group, rows_at_extreme, success_rate
from tessera.sources.tables import read_table

RALLY_KEY = ["match_id", "set_no", "rally"]


def rallies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rally rows."""
    return read_table(spark, base_dir, "rally_plays").dropDuplicates()


def rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rosters")


def player_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """One name per (team, player_no): the smallest when a roster lists several."""
    return rosters(spark, base_dir).where(F.col("player_no").isNotNull()).groupBy("team", "player_no").agg(
        F.min("player_name").alias("player_name")
    )


def set_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points, sets won and sets played per (match, team).

    A set is won by the team with strictly the most points in it.  Points are
    counted per (match, set, team) first; the set leader is then found with a
    window over each (match, set), which holds only the teams of that set.
    """
    r = rallies(spark, base_dir)
    teams = r.select("match_id", F.col("point_team").alias("team")).unionByName(
        r.select("match_id", F.col("action_team").alias("team"))
    ).distinct()
    # Distinct rally rows: rows sharing (match, set, rally) are copies, so each
    # remaining row is one rally.
    set_points = r.groupBy("match_id", "set_no", F.col("point_team").alias("team")).agg(
        F.count(F.lit(1)).alias("pts")
    )
    in_set = Window.partitionBy("match_id", "set_no")
    ranked = set_points.withColumn("top", F.max("pts").over(in_set)).withColumn(
        "leaders", F.sum((F.col("pts") == F.col("top")).cast("int")).over(in_set)
    )
    per_team = ranked.groupBy("match_id", "team").agg(
        F.sum("pts").alias("points"),
        F.count_if((F.col("pts") == F.col("top")) & (F.col("leaders") == 1)).alias("sets_won"),
    )
    played = r.groupBy("match_id").agg(F.count_distinct("set_no").alias("sets_played"))
    return teams.join(per_team, ["match_id", "team"], "left").join(played, "match_id", "left").select(
        "match_id", "team",
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("sets_won", F.lit(0)).cast("long").alias("sets_won"),
        F.col("sets_played").cast("long"),
    )


def match_scoreboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running score and winning streak after every rally, as seen by the team that won it."""
    in_set = ["match_id", "set_no"]
    won = F.row_number().over(Window.partitionBy(*in_set, "team").orderBy("rally"))
    played = F.row_number().over(Window.partitionBy(*in_set).orderBy("rally"))
    r = rallies(spark, base_dir).groupBy(*in_set, "rally").agg(F.min("point_team").alias("team"))
    r = r.withColumn("points", won.cast("long")).withColumn("other_points", played.cast("long") - F.col("points"))
    # The others' points stand still while a team keeps winning.
    streak = F.row_number().over(Window.partitionBy(*in_set, "team", "other_points").orderBy("rally"))
    score = F.concat(pad_start("points", 2), F.lit(":"), pad_start("other_points", 2))
    return r.select(*in_set, "rally", "team", "points", "other_points", score.alias("score"), streak.cast("long").alias("streak"))


def roster_position_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and distinct numbered players per (team, position)."""
    return rosters(spark, base_dir).groupBy("team", "position").agg(
        F.count(F.lit(1)).alias("people"), F.count_distinct("player_no").alias("players")
    )


def _scoring(spark, base_dir):
    return rallies(spark, base_dir).where((F.col("point_error") == "point") & F.col("player_no").isNotNull())


def scorer_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct scoring rallies per (action, team, player), named from the rosters."""
    counts = _scoring(spark, base_dir).groupBy("action", "action_team", "player_no").agg(
        F.count_distinct(*RALLY_KEY).alias("rallies")
    )
    names = player_names(spark, base_dir).withColumnRenamed("team", "action_team")
    return counts.join(names, ["action_team", "player_no"], "left").select(
        "action", "action_team", "player_no", "player_name", "rallies"
    )


def action_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts, points won and success percentage per (team, player, action).

    Attempts are rallies decided by the actor's action, whether it scored or
    erred, so errors count against the acting team, not the scoring one.
    """
    r = rallies(spark, base_dir).where(F.col("player_no").isNotNull())
    return success_rate(r, ["action_team", "player_no", "action"], F.col("point_error") == "point")


def top_scorer_per_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's player with the most scoring rallies (ties: smaller number)."""
    counts = _scoring(spark, base_dir).groupBy(F.col("action_team").alias("team"), "player_no").agg(
        F.count_distinct(*RALLY_KEY).alias("points")
    )
    best = best_per_group(counts, ["team"], "points", ["player_no"])
    return best.join(player_names(spark, base_dir), ["team", "player_no"], "left").select(
        "team", "player_no", "player_name", "points"
    )


def tallest_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every roster row at the greatest height, ties kept."""
    return rows_at_extreme(rosters(spark, base_dir), "height", "max").select(
        "team", "player_no", "player_name", "height"
    )


# ------------------------------------------------------- expected-result SQL
# DuckDB statements of the same results over views named after the tables.

_RALLY_ID = "match_id::VARCHAR || ':' || set_no::VARCHAR || ':' || rally::VARCHAR"

ROSTER_POSITION_COUNTS_SQL = """
SELECT team, position, count(*) AS people, count(DISTINCT player_no) AS players FROM rosters GROUP BY team, position
"""

TALLEST_PLAYERS_SQL = """
SELECT team, player_no, player_name, height FROM rosters WHERE height = (SELECT max(height) FROM rosters)
"""

_NAMES_CTE = "n AS (SELECT team, player_no, min(player_name) AS player_name FROM rosters WHERE player_no IS NOT NULL GROUP BY ALL)"

SCORER_LEADERBOARD_SQL = """
WITH r AS (SELECT DISTINCT * FROM rally_plays),
c AS (SELECT action, action_team, player_no, count(DISTINCT """ + _RALLY_ID + """) AS rallies
      FROM r WHERE point_error = 'point' AND player_no IS NOT NULL GROUP BY ALL),
""" + _NAMES_CTE + """
SELECT c.action, c.action_team, c.player_no, n.player_name, c.rallies
FROM c LEFT JOIN n ON n.team = c.action_team AND n.player_no = c.player_no
"""

ACTION_SUCCESS_RATE_SQL = """
WITH r AS (SELECT DISTINCT * FROM rally_plays WHERE player_no IS NOT NULL)
SELECT action_team, player_no, action, count(*) AS attempts, count_if(point_error = 'point') AS successes,
       count_if(point_error = 'point') * 100.0 / count(*) AS rate
FROM r GROUP BY action_team, player_no, action
"""

TOP_SCORER_PER_TEAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM rally_plays),
c AS (SELECT action_team AS team, player_no, count(DISTINCT """ + _RALLY_ID + """) AS points
      FROM r WHERE point_error = 'point' AND player_no IS NOT NULL GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY points DESC, player_no) AS k FROM c),
""" + _NAMES_CTE + """
SELECT b.team, b.player_no, n.player_name, b.points FROM b LEFT JOIN n USING (team, player_no) WHERE b.k = 1
"""

SET_RESULTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rally_plays),
teams AS (SELECT DISTINCT match_id, point_team AS team FROM r UNION SELECT DISTINCT match_id, action_team FROM r),
sp AS (SELECT match_id, set_no, point_team AS team, count(DISTINCT rally) AS pts FROM r GROUP BY ALL),
win AS (SELECT s.match_id, s.team FROM sp s
        WHERE s.pts > coalesce((SELECT max(o.pts) FROM sp o WHERE o.match_id = s.match_id AND o.set_no = s.set_no
                                AND o.team <> s.team), 0)),
p AS (SELECT match_id, team, sum(pts) AS points FROM sp GROUP BY ALL),
w AS (SELECT match_id, team, count(*) AS sets_won FROM win GROUP BY ALL),
pl AS (SELECT match_id, count(DISTINCT set_no) AS sets_played FROM r GROUP BY ALL)
SELECT t.match_id, t.team, coalesce(p.points, 0)::BIGINT AS points, coalesce(w.sets_won, 0)::BIGINT AS sets_won,
       pl.sets_played::BIGINT AS sets_played
FROM teams t LEFT JOIN p USING (match_id, team) LEFT JOIN w USING (match_id, team) LEFT JOIN pl USING (match_id)
"""

MATCH_SCOREBOARD_SQL = """
WITH r AS (SELECT DISTINCT match_id, set_no, rally, point_team AS team FROM rally_plays),
p AS (SELECT *, count(*) OVER (PARTITION BY match_id, set_no, team ORDER BY rally) AS points,
             count(*) OVER (PARTITION BY match_id, set_no ORDER BY rally) AS played,
             CASE WHEN lag(team) OVER (PARTITION BY match_id, set_no ORDER BY rally) = team THEN 0 ELSE 1 END AS turned FROM r),
q AS (SELECT *, sum(turned) OVER (PARTITION BY match_id, set_no ORDER BY rally) AS run FROM p)
SELECT match_id, set_no, rally, team, points, played - points AS other_points,
       CASE WHEN points < 10 THEN '0' ELSE '' END || points || ':' || CASE WHEN played - points < 10 THEN '0' ELSE '' END || (played - points) AS score,
       count(*) OVER (PARTITION BY match_id, set_no, run ORDER BY rally) AS streak
FROM q
"""
