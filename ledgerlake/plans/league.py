"""Football league table from landed match lines (``home<TAB>X-Y<TAB>away``).

Each match is turned into two team rows (home and away) with ``inline``, and
the table is one aggregate per team; positions rank the small per-team table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.feeds import as_int, feed_lines, split_records
from ..sources.files import sequence_to_records


def matches(spark: SparkSession, source: str) -> DataFrame:
    """Match lines parsed to home, away and goals; unparseable lines are dropped."""
    rows = split_records(feed_lines(spark, source, "matches"), "\t", ("home", "score", "away"),
                         strip_line=True)
    goals = F.split(F.col("score"), "-", -1)
    return (rows.select("line_id", F.trim("home").alias("home"), F.trim("away").alias("away"),
                        as_int(F.try_element_at(goals, F.lit(1))).alias("home_goals"),
                        as_int(F.try_element_at(goals, F.lit(2))).alias("away_goals"))
            .where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
                   & F.col("home").isNotNull() & F.col("away").isNotNull()))


def team_results(spark: SparkSession, source: str, win: int = 3, draw: int = 1) -> DataFrame:
    """Per team: played, goals for and against, wins, draws, losses and points."""
    m = matches(spark, source)
    sides = F.array(
        F.struct(F.col("home").alias("team"), F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga")),
        F.struct(F.col("away").alias("team"), F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga")))
    rows = m.select(F.inline(sides))
    table = rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"), F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"))
    return table.withColumn("points", (F.col("wins") * win + F.col("draws") * draw).cast("bigint"))


def league_table(spark: SparkSession, source: str, win: int = 3, draw: int = 1) -> DataFrame:
    """League table with positions by points (ties ordered by team name)."""
    table = team_results(spark, source, win, draw)
    order = Window.orderBy(F.desc("points"), F.asc("team"))
    return table.withColumn("position", F.row_number().over(order).cast("int"))


def league_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Teams that scored the most and that conceded the most goals."""
    table = team_results(spark, source)
    most_for = table.agg(F.max("goals_for")).scalar()
    most_against = table.agg(F.max("goals_against")).scalar()
    scored = table.where(F.col("goals_for") == most_for).select(
        F.lit("most_scored").alias("measure"), "team", F.col("goals_for").alias("goals"))
    conceded = table.where(F.col("goals_against") == most_against).select(
        F.lit("most_conceded").alias("measure"), "team", F.col("goals_against").alias("goals"))
    return scored.unionByName(conceded)


def match_sheets(spark: SparkSession, source: str, matches_per_sheet: int = 8) -> DataFrame:
    """The landed match lines as printed sheets: so many matches each, in file order; the last sheet of a file may have fewer."""
    lines = feed_lines(spark, source, "matches").select("file_name", (F.col("line_no") - 1).alias("place"), F.trim("line").alias("match"))
    fields = [f"match_{i}" for i in range(1, matches_per_sheet + 1)]
    return sequence_to_records(lines, "place", "match", fields, ["file_name"]).withColumn("sheet", F.col("record") + 1).select("file_name", "sheet", *fields)


MATCH_SHEETS_SQL = ("SELECT file_name, (line_no - 1) // 8 + 1 AS sheet, "
                    + ", ".join(f"max(trim(line)) FILTER (WHERE (line_no - 1) % 8 = {i}) AS match_{i + 1}" for i in range(8))
                    + " FROM text_feeds WHERE feed = 'matches' GROUP BY 1, 2")

LEAGUE_LEADERS_SQL = """
WITH m AS (SELECT string_split(trim(line), chr(9)) AS f FROM text_feeds WHERE feed = 'matches'),
p AS (SELECT trim(f[1]) AS home, trim(f[3]) AS away,
             CASE WHEN regexp_full_match(trim(split_part(f[2], '-', 1)), '[+-]?[0-9]+') THEN TRY_CAST(trim(split_part(f[2], '-', 1)) AS INTEGER) END AS hg,
             CASE WHEN regexp_full_match(trim(split_part(f[2], '-', 2)), '[+-]?[0-9]+') THEN TRY_CAST(trim(split_part(f[2], '-', 2)) AS INTEGER) END AS ag
      FROM m),
k AS (SELECT * FROM p WHERE hg IS NOT NULL AND ag IS NOT NULL AND home IS NOT NULL AND away IS NOT NULL),
s AS (SELECT home AS team, hg AS gf, ag AS ga FROM k UNION ALL SELECT away, ag, hg FROM k),
t AS (SELECT team, sum(gf) AS goals_for, sum(ga) AS goals_against FROM s GROUP BY team)
SELECT 'most_scored' AS measure, team, CAST(goals_for AS BIGINT) AS goals FROM t WHERE goals_for = (SELECT max(goals_for) FROM t)
UNION ALL
SELECT 'most_conceded', team, CAST(goals_against AS BIGINT) FROM t WHERE goals_against = (SELECT max(goals_against) FROM t)"""
