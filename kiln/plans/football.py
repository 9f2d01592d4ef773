"""International football matches: team names resolved to club grounds by fuzzy matching, then
projected, drawn and rasterised as routes on a map.

Inputs: `matches` (one row per match, team names as the source wrote them)
and `stadiums` (a fixed list of club grounds, 612 rows, never growing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import geo, matching
from kiln.sources.tables import read_table
from kiln.sources.workspace import run_dir


def country_code(country: Column) -> Column:
    """The match list's country code: first three letters of the country name, upper case."""
    return F.upper(F.substring(country, 1, 3))


def team_sides(matches: DataFrame) -> DataFrame:
    """(name, code) of both sides of every match, stacked."""
    home = matches.select(F.col("home").alias("name"), F.col("hcountry").alias("code"))
    away = matches.select(F.col("visitor").alias("name"), F.col("vcountry").alias("code"))
    return home.unionByName(away)


def football_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_sides(read_table(spark, data_dir, "matches")).distinct()


def football_team_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each written team name with its most similar club (similarity > 0.6) and the club's coordinates."""
    names = team_sides(read_table(spark, data_dir, "matches")).select("name")
    stadiums = read_table(spark, data_dir, "stadiums")
    return matching.best_match(names, "name", stadiums, "team", "stadium", "latitude", "longitude", threshold=0.6)


def football_blocked_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each country block, every club whose name is similar above 0.5 to a (name, code) of the match list."""
    pairs = team_sides(read_table(spark, data_dir, "matches"))
    stadiums = read_table(spark, data_dir, "stadiums")
    return matching.blocked_matches(pairs, "name", "code", stadiums, country_code(F.col("country")), "team", "stadium", 0.5)


def located_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name-to-club result, computed once and stored, so that every later use reads it back."""
    folder = run_dir(spark, "football_name_matches")
    football_team_matching(spark, data_dir).write.parquet(folder)
    return spark.read.parquet(folder)


def resolved_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches with the coordinates of both ends (NULL when a name has no located club)."""
    m = read_table(spark, data_dir, "matches")
    places = located_names(spark, data_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    home = places.select(F.col("name").alias("home"), F.col("latitude").alias("home_lat"), F.col("longitude").alias("home_lon"))
    away = places.select(F.col("name").alias("visitor"), F.col("latitude").alias("visitor_lat"), F.col("longitude").alias("visitor_lon"))
    return m.join(home, "home", "left").join(away, "visitor", "left")


def football_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of matches, unresolved home ends, unresolved visitor ends and complete matches.

    The resolved pairs are written as CSV.
    """
    r = resolved_matches(spark, data_dir)
    folder = run_dir(spark, "football_resolved_pairs")
    r.select("match_id", "home", "visitor", "home_lat", "home_lon", "visitor_lat", "visitor_lon").write.option("header", True).csv(folder)
    home_ok = F.col("home_lat").isNotNull()
    away_ok = F.col("visitor_lat").isNotNull()
    return r.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~home_ok).alias("missing_home"),
        F.count_if(~away_ok).alias("missing_visitor"),
        F.count_if(home_ok & away_ok).alias("complete"),
    )


def football_routes_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ends of every complete match in Web Mercator metres."""
    r = resolved_matches(spark, data_dir).where(F.col("home_lat").isNotNull() & F.col("visitor_lat").isNotNull())
    return r.select(
        "match_id",
        geo.mercator_x(F.col("home_lat"), F.col("home_lon")).alias("home_x"),
        geo.mercator_y(F.col("home_lat"), F.col("home_lon")).alias("home_y"),
        geo.mercator_x(F.col("visitor_lat"), F.col("visitor_lon")).alias("visitor_x"),
        geo.mercator_y(F.col("visitor_lat"), F.col("visitor_lon")).alias("visitor_y"),
    )


def football_path_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    m = football_routes_mercator(spark, data_dir)
    return geo.path_vertices(m, "match_id", "home_x", "home_y", "visitor_x", "visitor_y")


def football_route_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes drawn on an 850 x 600 grid spanning the projected points; counts per pixel and equalised intensity."""
    folder = run_dir(spark, "football_routes")
    football_routes_mercator(spark, data_dir).dropna().write.parquet(folder)
    m = spark.read.parquet(folder)
    b = m.agg(
        F.least(F.min("home_x"), F.min("visitor_x")).alias("x0"), F.greatest(F.max("home_x"), F.max("visitor_x")).alias("x1"),
        F.least(F.min("home_y"), F.min("visitor_y")).alias("y0"), F.greatest(F.max("home_y"), F.max("visitor_y")).alias("y1"),
    ).first()
    if b is None or b["x0"] is None:
        return spark.createDataFrame([], "px int, py int, count bigint, intensity int")
    grid = geo.rasterize(m, "home_x", "home_y", "visitor_x", "visitor_y", 850, 600, (b["x0"], b["x1"]), (b["y0"], b["y1"]))
    return geo.equalize(grid).select("px", "py", "count", "intensity")


def country_dictionary(stadiums: DataFrame) -> DataFrame:
    """code -> country name over the distinct stadium countries; a shared code keeps the smaller name."""
    names = stadiums.where(F.col("country").isNotNull()).select("country").distinct()
    return names.groupBy(country_code(F.col("country")).alias("code")).agg(F.min("country").alias("country"))


def match_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "matches")
    d = country_dictionary(read_table(spark, data_dir, "stadiums"))
    home = d.select(F.col("code").alias("hcountry"), F.col("country").alias("home_country"))
    away = d.select(F.col("code").alias("vcountry"), F.col("country").alias("visitor_country"))
    return m.join(home, "hcountry", "left").join(away, "vcountry", "left").select("match_id", "home_country", "visitor_country")


def match_date_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """dd/mm/yyyy text to a date, epoch seconds at midnight UTC, and ISO text; invalid text gives NULLs."""
    m = read_table(spark, data_dir, "matches")
    day = F.when(F.col("match_date").rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(F.col("match_date"), "dd/MM/yyyy"))
    out = m.select("match_id", day.alias("match_day"))
    return out.select(
        "match_id", "match_day", (F.unix_date("match_day").cast("long") * 86400).alias("epoch"), F.col("match_day").cast("string").alias("iso")
    )


def parse_point(text: Column) -> tuple[Column, Column]:
    """The first two signed decimals of a 'Point(longitude latitude)' text, as (longitude, latitude)."""
    nums = F.regexp_extract_all(text, F.lit(r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"), 0)
    ok = F.size(nums) >= 2
    lon = F.when(ok, F.element_at(nums, 1)).cast("double")
    lat = F.when(ok, F.element_at(nums, 2)).cast("double")
    return lon, lat


# Reference SQL (DuckDB dialect) stating the same results over the raw tables.

DISTINCT_TEAMS_SQL = """
SELECT DISTINCT name, code FROM (SELECT home AS name, hcountry AS code FROM matches
                                 UNION ALL SELECT visitor, vcountry FROM matches)
"""

MATCH_COUNTRY_NAMES_SQL = """
WITH d AS (SELECT upper(substr(country, 1, 3)) AS code, min(country) AS country
           FROM (SELECT DISTINCT country FROM stadiums WHERE country IS NOT NULL) GROUP BY 1)
SELECT m.match_id, h.country AS home_country, v.country AS visitor_country
FROM matches m LEFT JOIN d h ON m.hcountry = h.code LEFT JOIN d v ON m.vcountry = v.code
"""

MATCH_DATE_EPOCH_SQL = """
WITH d AS (SELECT match_id, CASE WHEN regexp_full_match(match_date, '\\d{2}/\\d{2}/\\d{4}')
                                 THEN try_strptime(match_date, '%d/%m/%Y')::DATE END AS match_day FROM matches)
SELECT match_id, match_day, (match_day - DATE '1970-01-01')::BIGINT * 86400 AS epoch, strftime(match_day, '%Y-%m-%d') AS iso FROM d
"""
