from pyspark.sql import functions as F

from kiln.operators.matching import similarity
from kiln.plans import football
from tests.oracle import assert_matches

CASES = [
    ("football_distinct_teams", football.DISTINCT_TEAMS_SQL),
    ("match_country_names", football.MATCH_COUNTRY_NAMES_SQL),
    ("match_date_epoch", football.MATCH_DATE_EPOCH_SQL),
]


def test_against_reference_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        for name, sql in CASES:
            assert_matches(getattr(football, name)(spark, data_dir), data_dir, sql)


def test_similarity_known_answers():
    assert round(similarity("Real Madrid FC", "Real Madrid "), 6) == 0.923077
    assert round(similarity("Atletico de Madrid FC", "Atlético Madrid "), 6) == 0.810811


def test_best_match_against_brute_force(spark, sf001):
    got = {r.name: (r.team, r.similarity) for r in football.football_team_matching(spark, sf001).collect()}
    stadiums = [(r.team, r.stadium) for r in spark.read.parquet(f"{sf001}/stadiums.parquet").collect() if r.team is not None]
    names = sorted(got)[:60]
    for n in names:
        scored = [(similarity(n, t), t, s) for t, s in stadiums]
        above = [x for x in scored if x[0] > 0.6]
        if not above:
            assert got[n] == (None, None)
        else:
            best = min(above, key=lambda x: (-x[0], x[1], x[2]))
            assert got[n][0] == best[1] and abs(got[n][1] - best[0]) < 1e-12


def test_coverage_law_and_vertices(spark, sf001):
    cov = football.football_route_coverage(spark, sf001).first()
    r = football.resolved_matches(spark, sf001)
    either = r.where(F.col("home_lat").isNull() | F.col("visitor_lat").isNull()).count()
    assert cov.complete == cov.total - either
    verts = football.football_path_vertices(spark, sf001)
    assert verts.count() == 3 * cov.complete
    assert verts.where("vertex = 2 AND (x IS NOT NULL OR y IS NOT NULL)").count() == 0
