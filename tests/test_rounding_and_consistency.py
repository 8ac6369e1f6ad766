"""Means round half up, and the consistency report sees tables that disagree."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolake.functions import round_half_up
from aerolake.operators import marts, quality, refine
from aerolake.sources import tables


def test_ties_round_away_from_zero(spark):
    rows = spark.createDataFrame([(0.125,), (0.375,), (-0.125,), (2.625,)], "x double").select(round_half_up("x")).collect()
    assert [r[0] for r in rows] == [0.13, 0.38, -0.13, 2.63]


def test_disagreeing_tables_are_reported(spark, odd_dir):
    silver = refine.silver_observations(tables.read_flight_events(spark, odd_dir)).cache()
    positions, metrics, dimension = marts.positions_fact(silver), marts.daily_country_metrics(silver), marts.aircraft_dimension(silver)

    def failed(*parts):
        return {r["check"] for r in quality.layer_consistency_checks(silver, *parts).filter("not passed").collect()}

    code = silver.groupBy("icao24").count().orderBy("count", "icao24").first()["icao24"]
    assert failed(positions, metrics, dimension) == set()
    assert failed(positions.filter(F.col("icao24") != code), metrics, dimension) == {"positions_match_silver"}
    assert failed(positions, metrics.limit(0), dimension) == {"metrics_sum_match_silver"}
    assert failed(positions, metrics, dimension.unionByName(dimension)) == {"dimension_match_aircraft"}
    silver.unpersist()
