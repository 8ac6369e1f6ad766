"""Layers refreshed as catalog tables."""

from __future__ import annotations

from aerolake import jobs
from aerolake.sources import tables


def test_layers_by_name(spark, sf_dir):
    for _ in range(2):
        got = {r["table_name"]: r for r in jobs.named_tables_refresh(spark, sf_dir).collect()}
    want = {
        "bronze.flight_events": tables.read_flight_events(spark, sf_dir),
        "silver.flight_events": jobs.silver_observations(spark, sf_dir),
        "gold.flight_positions": jobs.positions_fact(spark, sf_dir),
        "gold.flight_metrics": jobs.daily_country_metrics(spark, sf_dir),
        "gold.dim_aircraft": jobs.aircraft_dimension(spark, sf_dir),
    }
    assert set(got) == set(want)
    for name, rows in want.items():
        table = spark.sql(f"SELECT * FROM {name}")
        assert got[name]["column_names"] == rows.columns == table.columns
        assert got[name]["row_count"] == rows.count() and not table.exceptAll(rows).count()


def test_layers_as_streams(spark, sf_dir, tmp_path):
    jobs.named_tables_refresh(spark, sf_dir)
    for name in ("bronze.flight_events", "silver.flight_events"):
        schema = spark.table(name).schema
        tables.run_available(tables.stream_table(spark, name, schema), f"{tmp_path}/{name}", f"{tmp_path}/checkpoint-{name}")
        assert spark.read.schema(schema).parquet(f"{tmp_path}/{name}").count() == spark.table(name).count()
