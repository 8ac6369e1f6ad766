"""Physical plan shapes that matter at scale: filters and column pruning
reach the Parquet scan, deduplication limits keys before the shuffle, top-k
never sorts everything, and bounded reads push their bounds down."""

from __future__ import annotations

import pytest

from aerolake import jobs


@pytest.fixture(autouse=True)
def full_plan_strings(spark):
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_pushes_filters_and_limits_keys_before_the_shuffle(spark, sf_dir):
    plan = _plan(jobs.silver_observations(spark, sf_dir))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    for f in ("IsNotNull(icao24)", "GreaterThanOrEqual(latitude,-90.0)",
              "LessThanOrEqual(longitude,180.0)"):
        assert f in pushed
    before_exchange = plan.split("Exchange hashpartitioning(icao24")[1]
    assert "WindowGroupLimit" in before_exchange
    assert plan.count("Exchange") == 1


def test_profiles_read_only_the_columns_they_use(spark, sf_dir):
    plan = _plan(jobs.dq_in_range(spark, sf_dir))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<longitude:double,latitude:double>"


def test_top_k_lists_do_not_sort_everything(spark, sf_dir):
    for job in (jobs.recent_observations, jobs.recent_positions, jobs.top_aircraft_by_observations):
        plan = _plan(job(spark, sf_dir))
        assert "TakeOrderedAndProject" in plan


def test_map_window_bound_reaches_the_scan(spark, sf_dir):
    plan = _plan(jobs.positions_in_window(spark, sf_dir))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert f"GreaterThanOrEqual(event_time,{jobs.MAP_WINDOW_START})" in pushed
    assert f"LessThan(event_time,{jobs.MAP_WINDOW_END})" in pushed


def test_fact_join_carries_no_broadcast_hint(spark, sf_dir):
    df = jobs.positions_with_aircraft(spark, sf_dir)
    logical = df._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in logical.lower()


def _windows(plan: str) -> list[tuple[str, str]]:
    """(partition keys, order keys) of every Window operator in a plan."""
    found = []
    for line in plan.splitlines():
        if "Window [" not in line or "WindowGroupLimit" in line:
            continue
        _, partition, order = line.rsplit("], [", 2)
        found.append((partition, order.rstrip("]")))
    return found


def test_per_aircraft_order_is_cut_by_day(spark, sf_dir):
    # a window over all rows of one aircraft would put every row of a
    # placeholder code in one task; only windows over one row per
    # aircraft-day may be keyed on the aircraft alone
    for job in (jobs.aircraft_position_history, jobs.daily_takeoffs_landings,
                jobs.daily_distance_flown):
        windows = _windows(_plan(job(spark, sf_dir)))
        over_rows = [(p, o) for p, o in windows if o.startswith("event_time")]
        assert over_rows
        for partition, _ in over_rows:
            assert partition.startswith("icao24") and "_day" in partition
        for partition, order in windows:
            if partition.startswith("icao24") and "," not in partition:
                assert order.startswith("_day")
