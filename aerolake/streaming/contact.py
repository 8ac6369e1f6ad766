"""Alerts for airborne aircraft that fall silent.

An aircraft is lost at its last event time before a silence of over an hour, if
it was in the air then and the stream has moved on past that hour. Late events
count: one that falls into a silence withdraws the alert or moves it.

Of each aircraft, the stream remembers only runs: stretches of events never more
than an hour apart, with what was known at their end. No later event can make
anything inside a run matter again, so the memory grows with the number of
silences and not with that of events. Runs that touch merge into one, in any
order. Every task therefore first turns its own events into runs, and even a code
that faulty transponders share sends few rows to the task that keeps it.

Alerts must come when nothing arrives. Each aircraft in the air sets a timer
on the stream's clock, which is the newest event time of all aircraft. Clock
readings travel as rows of their own: only they carry the watermark, so Spark
never drops a late event.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aerolake.functions.columns import MAX_EPOCH_SECONDS
from aerolake.sources import tables
from aerolake.streaming.state import prefer_rocksdb_state

SILENCE_SECONDS = 3600

_RUN = ["start", "stop", "airborne", "grounded", "latitude", "longitude"]
_RUNS = "icao24 string, start long, stop long, airborne boolean, grounded boolean, latitude string, longitude string, clock timestamp"
ALERTS = "icao24 string, last_seen long, seen_again long, latitude string, longitude string, withdrawn boolean, revision long"


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Events of a task as runs, with a clock reading for each batch."""
    for events in frames:
        if events.empty:
            continue
        events = events.sort_values(["icao24", "event_time"], kind="stable", ignore_index=True)
        code, time = events["icao24"].to_numpy(), events["event_time"].to_numpy()
        other = np.append(True, code[1:] != code[:-1])
        # times far apart may overflow when subtracted, so the earlier one is moved
        first = np.flatnonzero(other | np.append(True, time[:-1] < time[1:] - SILENCE_SECONDS))
        last = np.append(first[1:], len(time)) - 1
        at_end = time == np.repeat(time[last], last - first + 1)
        runs = events.loc[last, ["icao24", "latitude", "longitude"]].assign(
            start=time[first], stop=time[last],
            airborne=np.logical_or.reduceat(at_end & (events["on_ground"] == False).to_numpy(), first),
            grounded=np.logical_or.reduceat(at_end & (events["on_ground"] == True).to_numpy(), first))
        clock = pd.DataFrame({"clock": [pd.Timestamp(min(int(time.max()), MAX_EPOCH_SECONDS), unit="s")]})
        yield pd.concat([runs, clock], ignore_index=True).reindex(columns=["icao24", *_RUN, "clock"])


def merged(runs: list[list]) -> list[list]:
    """Runs of one aircraft with all those joined that are no silence apart."""
    found: list[list] = []
    for run in sorted(runs, key=lambda r: (r[0], r[1])):
        if found and run[0] <= found[-1][1] + SILENCE_SECONDS:
            before = found[-1]
            if run[1] > before[1]:
                before[1:] = run[1:]
            elif run[1] == before[1]:
                before[2:4] = before[2] or run[2], before[3] or run[3]
        else:
            found.append(list(run))
    return found


def _alerts(runs: list[list], clock: int) -> dict[int, list]:
    """Last event time of each silence that is an alert, with what the alert says."""
    found = {}
    for run, after in zip(runs, [*runs[1:], None]):
        _, stop, airborne, grounded, latitude, longitude = run
        if airborne and not grounded and (after or clock > (stop + SILENCE_SECONDS) * 1000):
            found[stop] = [after[0] if after else None, latitude, longitude]
    return found


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep an aircraft's runs and tell what changed in its alerts."""
    if key[0] is None:
        return
    runs, told, revision = json.loads(state.get[0]) if state.exists else ([], [], 0)
    for frame in frames:
        rows = frame[_RUN].astype(object)
        runs += rows.where(rows.notna(), None).values.tolist()
    runs = merged(runs)
    clock = state.getCurrentWatermarkMs()
    before, now = dict(told), _alerts(runs, clock)
    changes = [(key[0], stop, *alert, False) for stop, alert in now.items() if before.get(stop, [0])[0] != alert[0] or stop not in before]
    changes += [(key[0], stop, *alert, True) for stop, alert in before.items() if stop not in now]
    revision += bool(changes)
    state.update((json.dumps([runs, list(now.items()), revision]),))
    stop = runs[-1][1]
    if runs[-1][2] and stop not in now and stop < MAX_EPOCH_SECONDS:
        due = (stop + SILENCE_SECONDS) * 1000 + 1
        if due > clock:
            state.setTimeoutTimestamp(max(due, 1))
    if changes:
        yield pd.DataFrame([(*c, revision) for c in changes], columns=[c.split()[0] for c in ALERTS.split(", ")], dtype=object)


def watch_contact(events: DataFrame, log_path: str, checkpoint: str) -> None:
    """Read what is new in a stream of raw events and append changes of alerts to a log.

    Events need an aircraft code and a time, but no position. The log and the
    checkpoint belong together; a restart goes on where the last run stopped and
    writes no alert again.
    """
    prefer_rocksdb_state(events.sparkSession)
    known = events.filter("icao24 IS NOT NULL AND event_time IS NOT NULL").select(
        "icao24", "event_time", "on_ground", F.col("latitude").cast("string"), F.col("longitude").cast("string"))
    changes = (known.mapInPandas(_runs, _RUNS).withWatermark("clock", "0 seconds").groupBy("icao24")
               .applyInPandasWithState(_follow, ALERTS, "memory string", "append", GroupStateTimeout.EventTimeTimeout))
    tables.run_available(changes, log_path, checkpoint)


def lost_aircraft(spark: SparkSession, log_path: str) -> DataFrame:
    """The alerts that stand, from the log of their changes."""
    newest = F.max_by(F.struct("seen_again", "latitude", "longitude", "withdrawn"), "revision").alias("n")
    return (spark.read.schema(ALERTS).parquet(log_path).groupBy("icao24", "last_seen").agg(newest).filter("NOT n.withdrawn")
            .select("icao24", "last_seen", "n.seen_again", F.col("n.latitude").cast("double").alias("latitude"), F.col("n.longitude").cast("double").alias("longitude")))
