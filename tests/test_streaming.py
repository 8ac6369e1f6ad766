"""Restart behaviour of the streaming stages: a second run picks up only
what arrived since the first, and a run with nothing new changes nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from aerolake.operators import refine
from aerolake.sources import landing, tables, topic
from aerolake.streaming import stages
from tests.frames import diff_rows, spark_rows


def _split_topic(spark, sf_dir, folder):
    """Write the topic records as two files: early offsets, then the rest."""
    messages = tables.read_messages(spark, sf_dir)
    cut = messages.approxQuantile("offset", [0.5], 0.0)[0]
    messages.filter(F.col("offset") <= cut).write.mode("append").parquet(folder)
    return messages, messages.filter(F.col("offset") > cut)


def test_topic_to_bronze_resumes_without_repeats_or_gaps(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="topic-")
    topic_dir = f"{root}/topic"
    messages, rest = _split_topic(spark, sf_dir, topic_dir)

    def stream():
        return tables.stream_table(spark, topic_dir, tables.MESSAGE_SCHEMA)

    stages.topic_to_bronze(stream(), f"{root}/raw", f"{root}/ck")
    first = spark.read.parquet(f"{root}/raw").count()
    rest.write.mode("append").parquet(topic_dir)
    stages.topic_to_bronze(stream(), f"{root}/raw", f"{root}/ck")
    stages.topic_to_bronze(stream(), f"{root}/raw", f"{root}/ck")
    raw = spark.read.schema(tables.EVENT_SCHEMA).parquet(f"{root}/raw")
    assert 0 < first < raw.count()
    want = topic.decode_messages(messages)
    assert diff_rows(spark_rows(raw), spark_rows(want)) == []


def test_topic_to_landing_writes_capped_files_and_resumes(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="topic-landing-")
    topic_dir = f"{root}/topic"
    messages, rest = _split_topic(spark, sf_dir, topic_dir)

    def run():
        stages.topic_to_landing(tables.stream_table(spark, topic_dir, tables.MESSAGE_SCHEMA),
                                f"{root}/landing", f"{root}/quarantine", f"{root}/ck")
    run()
    rest.write.mode("append").parquet(topic_dir)
    run()
    run()
    landed = landing.read_landing(spark, f"{root}/landing")
    good = messages.filter(topic.bad_message_reason("value").isNull())
    assert diff_rows(spark_rows(landed), spark_rows(topic.decode_messages(good))) == []
    lines = spark.read.text(f"{root}/landing").select(F.input_file_name().alias("f"))
    assert lines.groupBy("f").count().agg(F.max("count")).collect()[0][0] <= 100
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.count() == messages.count() - good.count()


def test_silver_stream_dedups_across_runs(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="silver-")
    raw = tables.read_flight_events(spark, sf_dir)
    half = raw.filter(F.col("last_contact") % 2 == 0)
    other = raw.filter(~F.coalesce(F.col("last_contact") % 2 == 0, F.lit(False)))
    half.write.mode("append").parquet(f"{root}/raw")
    stages.refresh_silver(spark, f"{root}/raw", f"{root}/silver", f"{root}/ck")
    other.write.mode("append").parquet(f"{root}/raw")
    stages.refresh_silver(spark, f"{root}/raw", f"{root}/silver", f"{root}/ck")
    stages.refresh_silver(spark, f"{root}/raw", f"{root}/silver", f"{root}/ck")
    silver = spark.read.parquet(f"{root}/silver")
    keys = silver.select("icao24", "event_time")
    assert keys.count() == keys.distinct().count()
    want = refine.silver_observations(raw).select("icao24", "event_time")
    assert diff_rows(spark_rows(keys), spark_rows(want)) == []


def test_land_ndjson_writes_nothing_for_no_events(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "out")
    empty = spark.createDataFrame([], tables.EVENT_SCHEMA)
    assert landing.land_ndjson(empty, folder) is False
    assert not os.path.exists(folder)


def test_landing_files_lists_metadata_without_reading_contents(spark):
    folder = tempfile.mkdtemp(prefix="landing-files-")
    # made-up landing lines for the test
    texts = {"a.json": '{"icao24":"x"}\n{"icao24":"y"}', "b.json": '{"icao24":"z"}'}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    files = {os.path.basename(r.path): r.size_bytes
             for r in landing.landing_files(spark, folder).collect()}
    assert files == {name: len(text.encode()) for name, text in texts.items()}
    plan = landing.landing_files(spark, folder)._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "content" not in read_schema


def test_snapshot_stream_lands_new_responses_once(spark):
    from aerolake.operators import snapshots
    from aerolake.sources.snapshots import read_snapshot_files

    root = tempfile.mkdtemp(prefix="snapshot-stream-")
    saved = f"{root}/responses"
    os.makedirs(saved)
    # made-up API responses for the test
    first = '{"time":100,"states":[["a1","CS1 ","X",1,2,3.5,4.5,5.0,false,6.0,7.0,8.0,null,9.0,"0123"]]}'
    second = '{"time":160,"states":[["a2"," ","Y",null,2,-3.5,40.0,null,true,0,null,null,[1],50,"7000"],["short"]]}'
    with open(f"{saved}/r1.json", "w", encoding="utf-8") as f:
        f.write(first)

    def run():
        stages.snapshots_to_landing(read_snapshot_files(spark, saved, streaming=True),
                                    f"{root}/landing", f"{root}/ck").awaitTermination()

    run()
    with open(f"{saved}/r2.json", "w", encoding="utf-8") as f:
        f.write(second)
    run()
    run()
    landed = landing.read_landing(spark, f"{root}/landing")
    want = snapshots.snapshot_to_events(read_snapshot_files(spark, saved))
    assert landed.count() == 2
    assert diff_rows(spark_rows(landed), spark_rows(want)) == []


def test_landing_lines_split_on_newlines_only(spark):
    folder = tempfile.mkdtemp(prefix="landing-cr-")
    # made-up landing file: a carriage return inside a broken line stays in that line
    with open(os.path.join(folder, "f.json"), "w", encoding="utf-8", newline="") as f:
        f.write('{"icao24":"a1","latitude":1,"longitude":2}\n{"icao24":"b\r2"\n{"icao24":"c3"}')
    rows = landing.read_landing(spark, folder).select("icao24").collect()
    assert sorted((r.icao24 for r in rows), key=str) == sorted(["a1", None, "c3"], key=str)


def test_bounded_dedup_forgets_keys_behind_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="wm-dedup-")

    def row(t, icao, lat):
        # made-up raw event with only the fields the dedup looks at
        return (t, icao, None, None, None, None, 1.0, lat, None, None, None, None, None, None, None)

    def add(rows):
        spark.createDataFrame([row(*r) for r in rows], tables.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{root}/raw")

    def run():
        stages.dedup_within_watermark(tables.stream_table(spark, f"{root}/raw", tables.EVENT_SCHEMA),
                                      f"{root}/out", f"{root}/ck", delay="1 hour")

    add([(1000, "a", 1.0), (1000, "a", 1.5)])
    run()
    add([(1000, "a", 2.0), (1100, "b", 1.0)])
    run()
    add([(100000, "c", 1.0)])
    run()
    add([(1000, "a", 3.0)])
    run()
    out = sorted((r.icao24, r.event_time) for r in spark.read.parquet(f"{root}/out").collect())
    # the copy within the delay is dropped as a repeat; the copy arriving after
    # the watermark passed its time is dropped as too late
    assert out == [("a", 1000), ("b", 1100), ("c", 100000)]


def test_publish_stream_sends_each_event_once(spark):
    from aerolake.operators import snapshots
    from aerolake.sources.snapshots import read_snapshot_files

    root = tempfile.mkdtemp(prefix="publish-stream-")
    saved = f"{root}/responses"
    os.makedirs(saved)
    # made-up API responses for the test
    lines = ['{"time":100,"states":[["a1","CS1","X",1,2,3.5,4.5,5.0,false,6.0,7.0,8.0,null,9.0,"0123"]]}',
             '{"time":160,"states":[["a2",null,"Y",null,2,-3.5,40.0,null,true,0,null,null,null,50,null]]}']
    for i, line in enumerate(lines):
        with open(f"{saved}/r{i}.json", "w", encoding="utf-8") as f:
            f.write(line)
        events = snapshots.snapshot_to_events(read_snapshot_files(spark, saved, streaming=True))
        topic.publish_stream(topic.encode_events(events), f"{root}/topic", f"{root}/ck").awaitTermination()
    published = spark.read.parquet(f"{root}/topic")
    assert published.filter(F.col("key").isNotNull()).count() == 0
    want = snapshots.snapshot_to_events(read_snapshot_files(spark, saved))
    assert diff_rows(spark_rows(topic.decode_messages(published)), spark_rows(want)) == []


def test_read_topic_from_a_topic_table(spark, sf_dir):
    path = f"{sf_dir}/messages.parquet"
    batch = topic.read_topic(spark, path, streaming=False)
    assert diff_rows(spark_rows(batch), spark_rows(tables.read_messages(spark, sf_dir))) == []
    root = tempfile.mkdtemp(prefix="read-topic-")
    stages.topic_to_bronze(topic.read_topic(spark, path), f"{root}/raw", f"{root}/ck")
    assert spark.read.parquet(f"{root}/raw").count() == batch.count()


def test_many_landing_folders_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(130):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "events.json").write_text("{}\n")
    context = spark.sparkContext
    context.setJobGroup(str(tmp_path), "list landing folders")
    try:
        stages.landing_stream(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(tmp_path))]
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert tasks and max(tasks) <= 100


def test_a_listing_limit_of_the_session_is_kept(spark, tmp_path):
    before = spark.conf.get(tables.LISTING_TASKS_KEY, None)
    spark.conf.set(tables.LISTING_TASKS_KEY, "7")
    try:
        stages.landing_stream(spark, str(tmp_path))
        assert spark.conf.get(tables.LISTING_TASKS_KEY) == "7"
    finally:
        spark.conf.unset(tables.LISTING_TASKS_KEY)
        if before:
            spark.conf.set(tables.LISTING_TASKS_KEY, before)
