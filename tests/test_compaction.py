"""Compacted landing files hold every line once, over several runs."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.plans import compaction
from aerolake.sources import tables


@pytest.mark.parametrize("name", ["sf_dir", "odd_dir"])
def test_every_line_stays(spark, request, name):
    folder = request.getfixturevalue(name)
    want = Counter((r["modified"].date(), r["line"]) for r in tables.read_landing_lines(spark, folder).collect())
    assert Counter(map(tuple, jobs.landing_compaction(spark, folder).collect())) == want


def test_later_runs_add_new_files_only(spark, tmp_path):
    """Made-up files, some of them late, with blank, broken and repeated lines."""
    landing, target = tmp_path / "landing", f"{tmp_path}/compacted"
    os.makedirs(landing)

    def run(files, size):
        for name, (day, lines) in files.items():
            path = landing / name
            path.write_text("".join(line + "\n" for line in lines))
            os.utime(path, (day * 86400 + 60,) * 2)
        compaction.compact_landing(compaction.landed_lines(spark, str(landing)), target, f"{tmp_path}/checkpoint", target_bytes=size)
        return Counter((str(r["landing_date"]), r["line"]) for r in compaction.read_compacted(spark, target).collect())

    first = run({"a": (1, ['{"a":1}', "", "{broken"]), "b": (1, ['{"a":1}']), "c": (2, [" \tx"])}, 1 << 20)
    assert first == {("1970-01-02", '{"a":1}'): 2, ("1970-01-02", ""): 1, ("1970-01-02", "{broken"): 1, ("1970-01-03", " \tx"): 1}
    assert len(glob.glob(f"{target}/*/*/part*")) == 2
    assert run({}, 1 << 20) == first
    second = run({"late": (1, ["late"]), **{f"d{i}": (3, [f"{i:099}"] * 10) for i in range(40)}}, 10_000)
    assert second - first == {("1970-01-02", "late"): 1, **{("1970-01-04", f"{i:099}"): 10 for i in range(40)}}
    assert 4 <= len(glob.glob(f"{target}/batch=1/landing_date=1970-01-04/part*")) <= 6
    assert sorted(os.listdir(landing))[:3] == ["a", "b", "c"]


def test_line_breaks_become_spaces(spark, tmp_path):
    rows = spark.createDataFrame([("p", 0, "a\r\nb")], "path string, seconds long, line string").withColumn("modified", F.timestamp_seconds("seconds"))
    rows.write.parquet(f"{tmp_path}/lines")
    compaction.compact_landing(spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/lines"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert [r["line"] for r in compaction.read_compacted(spark, f"{tmp_path}/out").collect()] == ["a  b"]
