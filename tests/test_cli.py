"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import pytest

from aerolake import __main__ as cli
from aerolake import jobs


def test_lists_every_job_with_a_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    names = [line.split()[0] for line in lines]
    assert names == cli.job_names()
    assert {"silver_observations", "quality_report", "refresh_pipeline"} & set(names) == {
        "silver_observations", "quality_report"}
    assert all(len(line.split(maxsplit=1)) == 2 for line in lines)
    assert all(getattr(jobs, n).__doc__ for n in names)


def test_runs_a_job_and_writes_its_result(spark, sf_dir, tmp_path):
    out = tmp_path / "kpis"
    cli.main(["dashboard_kpis", sf_dir, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == 1


def test_refuses_to_replace_an_existing_folder(sf_dir, tmp_path):
    out = tmp_path / "kept"
    out.mkdir()
    (out / "note.txt").write_text("not ours")
    with pytest.raises(Exception, match="already exists"):
        cli.main(["dashboard_kpis", sf_dir, "--out", str(out)])
    assert (out / "note.txt").read_text() == "not ours"
