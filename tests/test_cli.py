"""The command line lists every job with a description."""

from custlytics.__main__ import main
from custlytics.catalog import jobs


def test_list_names_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    names = [line.split()[0] for line in lines]
    assert names == sorted(jobs())
    assert all(len(line.split(maxsplit=1)) == 2 for line in lines)


def test_run_writes_a_job_result(spark, scratch_dir):
    import os

    from tests.conftest import data_root

    out = os.path.join(scratch_dir, "top_pages")
    main(["run", "web_top_pages", os.path.join(data_root(), "sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert 1 <= len(rows) <= 3 and set(rows[0].asDict()) == {"page_id", "page_name", "events"}


def test_explain_prints_the_plan(spark, capsys):
    import os

    from tests.conftest import data_root

    main(["explain", "web_top_pages", os.path.join(data_root(), "sf0.001")])
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "TakeOrderedAndProject" in out
