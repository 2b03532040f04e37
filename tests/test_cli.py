"""The command line finds every job and runs one end to end."""

import pytest

from forgepulse.cli import jobs_by_name, main, parse_params


def test_every_job_is_listed():
    jobs = jobs_by_name()
    for name in ("run_curation", "rolling_downloads_by_version", "land_api_pages", "stream_daily_stars"):
        assert name in jobs
    assert "raw_tables" not in jobs and "curated_path" not in jobs


def test_params_parse_as_json_or_text():
    assert parse_params(["project=dataloom", "by_company=true", "rows=29", "sources={\"stars\": \"/x\"}"]) == {
        "project": "dataloom", "by_company": True, "rows": 29, "sources": {"stars": "/x"},
    }
    with pytest.raises(ValueError):
        parse_params(["no-separator"])


def test_runs_a_job_into_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "rolling")
    main(["rolling_downloads_by_version", "--tables", sf001, "--param", "style=major", "--out", out])
    from forgepulse.jobs.downloads import rolling_downloads_by_version

    want = rolling_downloads_by_version(spark, sf001, style="major")
    assert sorted(spark.read.parquet(out).collect()) == sorted(want.collect())
