"""Jobs that are given a folder write their tables there, and a second run changes nothing."""

from __future__ import annotations

import os

import pytest

from creatorscope.plans import jobs
from tests.compare import diff_rows

WRITTEN = {
    "ingest_video_search_log": ["rows", "quarantine"],
    "ingest_channel_stat_log": ["rows", "quarantine"],
    "ingest_web_search_log": ["rows", "quarantine"],
    "upsert_video_catalog": ["data"],
    "upsert_video_stats": ["data"],
    "upsert_web_pages": ["data"],
    "discover_channels": ["channel_candidates"],
    "discover_authors": ["posts_raw", "authors_ranked"],
    "bridge_profiles": ["channel_candidates", "profiles_found"],
    "merge_and_rank": ["channel_candidates", "profiles_found", "posts_raw", "authors_ranked", "final_ranked_candidates"],
}


@pytest.mark.parametrize("name", WRITTEN)
def test_a_second_run_gives_the_same_table(spark, data_root, tmp_dir, name):
    folder, job = os.path.join(data_root, "odd"), getattr(jobs, name)
    want = job(spark, folder).collect()
    for _ in range(2):
        assert diff_rows(job(spark, folder, tmp_dir).collect(), want, ordered=name in ("discover_channels", "merge_and_rank")) is None
    assert set(WRITTEN[name]) <= set(os.listdir(tmp_dir))


@pytest.mark.parametrize(("name", "log"), [("discover_channels_unlimited", "video_search_log"), ("discover_authors", "web_search_log"), ("channel_appearances", "video_search_log")])
def test_a_log_is_parsed_once(spark, data_root, name, log):
    """The parsed rows are stored, so the plan that counts and samples them does not read the log."""
    plan = getattr(jobs, name)(spark, os.path.join(data_root, "odd"))._jdf.queryExecution().toString()
    assert log not in plan
