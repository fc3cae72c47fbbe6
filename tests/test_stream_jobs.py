"""Each streaming job, run over a folder, ends with the rows of its batch job.

Runs on the small copy with nulls, repeated rows and repeated keys, where
replayed requests and repeated versions must collapse the same way in both.
"""

from __future__ import annotations

import os

import pytest

from creatorscope.plans import jobs
from tests.compare import diff_rows

# Streaming job and the batch job whose rows (on the stream's columns) it keeps.
PAIRS = [
    ("stream_video_catalog_upsert", "upsert_video_catalog"),
    ("stream_video_stats_upsert", "upsert_video_stats"),
    ("stream_web_pages_upsert", "upsert_web_pages"),
    ("stream_latest_channel_stats", "ingest_channel_stat_log"),
    ("stream_video_search_hits", "ingest_video_search_log"),
    ("stream_web_search_ingest", "ingest_web_search_log"),
    ("stream_daily_channel_hits", "daily_channel_hits"),
    ("stream_channel_appearances", "channel_appearances"),
    ("stream_author_frequency", "discover_authors"),
]


@pytest.mark.parametrize("stream_job,batch_job", PAIRS)
def test_stream_job_equals_batch_job(spark, data_root, stream_job, batch_job):
    data_dir = os.path.join(data_root, "odd")
    streamed = getattr(jobs, stream_job)(spark, data_dir)
    batch = getattr(jobs, batch_job)(spark, data_dir)
    assert set(streamed.columns) <= set(batch.columns)
    got = streamed.collect()
    want = batch.select(*streamed.columns).collect()
    assert diff_rows(got, want) is None, diff_rows(got, want)
