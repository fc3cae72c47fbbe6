"""Incremental runs over growing inputs equal a full recomputation after every run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from creatorscope.plans import incremental, pipelines
from creatorscope.sources import responses
from tests.compare import diff_rows

CUTS = [dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc), None]
TIME_COLUMN = {
    "video_search_log": "requested_at",
    "channel_stat_log": "requested_at",
    "videos": "ingested_at",
    "video_stats": "captured_at",
}


def _slice(df, column, lo, hi):
    out = df
    if lo is not None:
        out = out.where(F.col(column) >= F.lit(lo))
    if hi is not None:
        out = out.where(F.col(column) < F.lit(hi))
    return out


def test_search_ingest_over_growing_prefixes(spark, data_root, tmp_dir):
    log = spark.read.parquet(os.path.join(data_root, "odd", "video_search_log.parquet"))
    root = f"{tmp_dir}/hits"
    for cut in CUTS:
        prefix = log if cut is None else log.where(F.col("requested_at") < F.lit(cut))
        runs = incremental.incremental_search_ingest(spark, prefix, root)
        runs = incremental.incremental_search_ingest(spark, prefix, root)  # a rerun adds nothing
        got = incremental.read_ingested_hits(runs, responses.video_search_hits(log).schema)
        assert diff_rows(got.collect(), responses.video_search_hits(prefix).collect()) is None


def test_discovery_refresh_equals_full_run_after_each_append(spark, data_root, tmp_dir):
    src = os.path.join(data_root, "odd")
    tables = {n: spark.read.parquet(f"{src}/{n}.parquet") for n in TIME_COLUMN}
    landing = {n: f"{tmp_dir}/in/{n}" for n in TIME_COLUMN}
    lo = None
    for i, cut in enumerate(CUTS):
        for n, df in tables.items():
            _slice(df, TIME_COLUMN[n], lo, cut).write.parquet(f"{landing[n]}/part{i}")
        lo = cut
        got = incremental.refresh_discovery(spark, {n: f"{p}/*" for n, p in landing.items()}, f"{tmp_dir}/state")
        seen = {n: spark.read.parquet(f"{p}/*") for n, p in landing.items()}
        inputs = pipelines.DiscoveryInputs(
            seen["video_search_log"], seen["channel_stat_log"], seen["videos"], seen["video_stats"]
        )
        want = pipelines.discover_channels(inputs)
        assert diff_rows(got.collect(), want.collect(), ordered=True) is None, f"after append {i}"
