"""The restartable full run: every stage table equals its job, and a stopped run resumes."""

from __future__ import annotations

import os

import pytest

from creatorscope.plans import full_run, jobs, pipelines
from creatorscope.sources.tables import Tables
from tests.compare import diff_rows

# Stage table and the job whose rows it holds.
STAGE_JOBS = {
    "hits": "ingest_video_search_log",
    "channel_candidates": "discover_channels",
    "profiles_found": "bridge_profiles",
    "authors_ranked": "discover_authors",
    "final_ranked_candidates": "merge_and_rank",
}


def _check_stages(spark, data_dir, stages):
    for stage, job in STAGE_JOBS.items():
        want = getattr(jobs, job)(spark, data_dir)
        got = stages[stage].select(*want.columns)
        ordered = stage != "hits"
        assert diff_rows(got.collect(), want.collect(), ordered=ordered) is None, (
            stage,
            diff_rows(got.collect(), want.collect(), ordered=ordered),
        )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stage_tables_equal_their_jobs(spark, data_root, tmp_dir, folder):
    data_dir = os.path.join(data_root, folder)
    stages = full_run.rank_creators(spark, Tables(spark, data_dir), os.path.join(tmp_dir, "run"))
    assert set(stages) == set(full_run.STAGES)
    _check_stages(spark, data_dir, stages)


def test_stopped_run_resumes_without_redoing_finished_stages(spark, data_root, tmp_dir, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(tmp_dir, "run")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the last stage")

    with monkeypatch.context() as m:
        m.setattr(pipelines, "merge_and_rank", stop)
        with pytest.raises(RuntimeError):
            full_run.rank_creators(spark, Tables(spark, data_dir), out)
    finished = {s: os.path.getmtime(os.path.join(out, s, "_SUCCESS")) for s in full_run.STAGES[:-1]}
    assert not os.path.exists(os.path.join(out, "final_ranked_candidates", "_SUCCESS"))
    stages = full_run.rank_creators(spark, Tables(spark, data_dir), out)
    assert {s: os.path.getmtime(os.path.join(out, s, "_SUCCESS")) for s in finished} == finished
    _check_stages(spark, data_dir, stages)


def test_job_resumes_in_its_root_folder(spark, data_root, tmp_dir, monkeypatch):
    data_dir, root = os.path.join(data_root, "sf0.001"), os.path.join(tmp_dir, "run")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the last stage")

    with monkeypatch.context() as m:
        m.setattr(pipelines, "merge_and_rank", stop)
        with pytest.raises(RuntimeError):
            jobs.rank_creators_full_run(spark, data_dir, root)
    finished = os.path.getmtime(os.path.join(root, "channel_candidates", "_SUCCESS"))
    got = jobs.rank_creators_full_run(spark, data_dir, root)
    assert os.path.getmtime(os.path.join(root, "channel_candidates", "_SUCCESS")) == finished
    assert diff_rows(got.collect(), jobs.merge_and_rank(spark, data_dir).collect(), ordered=True) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_from_catalogue_uses_the_local_searches(spark, data_root, tmp_dir, folder):
    data_dir = os.path.join(data_root, folder)
    stages = full_run.rank_creators_from_catalogue(spark, Tables(spark, data_dir), os.path.join(tmp_dir, "run"))
    found = {}
    for hit in jobs.keyword_video_search(spark, data_dir).collect():
        if hit.channel_name is not None and hit.channel_id is not None:
            key = (hit.channel_name, hit.channel_id)
            found[key] = found.get(key, 0) + 1
    shortlist = sorted((-n, *key) for key, n in found.items())[:30]
    candidates = stages["channel_candidates"].collect()
    assert sorted((-r.appearances, r.channel_name, r.channel_id) for r in candidates) == shortlist
    pages = [r for r in jobs.profile_page_search(spark, data_dir).collect() if "prolink.example/in/" in r.url]
    best = {r.name: r.url for r in sorted(pages, key=lambda r: -r.position)}
    want = [(r.channel_name, best.get(r.channel_name)) for r in candidates[:25]]
    assert [(r.name, r.linkedin_url) for r in stages["profiles_found"].collect()] == want
    assert stages["posts_raw"].count() == jobs.site_phrase_search(spark, data_dir).count()
    final = stages["final_ranked_candidates"]
    assert final.columns == jobs.merge_and_rank(spark, data_dir).columns
    assert 0 < final.count() <= 15
