"""Fitting the score weights to judgements."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from creatorscope.operators import weights


def _scored(spark, n=600, seed=3):
    # Made-up channels for the test: random components in [0, 1].
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        f, r, c, e = (rng.random() for _ in range(4))
        rows.append((f"ch{i:04d}", f, r, c, e, 0.25 * f + 0.25 * r + 0.2 * c + 0.3 * e))
    return spark.createDataFrame(rows, "channel_id string, freq_norm double, recency double, cadence_score double, engagement_score double, final_score double")


def test_judgements_driven_by_one_component_move_the_weight_there(spark):
    scored = _scored(spark)
    # Reviewers approve exactly the channels with high engagement; one
    # channel has no judgement and one is judged twice.
    judgements = scored.select(
        "channel_id", F.when(F.col("engagement_score") > 0.6, 1).otherwise(0).alias("judgement")
    ).unionByName(scored.limit(1).select("channel_id", F.lit(None).cast("int").alias("judgement")))
    out = {r.component: r for r in weights.fit_score_weights(scored, judgements).collect()}
    assert list(out) == list(weights.COMPONENT_NAMES)
    learned = [out[c].weight for c in weights.COMPONENT_NAMES]
    assert all(w >= 0 for w in learned)
    assert abs(sum(learned) - 1.0) < 1e-9
    assert out["engagement"].weight > 0.9
    assert out["engagement"].heldout_auc > out["engagement"].default_heldout_auc
    assert out["engagement"].heldout_auc > 0.95
    assert out["frequency"].train_rows + out["frequency"].heldout_rows == 600


def test_judgements_with_one_value_give_no_weights(spark):
    scored = _scored(spark, n=50)
    judgements = scored.select("channel_id", F.lit(1).alias("judgement"))
    rows = weights.fit_score_weights(scored, judgements).collect()
    assert [r.weight for r in rows] == [None] * 4
    assert all(r.heldout_auc is None and r.default_heldout_auc is None for r in rows)


def test_heldout_split_is_stable_and_near_its_share(spark):
    ids = spark.range(20_000).select(F.col("id").cast("string").alias("channel_id"))
    first = ids.where(weights.is_heldout("channel_id", 0.25, 17)).collect()
    second = ids.repartition(7).where(weights.is_heldout("channel_id", 0.25, 17)).collect()
    assert sorted(r.channel_id for r in first) == sorted(r.channel_id for r in second)
    assert 4_500 < len(first) < 5_500
