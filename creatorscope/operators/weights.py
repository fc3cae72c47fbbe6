"""Fit the channel score's weights to reviewer judgements.

The channel score is a weighted sum of four components in ``[0, 1]``
(frequency, recency, cadence, engagement). Given judgements of channels
(1 = a reviewer approved the channel, 0 = rejected), this fits a logistic
regression of the judgement on the components with non-negative
coefficients (Spark ML, trained on the executors with L-BFGS-B) and rescales
the coefficients to sum to 1, so learned scores stay on the scale of the
fixed weights and rank channels the same way the model does.

Rows are split into training and held-out rows by a hash of the channel id,
so the split is the same on every run and after any recomputation. The
area under the ROC curve on the held-out rows is reported for the learned
weights and for the fixed ones, so a reader can see whether the fit helps.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creatorscope import config, session
from creatorscope.operators import ranking

# Score components in the order of the weights tuple, with their report names.
COMPONENTS = ("freq_norm", "recency", "cadence_score", "engagement_score")
COMPONENT_NAMES = ("frequency", "recency", "cadence", "engagement")

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("component", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("default_weight", T.DoubleType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("heldout_auc", T.DoubleType()),
        T.StructField("default_heldout_auc", T.DoubleType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("heldout_rows", T.LongType()),
    ]
)


def is_heldout(key: str, share: float, seed: int) -> F.Column:
    """Stable split: a row is held out when the hash of its key falls in the share."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(10_000))
    return bucket < F.lit(int(round(share * 10_000)))


def labelled_components(scored: DataFrame, judgements: DataFrame) -> DataFrame:
    """Scored channel rows with a judgement: components, fixed score and ``label``.

    ``judgements`` holds ``channel_id`` and ``judgement`` (0 or 1; NULL
    rows are ignored). A channel judged several times counts once per
    judgement.
    """
    judged = judgements.where(F.col("judgement").isNotNull()).select(
        "channel_id", F.col("judgement").cast("double").alias("label")
    )
    return scored.select("channel_id", *COMPONENTS, "final_score").join(judged, "channel_id")


def latest_judgements(judgements: DataFrame) -> DataFrame:
    """Each judged channel's ``judgement`` (1 approved, 0 rejected): the latest one.

    Ties on ``judged_at`` go to the larger ``judgement_id``; rows with another
    or no judgement do not count.
    """
    latest = F.max(F.struct("judged_at", "judgement_id", "judgement")).alias("_latest")
    valid = judgements.where(F.col("judgement").isin(0, 1) & F.col("channel_id").isNotNull())
    return valid.groupBy("channel_id").agg(latest).select("channel_id", "_latest.judgement")


def evaluate_channel_scores(scored: DataFrame, judgements: DataFrame) -> DataFrame:
    """How well each score measure separates approved from rejected channels.

    ``agreement`` is the share of pairs of an approved and a rejected channel
    in which the approved one has the higher value; equal values count one
    half. It follows from the ranks of the approved channels, so no pair is
    formed. It is NULL when there is no pair. A channel scored under several
    names counts once, with its greatest value.
    """
    measures = [*COMPONENTS, "final_score"]
    channels = scored.groupBy("channel_id").agg(*[F.max(m).alias(m) for m in measures])
    judged = channels.join(latest_judgements(judgements), "channel_id")
    values = judged.unpivot(["channel_id", "judgement"], measures, "measure", "value")
    placed = ranking.global_rank(values, [F.col("measure"), F.col("value"), F.col("channel_id")], "place")
    # Equal values share the mean of their places.
    ties = placed.groupBy("measure", "value").agg(
        F.sum("judgement").alias("approved"),
        F.count("*").alias("channels"),
        F.min("place").alias("start"),
        ((F.min("place") + F.max("place")) / 2).alias("place"),
    )
    totals = ties.groupBy("measure").agg(
        F.sum("approved").alias("approved"),
        F.sum(F.col("channels") - F.col("approved")).alias("rejected"),
        F.sum(F.col("approved") * F.col("place")).alias("places"),
        F.min("start").alias("start"),
    )
    a, r = F.col("approved"), F.col("rejected")
    wins = F.col("places") - a * (F.col("start") - 1) - a * (a + 1) / 2
    every = scored.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return every.join(totals, "measure", "left").select(
        "measure",
        F.coalesce(a, F.lit(0)).cast("long").alias("approved"),
        F.coalesce(r, F.lit(0)).cast("long").alias("rejected"),
        F.when((a > 0) & (r > 0), wins / (a * r)).alias("agreement"),
    )


def _auc(df: DataFrame, score: str) -> float | None:
    labels = df.agg(F.min("label").alias("lo"), F.max("label").alias("hi")).first()
    if labels.lo is None or labels.lo == labels.hi:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", metricName="areaUnderROC")
    return float(evaluator.evaluate(df.select(F.col(score).cast("double").alias(score), "label")))


def fit_score_weights(
    scored: DataFrame,
    judgements: DataFrame,
    heldout_share: float = 0.25,
    seed: int = 17,
    default_weights: tuple[float, float, float, float] = config.SCORE_WEIGHTS,
) -> DataFrame:
    """One row per score component: the learned weight beside the fixed one.

    ``weight`` is NULL for every component when no coefficient is positive
    (the judgements carry no signal the components can use). The AUC
    columns are NULL when the held-out rows hold only one judgement value.
    """
    spark = scored.sparkSession
    session.checkpoint_root(spark)
    data = labelled_components(scored, judgements).withColumn("_heldout", is_heldout("channel_id", heldout_share, seed))
    data = data.checkpoint()
    train = data.where(~F.col("_heldout"))
    heldout = data.where(F.col("_heldout"))
    assembled = VectorAssembler(inputCols=list(COMPONENTS), outputCol="features").transform(train)
    n_train, n_heldout = train.count(), heldout.count()
    coefficients = [0.0] * len(COMPONENTS)
    trainable = assembled.agg(F.count_distinct("label").alias("n")).first().n == 2
    if trainable:
        model = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            regParam=0.0,
            standardization=False,
            lowerBoundsOnCoefficients=Matrices.dense(1, len(COMPONENTS), [0.0] * len(COMPONENTS)),
        ).fit(assembled)
        coefficients = [float(c) for c in model.coefficients.toArray()]
    total = sum(coefficients)
    learned = [c / total for c in coefficients] if total > 0 else [None] * len(COMPONENTS)
    if total > 0:
        learned_score = sum(F.col(c) * F.lit(w) for c, w in zip(COMPONENTS, learned))
        heldout_auc = _auc(heldout.withColumn("_learned", learned_score), "_learned")
    else:
        heldout_auc = None
    default_auc = _auc(heldout, "final_score")
    rows = [
        (name, w, float(d), c, heldout_auc, default_auc, n_train, n_heldout)
        for name, w, d, c in zip(COMPONENT_NAMES, learned, default_weights, coefficients)
    ]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)
