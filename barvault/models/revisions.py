"""Predict which newly delivered bars the source will later revise, so that repairs can target them."""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    struct,
    when,
)

from barvault.functions.bars import bar_values, null_measures
from barvault.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_div
from barvault.models.linear import LinearScore
from barvault.operators.filters import filter_base_interval
from barvault.operators.joins import broadcast_if_small
from barvault.schema import DELIVERY_ORDER, PRICE_COLUMNS, REPAIR, VOLUME_COLUMNS
from barvault.scratch import checkpoint, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RevisionRisk:
    """The fitted model, each key's predicted ``risk``, and the ROC AUC on the held-out keys (None if undefined)."""

    model: LinearScore
    rows: DataFrame
    held_out_auc: float | None


def _feature_columns() -> dict[str, Column]:
    """Return the features available at a bar's first delivery, derived from its values, request and batch."""
    age_ms = col("fetched_at_ms") - col("close_time")
    close = col("close")
    trades = col("number_of_trades")
    return {
        "still_open": age_ms <= 0,
        "within_an_hour": age_ms <= HOUR_MS,
        "within_a_day": age_ms <= DAY_MS,
        "log_age": log1p(greatest(age_ms, lit(0)) / MINUTE_MS),
        "is_repair": col("reason") == REPAIR,
        "lacks_a_measure": null_measures() > 0,
        "is_implausible": (least(*PRICE_COLUMNS) <= 0)
        | (least(*VOLUME_COLUMNS) < 0)
        | (col("high") < col("low")),
        "closes_at_an_extreme": (close == col("high")) | (close == col("low")),
        "is_off_grid": pmod("open_time", lit(MINUTE_MS)) != 0,
        "has_no_trades": trades <= 0,
        "relative_trades": asinh(trades) - asinh("batch_most_trades"),
        "is_newest_of_batch": col("open_time") == col("batch_newest"),
        "log_batch_size": asinh("batch_last_pos"),
    }


def build_revision_examples(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Build features from the first delivery of each base-interval key, if its request was logged.

    The ``revised`` label is true if the last delivery differs from the first, and null if there was only one.
    Keys on odd minutes are marked ``held_out``.
    """
    feed = filter_base_interval(feed)
    version = struct(struct(*DELIVERY_ORDER).alias("id"), bar_values().alias("bar"))
    first_last = feed.groupBy("open_time", "symbol").agg(
        F.min(version).alias("first"), F.max(version).alias("last")
    )
    revised = when(
        col("first.id") != col("last.id"), col("first.bar") != col("last.bar")
    )
    batch_stats = feed.groupBy("batch_id").agg(
        F.max("pos").alias("batch_last_pos"),
        F.max("open_time").alias("batch_newest"),
        F.max("number_of_trades").alias("batch_most_trades"),
    )
    batch_context = requests.select("batch_id", "reason", "fetched_at_ms").join(
        batch_stats, "batch_id"
    )
    return (
        first_last.select(
            "symbol",
            "open_time",
            "first.id.batch_id",
            "first.bar.*",
            revised.alias("revised"),
        )
        .join(broadcast_if_small(checkpoint(batch_context)), "batch_id")
        .select(
            "symbol",
            "open_time",
            "revised",
            (floor_div("open_time", MINUTE_MS).bitwiseAND(1) == 1).alias("held_out"),
            *[
                coalesce(value.cast("double"), lit(0.0)).alias(name)
                for name, value in _feature_columns().items()
            ],
        )
    )


def predict_revisions(feed: DataFrame, requests: DataFrame) -> RevisionRisk:
    """Fit a logistic regression on the labelled keys that are not held out, and score every key.

    If the training set does not contain both classes, every key gets the same smoothed base rate.
    """
    examples = materialize(build_revision_examples(feed, requests))
    revised = col("revised")
    held_out = col("held_out")
    num_revised, num_unchanged, *held_out_counts = examples.agg(
        *[
            count_if(split & outcome)
            for split in (~held_out, held_out)
            for outcome in (revised, ~revised)
        ]
    ).first()
    model = LinearScore(math.log((num_revised + 1) / (num_unchanged + 1)))
    if num_revised and num_unchanged:
        estimator = LogisticRegression(regParam=1e-2, maxIter=30, tol=1e-4)
        model = LinearScore.fit(
            estimator,
            examples.filter(~held_out & revised.isNotNull()),
            list(_feature_columns()),
            revised,
        )

    scored = examples.select(
        "symbol",
        "open_time",
        revised,
        held_out,
        (1 / (1 + exp(-model.column()))).alias("risk"),
    )
    auc = None
    if all(held_out_counts):
        test_df = scored.filter(held_out & revised.isNotNull()).select(
            "risk", revised.cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(test_df)
    log.info("area under the ROC curve of the revision risk on held-out bars: %s", auc)
    return RevisionRisk(model, scored, auc)
