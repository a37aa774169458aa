"""Predict whether a run will fail from the information available when it starts."""

import json
from datetime import datetime

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.functions.parsing import parse_job_message
from rillworks.functions.times import timestamp_literal
from rillworks.learning.fitting import LogisticModel, fit_logistic, probability
from rillworks.operators.runs import parse_run_events
from rillworks.plans.lineage import checkpoint

FEATURES = ("job_kind", "queue")
# Feature hashing keeps the model size fixed regardless of the number of job kinds and queues.
HASH_BUCKETS_PER_FEATURE = 2048


def predict_failure_risk(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return `run_id, failed, risk` for the runs that first start at or after `cutoff`.

    A logistic regression is trained on messages before the cutoff, using the job kind and queue from
    each run's first start message as features. `failed` is the actual outcome (null while the run is
    in progress) and is not used for scoring. Without usable training data, every risk is 0.5.
    """
    state = F.col("state")
    before_cutoff = F.col("rec_time") < timestamp_literal(cutoff)
    start_event = F.struct(
        "rec_time",
        "job_kind",
        parse_job_message(F.col("rec_value")).queue.alias("queue"),
    )

    def has_failed(event_filter: Column) -> Column:
        return F.bool_or(F.when(event_filter & (state != "start"), state == "fail"))

    runs = checkpoint(
        parse_run_events(records, "start", "done", "fail")
        .groupBy("run_id")
        .agg(
            F.min(F.when(state == "start", start_event)).alias("start"),
            has_failed(F.lit(True)).alias("failed"),
            has_failed(before_cutoff).cast("double").alias("label"),
        )
        .select("run_id", "start.*", "failed", "label")
    )
    buckets = {
        name: F.pmod(F.hash(name), F.lit(HASH_BUCKETS_PER_FEATURE)) for name in FEATURES
    }
    model = _fit_risk_model(
        runs.filter(before_cutoff & F.col("label").isNotNull()), buckets
    )

    log_odds = F.lit(0.0)
    if model is not None:
        coefficients = F.from_json(F.lit(json.dumps(model.slopes)), "array<double>")
        effects = [
            coefficients[i * HASH_BUCKETS_PER_FEATURE + bucket]
            for i, bucket in enumerate(buckets.values())
        ]
        log_odds = model.intercept + sum(effects)
    return runs.filter(~before_cutoff).select(
        "run_id", "failed", probability(log_odds).alias("risk")
    )


def _fit_risk_model(
    runs: DataFrame, buckets: dict[str, Column]
) -> LogisticModel | None:
    metadata = {"ml_attr": {"type": "nominal", "num_vals": HASH_BUCKETS_PER_FEATURE}}
    train_df = runs.select(
        "label",
        *[bucket.alias(name, metadata=metadata) for name, bucket in buckets.items()],
    )
    one_hot_cols = [f"{name}_flags" for name in buckets]
    encoded_df = (
        OneHotEncoder(inputCols=list(buckets), outputCols=one_hot_cols, dropLast=False)
        .fit(train_df)
        .transform(train_df)
    )
    features_df = VectorAssembler(
        inputCols=one_hot_cols, outputCol="features"
    ).transform(encoded_df)
    return fit_logistic(
        features_df.select("features", "label"), regParam=0.001, standardization=False
    )
