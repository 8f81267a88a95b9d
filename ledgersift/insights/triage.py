"""Predict the probability that a fraud alert is a true positive from historical alert dispositions."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.concurrency import run_in_parallel
from ledgersift.functions.dates import start_of_day
from ledgersift.functions.sql import literal, alias_expressions
from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import lookup
from ledgersift.operators.ranking import running_total
from ledgersift.operators.staging import stage, stage_if_costly
from ledgersift.sources.warehouse import Warehouse

_LABEL = "CASE disposition WHEN 'true_positive' THEN 1 WHEN 'false_positive' THEN 0 END"

# Numeric features are centred and scaled manually so they can share one L2 penalty with the categorical features.
_FEATURES = {
    "centred_score": "coalesce(4 * (score - 0.5), 0D)",
    "score_is_missing": "double(score IS NULL)",
    "log_amount": "coalesce(log1p(double(amount)) - 3, 0D)",
    "paid_at_night": "coalesce(double(pmod(unix_seconds(txn_ts), 86400) < 6 * 3600), 0D)",
    "rule_name": "rule_name",
    "channel": "channel",
    "risk_rating": "risk_rating",
}

# Feature hashing needs no vocabulary, so the model has a fixed size and tolerates unseen categories.
_NUM_FEATURES = 4096

# Divided by the training row count to get the L2 penalty, which stabilises small samples and decays for large ones.
_REGULARIZATION_SCALE = 2.0


def build_alert_features(
    alerts: DataFrame, payments: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return the ``label``, raw ``score`` and features of each cleaned alert that has a timestamp."""
    payment_details = payments.select(
        "transaction_id", "merchant_id", "amount", "channel", "txn_ts"
    )
    joined = stage_if_costly(
        lookup(
            alerts.where("triggered_at IS NOT NULL"),
            payment_details,
            ["transaction_id"],
        )
    )
    enriched = lookup(
        joined, merchants.select("merchant_id", "risk_rating"), ["merchant_id"]
    )
    return enriched.selectExpr(
        "alert_id",
        "triggered_at",
        "score",
        f"{_LABEL} AS label",
        *alias_expressions(_FEATURES),
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression to the labelled examples. Return ``None`` unless both classes are present."""
    labelled = examples.where("label IS NOT NULL")
    num_rows, num_positives = labelled.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if not 0 < num_positives < num_rows:
        return None
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_NUM_FEATURES
    )
    lr = LogisticRegression(
        regParam=_REGULARIZATION_SCALE / num_rows,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, lr]).fit(labelled)


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of a true positive, defaulting to 0.5 if there is no model."""
    if model is None:
        return examples.withColumn("probability", F.lit(0.5))
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and the raw score over labelled alerts that have both scores."""
    scores = predictions.where("label IS NOT NULL AND score IS NOT NULL").selectExpr(
        "label",
        "stack(2, 'model', probability, 'raw_score', score) AS (ranking, value)",
    )
    counts = summarise(
        scores,
        ["ranking", "value"],
        positives="count_if(label = 1)",
        negatives="count_if(label = 0)",
    )
    counts = running_total(
        counts, ["ranking"], ["value"], "negatives", "negatives_so_far"
    )
    return summarise(
        counts.selectExpr("*", "negatives_so_far - negatives / 2 AS beaten"),
        ["ranking"],
        true_alerts="sum(positives)",
        false_alerts="sum(negatives)",
        area_under_roc="try_divide(sum(positives * beaten), double(sum(positives)) * sum(negatives))",
    )


def triage_alerts(examples: DataFrame, cutoff: date, warehouse: Warehouse) -> DataFrame:
    """Train on the alerts before ``cutoff`` and score the rest as a holdout set.

    Saves the model, the scores and the evaluation metrics under ``triage/``.
    """
    examples = stage(examples.hint("rebalance"))
    is_train = f"triggered_at < {start_of_day(literal(cutoff))}"
    model = train(examples.where(is_train))

    def save_scores() -> DataFrame:
        scored = predict(model, examples.where(f"NOT {is_train}")).select(
            "alert_id", "label", "score", "probability"
        )
        published = warehouse.publish("triage/scores", scored)
        warehouse.write("triage/held_out_quality", evaluate_auc(published))
        return published.drop("score")

    def save_model() -> None:
        if model is not None:
            model.write().overwrite().save(warehouse.path("triage/model"))

    return run_in_parallel(warehouse.spark, [save_scores, save_model])[0]
