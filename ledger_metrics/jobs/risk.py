"""Train, save and evaluate a model that predicts which operators will be flagged offline."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from ledger_metrics.operators.risk import FEATURES, risk_examples
from ledger_metrics.operators.stakes import OPERATOR_EPOCH_KEY, detect_offline
from ledger_metrics.sources.files import materialize, scratch_folder
from ledger_metrics.sources.store import Store

logger = logging.getLogger(__name__)

SCORES_TABLE = "risk_scores"
EVALUATION_TABLE = "risk_evaluation"


@dataclass(frozen=True)
class RiskRun:
    """Result of a training run: the model path, held-out scores and ROC AUC (``None`` if undefined)."""

    model_folder: str
    scores: DataFrame
    auc: float | None


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(array(*FEATURES)))


def _with_label(examples: DataFrame) -> DataFrame:
    return examples.withColumn("label", col("flagged").cast("double"))


def _fit(train_df: DataFrame) -> LogisticRegressionModel:
    # Add one all-zero example per class as a prior, so the model can be fitted even with no flagged examples.
    prior = train_df.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("boolean").alias("flagged")
    )
    augmented_df = train_df.unionByName(prior, allowMissingColumns=True).fillna(
        0, FEATURES
    )
    return LogisticRegression(regParam=0.001, tol=1e-4).fit(
        _with_label(_with_features(augmented_df))
    )


def score(examples: DataFrame, model_folder: str) -> DataFrame:
    """Score ``risk_examples`` rows with the saved model. ``risk`` is the probability of being flagged."""
    model = (
        LogisticRegressionModel.read().session(examples.sparkSession).load(model_folder)
    )
    scored = model.transform(_with_features(examples))
    return scored.select(
        *OPERATOR_EPOCH_KEY,
        "flagged",
        vector_to_array(col("probability"))[1].alias("risk"),
    )


def train_risk_model(operator_epochs: DataFrame, store: Store) -> RiskRun:
    """Fit a logistic regression on each domain's older epochs, save it, and score the most recent 20%.

    Writes the model under ``risk_models`` and overwrites the ``risk_scores`` and ``risk_evaluation`` tables.
    """
    model_folder = store.path(f"risk_models/{uuid.uuid4().hex}")
    with scratch_folder(store.spark) as scratch:
        examples = materialize(
            risk_examples(materialize(detect_offline(operator_epochs), scratch)),
            scratch,
        )
        _fit(examples.filter(~col("held_out"))).write().session(store.spark).save(
            model_folder
        )
        scores = store.table(SCORES_TABLE).replace(
            score(examples.filter("held_out"), model_folder)
        )

    auc = None
    if scores.agg(F.min("flagged") < F.max("flagged")).first()[0]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            _with_label(scores)
        )
    logger.info(
        "risk model %s: held-out area under the ROC curve is %s", model_folder, auc
    )
    evaluation = scores.agg(
        lit(model_folder).alias("model_folder"),
        lit(auc).cast("double").alias("auc"),
        count("*").alias("examples"),
        avg(col("flagged").cast("int")).alias("flagged_share"),
        avg("risk").alias("mean_risk"),
    )
    store.table(EVALUATION_TABLE).replace(evaluation)
    return RiskRun(model_folder, scores, auc)
