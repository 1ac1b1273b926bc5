"""Shared helpers for fitting, saving and scoring models, and evaluating them on held-out data."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, lit, log, when
from pyspark.sql.types import DoubleType

from wakeline.sources.sinks import publishing

ESTIMATE_COLUMN = "estimate"
_MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class TrainingResult:
    """The rows scored by a newly trained model, and its evaluation metrics on held-out data."""

    scored: DataFrame
    quality: dict[str, float | None]


def build_constant_model(value: float) -> PipelineModel:
    """Build a model that predicts ``value`` for every row, as a fallback when training data is insufficient."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, DOUBLE({value!r}) AS {ESTIMATE_COLUMN} FROM __THIS__"
            )
        ]
    )


def fit_classifier(
    pipeline: Pipeline, train_df: DataFrame
) -> tuple[PipelineModel, float]:
    """Fit a classifier to a 0/1 ``label`` and return the model and the base rate.

    If either class is missing, fall back to a constant model that predicts the Laplace-smoothed base rate.
    """
    count, positives = train_df.agg(F.count("*"), count_if(col("label") == 1)).first()
    if 0 < positives < count:
        return pipeline.fit(train_df), positives / count
    smoothed_rate = (positives + 1) / (count + 2)
    return build_constant_model(smoothed_rate), smoothed_rate


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Replace the model at ``path`` via a staging path, so that scoring jobs never load a partially written model."""
    with publishing(spark, path) as staging_path:
        model.write().save(staging_path)


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the model's prediction as ``output_col``. For a classifier, this is the probability of label 1."""
    scored = model.transform(df)
    is_scalar = isinstance(scored.schema[ESTIMATE_COLUMN].dataType, DoubleType)
    return scored.select(
        *df.columns,
        (
            col(ESTIMATE_COLUMN) if is_scalar else vector_to_array(ESTIMATE_COLUMN)[1]
        ).alias(output_col),
    )


def evaluate_classifier(
    scored: DataFrame, label_col: str, probability_col: str, base_rate: float
) -> dict[str, float | None]:
    """Compute ROC AUC and log loss, along with the baseline log loss of always predicting ``base_rate``."""

    def log_loss(probability: Column) -> Column:
        true_class_probability = when(col(label_col), probability).otherwise(
            1 - probability
        )
        return -avg(log(greatest(true_class_probability, lit(_MIN_PROBABILITY))))

    metrics = scored.agg(
        F.count("*").alias("rows"),
        count_if(label_col).alias("positives"),
        log_loss(col(probability_col)).alias("log_loss"),
        log_loss(lit(base_rate)).alias("baseline_log_loss"),
    ).first()
    auc = None
    if 0 < metrics.positives < metrics.rows:
        labelled = scored.withColumn("label", col(label_col).cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
            labelled
        )
    return metrics.asDict() | {"auc": auc}
