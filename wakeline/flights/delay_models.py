"""Flight delay models: a late-departure classifier and an arrival-delay regressor scored at take-off.

Both use a time-based split: they train on legs before a cutoff date and are evaluated on legs from that date on.
"""

import logging
import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    month,
    stddev_pop,
    weekday,
    when,
)

from wakeline.flights.legs import LATE_MINUTES, ROUTE
from wakeline.flights.rotations import MIN_TURN_MINUTES, with_inbound
from wakeline.functions.clocks import clock_hour
from wakeline.functions.numbers import null_as_false, or_zero
from wakeline.operators.learning import (
    ESTIMATE_COLUMN,
    TrainingResult,
    evaluate_classifier,
    build_constant_model,
    fit_classifier,
    predict,
    save_model,
)
from wakeline.sources.scratch import materialize

log = logging.getLogger(__name__)

TEST_SPLIT_START = date(2025, 1, 1)
_LEG_KEY_COLUMNS = ("fl_date", "tail_num", *ROUTE)
_DEPARTURE_OUTPUT_COLUMNS = (
    *_LEG_KEY_COLUMNS,
    "crs_dep_time",
    "dep_late",
    "probability",
)
_ARRIVAL_OUTPUT_COLUMNS = (
    *_LEG_KEY_COLUMNS,
    "dep_delay",
    "arr_delay",
    "predicted_delay",
)
_DEPARTURE_CATEGORICAL_COLUMNS = (
    "origin_airport_id",
    "op_unique_carrier",
    "dep_hour",
    "weekday",
    "month",
)
_ARRIVAL_CATEGORICAL_COLUMNS = (*ROUTE, "op_unique_carrier")
# L2 regularization strength, as an equivalent number of legs. Shrinks rare airports toward the mean.
_PRIOR_LEGS = 5.0
# The loss is quadratic for residuals up to this many minutes and linear beyond.
_HUBER_DELTA_MINUTES = 15.0
_IRLS_ITERATIONS = 3


def train_late_departures(
    legs: DataFrame, model_path: str, test_from: date = TEST_SPLIT_START
) -> TrainingResult:
    """Train and save a logistic regression model for late departures, then score the test set.

    Features come from the leg's schedule and the outcome of the aircraft's previous scheduled leg, never from the
    leg's own actual times. The main feature is the overrun: the inbound delay in excess of the ground time.
    """
    examples = materialize(_build_departure_examples(legs), "departure_examples")
    train_df = examples.filter(col("fl_date") < test_from).withColumn(
        "label", col("dep_late").cast("double")
    )
    penalty = _PRIOR_LEGS / max(train_df.count(), 1)
    estimator = LogisticRegression(
        probabilityCol=ESTIMATE_COLUMN,
        regParam=penalty,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    pipeline = Pipeline(
        stages=[
            *_build_feature_stages(
                _departure_features(), _DEPARTURE_CATEGORICAL_COLUMNS
            ),
            estimator,
        ]
    )
    model, base_rate = fit_classifier(pipeline, train_df)
    save_model(legs.sparkSession, model, model_path)

    scored = predict(
        model, examples.filter(col("fl_date") >= test_from), "probability"
    ).select(*_DEPARTURE_OUTPUT_COLUMNS)
    metrics = evaluate_classifier(scored, "dep_late", "probability", base_rate)
    log.info("late-departure model on the held-out legs: %s", metrics)
    return TrainingResult(scored, metrics)


def score_late_departures(legs: DataFrame, model_path: str) -> DataFrame:
    """Predict late-departure probabilities with a saved model. ``legs`` must include each aircraft's earlier legs."""
    model = PipelineModel.load(str(model_path))
    return predict(model, _build_departure_examples(legs), "probability").select(
        *_DEPARTURE_OUTPUT_COLUMNS
    )


def train_arrival_delays(
    legs: DataFrame, model_path: str, test_from: date = TEST_SPLIT_START
) -> TrainingResult:
    """Train and save a linear model of the delay minutes added after gate departure, then score the test set.

    Taxi time, relative to the scheduled duration for the distance, explains most of the added delay. Huber loss
    makes the fit robust to outliers.
    """
    examples = _build_arrival_examples(legs.filter(col("arr_delay").isNotNull()))
    train_df = examples.filter(col("fl_date") < test_from).withColumn(
        "label", col("arr_delay") - col("dep_delay")
    )
    label_stddev, label_mean = train_df.agg(stddev_pop("label"), avg("label")).first()
    if label_stddev:
        model = _fit_huber_regression(train_df)
    else:
        model = build_constant_model(label_mean or 0.0)
    save_model(legs.sparkSession, model, model_path)

    scored = _predict_arrivals(model, examples.filter(col("fl_date") >= test_from))
    metrics = scored.agg(
        count("*").alias("rows"),
        avg(F.abs(col("arr_delay") - col("predicted_delay"))).alias("mean_error"),
        avg(F.abs(col("arr_delay") - col("dep_delay"))).alias("baseline_mean_error"),
    ).first()
    log.info("arrival-delay model on the held-out legs: %s", metrics.asDict())
    return TrainingResult(scored, metrics.asDict())


def score_arrival_delays(legs: DataFrame, model_path: str) -> DataFrame:
    """Predict arrival delays with a saved model for legs with a non-null departure delay."""
    return _predict_arrivals(
        PipelineModel.load(str(model_path)), _build_arrival_examples(legs)
    )


def _fit_huber_regression(train_df: DataFrame) -> PipelineModel:
    """Minimize Huber loss by iteratively reweighted least squares, weighting large residuals inversely to their size."""
    feature_model = Pipeline(
        stages=_build_feature_stages(_arrival_features(), _ARRIVAL_CATEGORICAL_COLUMNS)
    ).fit(train_df)
    encoded = feature_model.transform(train_df)
    scored = encoded.withColumn(ESTIMATE_COLUMN, lit(0.0))
    weight = col("weight")
    label = col("label")
    for _ in range(_IRLS_ITERATIONS):
        clamped_residual = greatest(
            F.abs(label - col(ESTIMATE_COLUMN)), lit(_HUBER_DELTA_MINUTES)
        )
        weighted = scored.withColumn(
            "weight", _HUBER_DELTA_MINUTES / clamped_residual
        ).drop(ESTIMATE_COLUMN)
        weight_sum, label_sum, label_sq_sum = weighted.agg(
            *(F.sum(weight * label**power) for power in range(3))
        ).first()
        # MLlib divides the penalty by the label's standard deviation.
        penalty = (
            _PRIOR_LEGS
            * math.sqrt(
                max(label_sq_sum / weight_sum - (label_sum / weight_sum) ** 2, 0)
            )
            / weight_sum
        )
        estimator = LinearRegression(
            predictionCol=ESTIMATE_COLUMN,
            weightCol="weight",
            regParam=penalty,
            standardization=False,
        )
        regression_model = estimator.fit(weighted)
        scored = regression_model.transform(encoded)
    return PipelineModel([*feature_model.stages, regression_model])


def _departure_features() -> dict[str, Column]:
    """Return departure features. Piecewise-linear overrun terms let the probability rise steeply near the late threshold."""
    overrun = col("overrun")

    def overrun_segment(low: int, high: int) -> Column:
        return _hinge(overrun, low) - _hinge(overrun, high)

    return {
        "slack": log1p(_hinge(-overrun, MIN_TURN_MINUTES) / 60),
        "tight_turn": overrun_segment(-MIN_TURN_MINUTES, 0) / 10,
        "small_overrun": overrun_segment(0, LATE_MINUTES) / 5,
        "large_overrun": overrun_segment(LATE_MINUTES, 2 * LATE_MINUTES) / 5,
        "huge_overrun": log1p(_hinge(overrun, 2 * LATE_MINUTES) / 60),
        "forced_late": null_as_false(overrun > LATE_MINUTES).cast("double") * 3,
        "inbound_lateness": log1p(_hinge(col("inbound_delay"), 0) / 60),
        "unconnected_lateness": log1p(
            _hinge(when(overrun.isNull(), col("inbound_delay")), 0) / 60
        ),
        "unconnected": overrun.isNull().cast("double"),
    }


def _build_departure_examples(legs: DataFrame) -> DataFrame:
    return with_inbound(legs).select(
        *_LEG_KEY_COLUMNS,
        "crs_dep_time",
        "op_unique_carrier",
        col("dep_del_15").alias("dep_late"),
        coalesce(clock_hour("crs_dep_time"), lit(-1)).alias("dep_hour"),
        weekday("fl_date").alias("weekday"),
        month("fl_date").alias("month"),
        *(expr.alias(name) for name, expr in _departure_features().items()),
    )


def _arrival_features() -> dict[str, Column]:
    """Return arrival features. Nulls are imputed as 0, with missing-value indicators scaled up to limit L2 shrinkage."""
    has_schedule = col("crs_elapsed_time").isNotNull() & col("distance").isNotNull()
    return {
        "taxi_minutes": or_zero("taxi_out"),
        "no_taxi_time": col("taxi_out").isNull().cast("double") * 100,
        "scheduled_minutes": or_zero(when(has_schedule, col("crs_elapsed_time"))),
        "miles": or_zero(when(has_schedule, col("distance"))),
        "no_schedule": (~has_schedule).cast("double") * 100,
        "left_late_by": log1p(_hinge(col("dep_delay"), 0) / 60) * 60,
    }


def _build_arrival_examples(legs: DataFrame) -> DataFrame:
    feature_columns = [expr.alias(name) for name, expr in _arrival_features().items()]
    departed_legs = legs.filter(col("dep_delay").isNotNull())
    return departed_legs.select(
        *_LEG_KEY_COLUMNS,
        "op_unique_carrier",
        "dep_delay",
        "arr_delay",
        *feature_columns,
    )


def _predict_arrivals(model: PipelineModel, examples: DataFrame) -> DataFrame:
    scored = predict(model, examples, "lost").withColumn(
        "predicted_delay", col("dep_delay") + col("lost")
    )
    return scored.select(*_ARRIVAL_OUTPUT_COLUMNS)


def _hinge(value: Column, threshold: float) -> Column:
    """Return ``max(value - threshold, 0)``, or 0 if the value is null."""
    return greatest(value - threshold, lit(0.0))


def _build_feature_stages(
    numeric_columns: Sequence[str], categorical_columns: Sequence[str]
) -> list[Estimator | Transformer]:
    """Build stages that one-hot encode categorical columns (unseen values as all zeros) and assemble ``features``."""
    indexed = [f"{name}_index" for name in categorical_columns]
    encoded = [f"{name}_dummies" for name in categorical_columns]
    return [
        StringIndexer(
            inputCols=categorical_columns, outputCols=indexed, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=indexed, outputCols=encoded),
        VectorAssembler(inputCols=[*numeric_columns, *encoded], outputCol="features"),
    ]
