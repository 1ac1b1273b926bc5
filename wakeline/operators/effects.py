"""Additive effects of categorical factors, estimated by ridge regression with MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Effects:
    """Fitted effects. ``levels`` has one row per factor level with its ``effect``, and nulls for the other factors."""

    levels: DataFrame
    slopes: dict[str, float]
    residual_sd: float

    def of(self, factor: str) -> DataFrame:
        """Return ``(factor, effect)`` for each level of the given factor."""
        return self.levels.select(factor, "effect").dropna(subset=factor)


def fit_effects(
    df: DataFrame,
    factors: Sequence[str],
    penalty: float,
    covariates: Sequence[str] = (),
) -> Effects:
    """Minimise ``sum(weight * (outcome - effects - slopes * covariates)^2) + penalty * sum(coefficient^2)``.

    ``df`` must have non-null ``outcome``, ``weight``, factor and covariate columns, and is scanned
    several times. No intercept is fitted, so centre the outcome first.

    MLlib rescales its own penalty by the outcome's standard deviation and drops constant columns. The penalty is
    therefore applied as one pseudo-observation per coefficient, which shrinks it towards zero with that weight.
    """
    prior_columns = {"outcome": lit(0.0), "weight": lit(penalty)}
    priors = _build_pseudo_observations(df, factors, covariates).withColumns(
        prior_columns
    )
    if df.isEmpty():
        return Effects(
            priors.select(*factors, lit(0.0).alias("effect")),
            dict.fromkeys(covariates, 0.0),
            0.0,
        )

    index_cols = [f"{name}_index" for name in factors]
    dummy_cols = [f"{name}_dummies" for name in factors]
    indexer = StringIndexer(
        inputCols=factors, outputCols=index_cols, handleInvalid="keep"
    ).fit(df)
    # Nulls get the last index, which the encoder drops, so they encode as all zeros and contribute no effect.
    encoder = OneHotEncoder(inputCols=index_cols, outputCols=dummy_cols).fit(
        indexer.transform(df)
    )
    assembler = VectorAssembler(
        inputCols=[*covariates, *dummy_cols], outputCol="features"
    )

    def encode(input_df: DataFrame) -> DataFrame:
        return assembler.transform(encoder.transform(indexer.transform(input_df)))

    regression = LinearRegression(
        labelCol="outcome",
        weightCol="weight",
        fitIntercept=False,
        maxIter=2000,
        tol=1e-14,
    )
    model = regression.fit(encode(df.select(*priors.columns).union(priors)))
    levels = model.transform(encode(priors)).select(
        *factors, col("prediction").alias("effect")
    )
    slopes = {
        name: float(model.coefficients[index]) for index, name in enumerate(covariates)
    }
    return Effects(levels, slopes, model.evaluate(encode(df)).rootMeanSquaredError)


def _build_pseudo_observations(
    df: DataFrame, factors: Sequence[str], covariates: Sequence[str]
) -> DataFrame:
    """Build one row per coefficient, with only the corresponding factor level or covariate set."""
    zeros = {name: lit(0.0) for name in covariates}
    observations = (
        df.groupingSets([[name] for name in factors], *factors)
        .count()
        .select(*factors)
        .withColumns(zeros)
    )
    for name in covariates:
        unit_row = (
            df.sparkSession.range(1, numPartitions=1)
            .withColumns(zeros | {name: lit(1.0)})
            .drop("id")
        )
        observations = observations.unionByName(unit_row, allowMissingColumns=True)
    return observations
