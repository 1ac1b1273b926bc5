"""User behaviour models: a bot classifier trained on moderator reviews, and unsupervised segmentation."""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expm1,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from wakeline.canvas.bots import mean_gaps, spot_counts, spot_ratio
from wakeline.canvas.layout import COOLDOWN_SECONDS, filter_timestamped
from wakeline.canvas.sessions import SESSION_GAP_SECONDS
from wakeline.functions.times import timestamp_ntz_lit
from wakeline.operators.learning import (
    ESTIMATE_COLUMN,
    TrainingResult,
    evaluate_classifier,
    fit_classifier,
    predict,
    save_model,
)
from wakeline.operators.timeline import GapTotals, sessionize
from wakeline.sources.scratch import materialize

log = logging.getLogger(__name__)

TEST_SPLIT_START = datetime(2022, 4, 20)
SEED = 7
_MAX_KMEANS_PASSES = 100

# Each feature is averaged over the gaps between a user's consecutive placements.
_GAP_FEATURES: GapTotals = {
    "below_cooldown": lambda gap: (gap < COOLDOWN_SECONDS).cast("int"),
    "on_cooldown": lambda gap: gap.between(COOLDOWN_SECONDS, COOLDOWN_SECONDS + 5).cast(
        "int"
    ),
    "near_cooldown": lambda gap: gap.between(
        COOLDOWN_SECONDS, COOLDOWN_SECONDS + 30
    ).cast("int"),
    "pauses": lambda gap: (gap > SESSION_GAP_SECONDS).cast("int"),
    "capped_gap": lambda gap: least(gap, lit(SESSION_GAP_SECONDS)),
    "capped_gap_squared": lambda gap: least(gap, lit(SESSION_GAP_SECONDS)) ** 2,
}
BOT_FEATURES = (
    "events",
    "spot_ratio",
    "colors",
    "top_color_share",
    "gap_variance",
    *_GAP_FEATURES,
)


def account_features(placements: DataFrame) -> DataFrame:
    """Compute :data:`BOT_FEATURES` for each non-null user. Gap features are -1 for users with no gaps."""
    user_placements = placements.filter(col("user_id").isNotNull())
    color_features = (
        user_placements.groupBy("user_id", "pixel_color")
        .count()
        .groupBy("user_id")
        .agg(
            count("*").alias("colors"),
            (F.max("count") / F.sum("count")).alias("top_color_share"),
        )
    )
    gap_features = (
        sessionize(user_placements, ["user_id"], "placed_at", None, _GAP_FEATURES)
        .select(
            "user_id",
            *(try_divide(name, col("events") - 1).alias(name) for name in _GAP_FEATURES)
        )
        .withColumn("gap_variance", col("capped_gap_squared") - col("capped_gap") ** 2)
    )
    spot_features = spot_counts(user_placements).withColumn("spot_ratio", spot_ratio())
    return (
        spot_features.join(color_features, "user_id")
        .join(gap_features, "user_id", "left")
        .fillna(-1.0, BOT_FEATURES)
    )


def train_bot_model(
    placements: DataFrame,
    reviews: DataFrame,
    model_path: str,
    test_start: datetime = TEST_SPLIT_START,
) -> TrainingResult:
    """Train a random forest, save it, and score every account.

    An account's label is its latest non-null ``is_bot`` review. Accounts labelled at or after ``test_start``
    are held out for evaluation; ``split`` marks each account as train, test or unlabeled.
    """
    latest_review = F.max(struct("reviewed_at", "review_id", "is_bot")).alias("verdict")
    labels = (
        reviews.filter(col("is_bot").isNotNull()).groupBy("user_id").agg(latest_review)
    )
    reviewed_at = col("verdict.reviewed_at")
    split = (
        when(reviewed_at.isNull(), "unlabeled")
        .when(reviewed_at < timestamp_ntz_lit(test_start), "train")
        .otherwise("test")
    )
    accounts = account_features(placements).join(labels, "user_id", "left")
    accounts = accounts.select(
        "user_id", *BOT_FEATURES, "verdict.is_bot", split.alias("split")
    )
    accounts = materialize(accounts, "accounts")

    # Trees differ only by feature subsampling. Bootstrapping would make the model depend on the order of user ids.
    forest = RandomForestClassifier(
        probabilityCol=ESTIMATE_COLUMN,
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=3,
        bootstrap=False,
        seed=SEED,
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=BOT_FEATURES, outputCol="features"), forest]
    )
    train_df = accounts.filter(col("split") == "train").withColumn(
        "label", col("is_bot").cast("double")
    )
    model, base_rate = fit_classifier(pipeline, train_df)
    save_model(placements.sparkSession, model, model_path)

    scored = predict(model, accounts, "score").select(
        "user_id", "events", "is_bot", "split", "score"
    )
    metrics = evaluate_classifier(
        scored.filter(col("split") == "test"), "is_bot", "score", base_rate
    )
    log.info("bot model on the held-out accounts: %s", metrics)
    return TrainingResult(scored, metrics)


def score_accounts(placements: DataFrame, model_path: str) -> DataFrame:
    """Score accounts with a saved bot model, returning ``(user_id, events, score)``."""
    model = PipelineModel.load(str(model_path))
    return predict(model, account_features(placements), "score").select(
        "user_id", "events", "score"
    )


@dataclass(frozen=True)
class SegmentationResult:
    """Per-user segment assignments, and each segment's size and centroid in the original units."""

    users: DataFrame
    centres: DataFrame


def segment_users(
    placements: DataFrame, num_segments: int = 5, num_runs: int = 8
) -> SegmentationResult:
    """Cluster the non-null users with at least two timestamped placements by volume, pace and spread.

    The features are the standardised ``ln(events)``, ``ln(1 + mean_gap)`` and ``spot_ratio``. k-means can
    converge to a poor local optimum, so the lowest-cost model out of ``num_runs`` is used.
    """
    user_placements = filter_timestamped(placements).filter(col("user_id").isNotNull())
    users = (
        spot_counts(user_placements)
        .filter(col("events") >= 2)
        .join(mean_gaps(user_placements), "user_id")
    )
    users = materialize(
        users.select("user_id", "events", "mean_gap", spot_ratio().alias("spot_ratio")),
        "users",
    )
    if users.isEmpty():
        assignments = users.withColumn("segment", lit(0))
    else:
        features = {
            "volume": F.log("events"),
            "pace": log1p("mean_gap"),
            "spread": col("spot_ratio"),
        }
        assignments = _assign_clusters(
            _standardise_features(users, features),
            list(features),
            num_segments,
            num_runs,
        )
        assignments = assignments.select(*users.columns, "segment")

    centres = assignments.groupBy("segment").agg(
        count("*").alias("users"),
        exp(avg(F.log("events"))).alias("events"),
        expm1(avg(log1p("mean_gap"))).alias("mean_gap"),
        avg("spot_ratio").alias("spot_ratio"),
    )
    for centre in sorted(centres.collect()):
        log.info(
            "segment %d: %d users around %.1f placements, a mean gap of %.0f s and a spot ratio of %.2f",
            *centre
        )
    return SegmentationResult(assignments, centres)


def _standardise_features(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Add the feature columns, scaled to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(
        *(struct(avg(expr), stddev_pop(expr)) for expr in features.values())
    ).first()
    return df.withColumns(
        {
            name: (expr - mean) / stddev if stddev > 1e-12 else lit(0.0)
            for (name, expr), (mean, stddev) in zip(
                features.items(), stats, strict=True
            )
        }
    )


def _assign_clusters(
    df: DataFrame, feature_cols: list[str], num_segments: int, num_runs: int
) -> DataFrame:
    """Add ``segment``, the nearest k-means centroid. The runs are fitted concurrently, each on the full dataset."""
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        df
    )
    # Initial centroids are sampled by row position, so sort to make the result reproducible.
    train_df = vectors.orderBy("user_id").select("features").persist()
    # The block solver fails when there are fewer distinct points than segments.
    params = {
        "k": num_segments,
        "predictionCol": "segment",
        "maxIter": _MAX_KMEANS_PASSES,
        "solver": "row",
    }
    try:
        with ThreadPoolExecutor(num_runs) as pool:
            models = list(
                pool.map(
                    lambda seed: KMeans(seed=seed, **params).fit(train_df),
                    range(SEED, SEED + num_runs),
                )
            )
    finally:
        train_df.unpersist()
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
