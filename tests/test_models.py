"""Test model quality on held-out data and check for data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import bitwise_not, col, lit

from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    make_placement,
    placements,
    make_flight_record,
    records,
    collect_sorted,
)
from wakeline.canvas import user_models
from wakeline.canvas.plain_sql import USER_MEASURES
from wakeline.flights import delay_models
from wakeline.flights.legs import completed_legs
from wakeline.flights.plain_sql import LEGS
from wakeline.sources.tables import read_table

LEG_KEY_COLUMNS = "fl_date, tail_num, origin_airport_id, dest_airport_id"


def roc_auc(scored, label_col, score_col):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs."""
    rows = scored.select(label_col, score_col).toPandas()
    differences = (
        rows[score_col][rows[label_col]].to_numpy()[:, None]
        - rows[score_col][~rows[label_col]].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


@pytest.fixture(scope="module")
def legs(spark, sample_dir):
    return completed_legs(read_table(spark, sample_dir, "flights_raw"))


@pytest.fixture(scope="module")
def departure_model(legs, tmp_path_factory):
    path = tmp_path_factory.mktemp("models") / "departures"
    return path, delay_models.train_late_departures(legs, path)


def test_departure_model_scores_test_split_and_meets_quality_thresholds(
    departure_model, sample_dir
):
    _, trained = departure_model
    expected_sql = f"WITH {LEGS} SELECT {LEG_KEY_COLUMNS}, crs_dep_time, dep_late FROM legs WHERE fl_year >= 2025"
    assert_same_rows(
        trained.scored.drop("probability"), run_sql(sample_dir, expected_sql)
    )
    auc = roc_auc(trained.scored, "dep_late", "probability")
    assert auc >= 0.7 and trained.quality["auc"] == pytest.approx(auc, abs=0.01)
    assert trained.quality["log_loss"] < 0.9 * trained.quality["baseline_log_loss"]


def test_saved_departure_model_reproduces_scores(departure_model, legs):
    path, trained = departure_model
    scored = delay_models.score_late_departures(legs, path)
    assert_same_rows(scored.where(col("fl_date") >= date(2025, 1, 1)), trained.scored)


def test_departure_score_uses_earlier_legs_without_leakage_from_self_or_duplicates(
    spark, departure_model
):
    def predict_probabilities(inbound_delay, outbound_delay):
        inbound = make_flight_record(
            origin=2,
            dest=1,
            tail_num="N",
            crs_dep_time=800,
            crs_arr_time=900,
            arr_delay=inbound_delay,
        )
        outbound = make_flight_record(
            tail_num="N",
            crs_dep_time=940,
            dep_time=940 + outbound_delay,
            dep_delay=outbound_delay,
            arr_delay=outbound_delay,
        )
        rows = [
            inbound,
            outbound,
            outbound,
            outbound | {"crs_dep_time": 1500},
            make_flight_record(),
        ]
        scored = delay_models.score_late_departures(
            completed_legs(records(spark, rows)), departure_model[0]
        ).collect()
        assert len(scored) == len(rows) and all(
            0 < row.probability < 1 for row in scored
        )
        return [row.probability for row in scored if row.crs_dep_time == 940]

    assert predict_probabilities(
        inbound_delay=0, outbound_delay=0
    ) == predict_probabilities(inbound_delay=0, outbound_delay=300)
    assert min(predict_probabilities(inbound_delay=90, outbound_delay=0)) > 0.9


def test_arrival_model_beats_departure_delay_baseline_without_leakage(
    legs, sample_dir, tmp_path
):
    trained = delay_models.train_arrival_delays(legs, tmp_path / "model")
    expected_sql = f"""
        WITH {LEGS} SELECT {LEG_KEY_COLUMNS}, dep_delay, arr_delay FROM legs
        WHERE fl_year >= 2025 AND dep_delay + arr_delay NOT NULL"""
    assert_same_rows(
        trained.scored.drop("predicted_delay"), run_sql(sample_dir, expected_sql)
    )
    rows = trained.scored.toPandas()
    mae = (rows.predicted_delay - rows.arr_delay).abs().mean(skipna=False)
    assert mae == pytest.approx(trained.quality["mean_error"])
    assert mae <= 0.8 * (rows.dep_delay - rows.arr_delay).abs().mean()

    post_takeoff_cols = (
        "arr_delay",
        "arr_time",
        "wheels_on",
        "taxi_in",
        "air_time",
        "actual_elapsed_time",
        "nas_delay",
    )
    masked_legs = legs.where(
        "year(fl_date) >= 2025 AND arr_delay IS NOT NULL"
    ).withColumns(dict.fromkeys(post_takeoff_cols, lit(0.0)))
    scored = delay_models.score_arrival_delays(masked_legs, tmp_path / "model")
    assert_same_rows(scored.drop("arr_delay"), trained.scored.drop("arr_delay"))


def test_bot_model_uses_only_behaviour_and_training_labels(spark, sample_dir, tmp_path):
    placements_df = read_table(spark, sample_dir, "placements")
    reviews_df = read_table(spark, sample_dir, "account_reviews")
    scored = user_models.train_bot_model(
        placements_df, reviews_df, tmp_path / "model"
    ).scored
    expected_sql = """
        WITH latest AS (
            FROM account_reviews WHERE is_bot NOT NULL
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
        SELECT user_id, count(*) AS events, is_bot,
               CASE WHEN reviewed_at < '2022-04-20' THEN 'train' WHEN is_bot NOT NULL THEN 'test'
                      ELSE 'unlabeled' END AS split
        FROM placements LEFT JOIN latest USING (user_id) WHERE user_id NOT NULL GROUP BY ALL"""
    assert_same_rows(scored.drop("score"), run_sql(sample_dir, expected_sql))
    assert roc_auc(scored.where("split = 'test'"), "is_bot", "score") >= 0.9

    def invert_user_ids(df):
        return df.withColumn("user_id", bitwise_not("user_id"))

    is_held_out = col("reviewed_at") >= user_models.TEST_SPLIT_START.date()
    flipped_reviews_df = reviews_df.withColumn("is_bot", col("is_bot") != is_held_out)
    user_models.train_bot_model(
        invert_user_ids(placements_df),
        invert_user_ids(flipped_reviews_df),
        tmp_path / "model",
    )
    rescored = invert_user_ids(
        user_models.score_accounts(invert_user_ids(placements_df), tmp_path / "model")
    )
    assert_same_rows(rescored, scored.select("user_id", "events", "score"))


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    segments = user_models.segment_users(read_table(spark, sample_dir, "placements"))
    expected_sql = f"""
        WITH placements AS (FROM main.placements WHERE user_id NOT NULL AND placed_at NOT NULL)
        SELECT user_id, events, mean_gap, unique_coords / events AS spot_ratio
        FROM ({USER_MEASURES}) WHERE events >= 2"""
    assert_same_rows(segments.users.drop("segment"), run_sql(sample_dir, expected_sql))

    users = segments.users.toPandas()
    features = users[["spot_ratio"]].assign(
        volume=np.log(users.events), pace=np.log1p(users.mean_gap)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    assert (
        (features - features.groupby(users.segment).transform("mean")) ** 2
    ).to_numpy().mean() <= 0.25
    assert collect_sorted(segments.centres.select("segment", "users")) == [
        (k, (users.segment == k).sum()) for k in range(5)
    ]


def test_identical_users_share_one_segment(spark):
    placements_df = placements(
        spark,
        [
            make_placement(f"2022-04-02 12:0{minute}", user)
            for user in range(3)
            for minute in (0, 5)
        ],
    )
    assert collect_sorted(user_models.segment_users(placements_df).centres) == [
        pytest.approx((0, 3, 2, 300, 0.5))
    ]


def test_each_user_gets_own_segment_when_fewer_users_than_segments(spark):
    placements_df = placements(
        spark,
        [
            make_placement(f"2022-04-02 12:0{minute}", user)
            for user in (1, 2)
            for minute in (0, user)
        ],
    )
    assert collect_sorted(
        user_models.segment_users(placements_df).users.select("segment")
    ) == [(0,), (1,)]


def test_arrival_model_is_robust_to_outliers_and_learns_large_delays(spark, tmp_path):
    def make_leg(day, taxi_out, error=0):
        return make_flight_record(
            day, taxi_out=taxi_out, dep_delay=0, arr_delay=taxi_out + error
        )

    rows = [make_leg("2024-01-01", i % 400, 3000 * (i % 37 == 0)) for i in range(1200)]
    legs = completed_legs(records(spark, [*rows, make_leg("2025-01-01", 350)]))
    (scored,) = delay_models.train_arrival_delays(
        legs, tmp_path / "model"
    ).scored.collect()
    assert scored.predicted_delay == pytest.approx(350, abs=3)
