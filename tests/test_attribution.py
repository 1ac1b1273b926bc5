"""Test airport effects against a closed-form solution and delay attribution on synthetic networks with known causes."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.rows import make_df, make_flight_record, records
from wakeline.flights.attribution import airport_carrier_effects, caused_delay_minutes
from wakeline.flights.legs import completed_legs
from wakeline.sources.schemas import AIRPORTS
from wakeline.sources.tables import read_table

SLOW = 1
AFTER_SLOW = 2
STORMY = 3
BAD_CARRIERS_BASE = 4


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_adjusted_rates_match_leg_level_ridge_regression(spark, request, tables):
    legs_df = completed_legs(
        read_table(spark, request.getfixturevalue(tables), "flights_raw")
    )
    legs_pdf = legs_df.select(
        "origin_airport_id", "op_unique_carrier", "dep_del_15"
    ).toPandas()
    design = np.hstack(
        [
            pd.get_dummies(legs_pdf.origin_airport_id),
            pd.get_dummies(legs_pdf.op_unique_carrier),
        ]
    ).astype(float)
    mean = legs_pdf.dep_del_15.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (legs_pdf.dep_del_15 - mean),
    )
    by_airport = (
        legs_pdf.groupby("origin_airport_id")
        .dep_del_15.agg(["size", "mean"])
        .reset_index()
    )

    actual = airport_carrier_effects(legs_df).toPandas().sort_values("airport_id")
    np.testing.assert_allclose(
        actual,
        by_airport.assign(adjusted=mean + effects[: len(by_airport)]),
        atol=1e-10,
        rtol=0,
    )


def simulate_flights(slow_airport_minutes):
    """Simulate flights with one slow airport and three confounded by propagated, weather or carrier delays."""
    rng, rows = random.Random(8), []
    for day in range(40):
        for aircraft in range(60):
            carrier = "BAD" if aircraft < 12 else "OK"
            origin, arr_delay = rng.randrange(1, 11), 0
            for hour in range(6, 18, 2):
                preferred_dest = (
                    AFTER_SLOW
                    if origin == SLOW
                    else BAD_CARRIERS_BASE if carrier == "BAD" else origin
                )
                dest = (
                    preferred_dest
                    if preferred_dest != origin and rng.random() < 0.8
                    else (origin + rng.randrange(9)) % 10 + 1
                )
                weather_delay = 60 if origin == STORMY and day % 3 == 0 else 0
                primary_delay = (
                    rng.randrange(6)
                    + slow_airport_minutes * (origin == SLOW)
                    + 15 * (carrier == "BAD")
                )
                arr_delay = max(arr_delay - 5, 0) + weather_delay + primary_delay
                schedule = {
                    "crs_dep_time": hour * 100,
                    "crs_arr_time": hour * 100 + 125,
                    "op_unique_carrier": carrier,
                }
                outcome = {
                    "tail_num": f"N{aircraft}",
                    "arr_delay": arr_delay,
                    "weather_delay": weather_delay,
                }
                rows.append(
                    make_flight_record(
                        date(2024, 1, 1) + timedelta(day),
                        origin,
                        dest,
                        **schedule,
                        **outcome,
                    )
                )
                origin = dest
    return rows


def test_delay_attributed_to_slow_airport_matches_counterfactual_savings(spark):
    observed = simulate_flights(slow_airport_minutes=20)
    counterfactual = simulate_flights(slow_airport_minutes=0)
    saved_minutes = sum(leg["arr_delay"] for leg in observed) - sum(
        leg["arr_delay"] for leg in counterfactual
    )
    result_df = caused_delay_minutes(
        completed_legs(records(spark, observed)), make_df(spark, AIRPORTS, [])
    )
    attribution = {row.airport_id: row for row in result_df.collect()}

    assert attribution[SLOW].position == 1
    assert attribution[SLOW].minutes_per_departure == pytest.approx(20, rel=0.15)
    assert attribution[SLOW].caused_minutes == pytest.approx(saved_minutes, rel=0.2)
    for confounded_airport in (AFTER_SLOW, STORMY, BAD_CARRIERS_BASE):
        assert (
            attribution[confounded_airport].observed_minutes
            > 0.5 * attribution[SLOW].observed_minutes
        )
        assert attribution[confounded_airport].caused_minutes < 0.15 * saved_minutes


def attribute_delays_in_noisy_network(spark, injected_delays):
    """Return ranked delay attribution for 40 airports with long-tailed noise plus the injected delay minutes."""
    rng, rows = random.Random(12), []
    for i in range(16_000):
        origin, dest = rng.sample(range(40), 2)
        arr_delay = round(rng.expovariate(1 / 15)) + injected_delays.get(origin, 0)
        rows.append(
            make_flight_record(
                date(2024, 1, 1) + timedelta(i % 60), origin, dest, arr_delay=arr_delay
            )
        )
    result_df = caused_delay_minutes(
        completed_legs(records(spark, rows)), make_df(spark, AIRPORTS, [])
    )
    return result_df.orderBy("position").collect()


def test_noise_is_not_attributed_to_airports(spark):
    assert (
        sum(
            row.share_of_network for row in attribute_delays_in_noisy_network(spark, {})
        )
        < 0.005
    )


def test_injected_effects_are_recovered_in_rank_order(spark):
    attribution = attribute_delays_in_noisy_network(spark, {7: 20, 30: 12, 2: 6})
    assert [row.airport_id for row in attribution if row.caused_minutes > 0] == [
        7,
        30,
        2,
    ]


def test_long_propagated_delays_are_fully_attributed(spark):
    rng, rows = random.Random(13), []
    for aircraft in range(3000):
        first, second, third = rng.sample(range(1, 9), 3)
        primary_delays = [
            rng.randrange(300, 500) if airport == SLOW else 0
            for airport in (first, second)
        ]
        legs = [
            (first, second, 600, primary_delays[0]),
            (second, third, 730, sum(primary_delays)),
        ]
        rows += [
            make_flight_record(
                origin=origin,
                dest=dest,
                tail_num=f"N{aircraft}",
                crs_dep_time=dep_time,
                crs_arr_time=dep_time + 100,
                arr_delay=delay,
            )
            for origin, dest, dep_time, delay in legs
        ]
    top_airport_df = caused_delay_minutes(
        completed_legs(records(spark, rows)), make_df(spark, AIRPORTS, [])
    ).where("position = 1")
    assert top_airport_df.first().caused_minutes == pytest.approx(
        sum(row["arr_delay"] for row in rows), rel=0.15
    )
