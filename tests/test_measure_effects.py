import math
import random
from datetime import date, timedelta

import pytest

from epilake import schemas
from epilake.models.measure_effects import DELAY_WEEKS, measure_effect_model
from tests.support import write_feed

TRUE_EFFECTS = {"Curfew": -0.2, "Masks": -0.08, "Posters": 0.0}


def write_synthetic_epidemic(output_dir) -> str:
    """Write feeds for synthetic countries whose case growth depends on TRUE_EFFECTS, testing volume and age."""
    rng = random.Random(11)
    cases = [{}]
    responses = [{}]
    testing = [{}]
    population = [{}]
    lookup = [{}]
    for i in range(24):
        country, elderly_share = f"C{i}", rng.uniform(5, 25)
        lookup.append({"country": country, "country_code_2_digit": country})
        group_share = f"{elderly_share / 2:.2f} e"
        population += [
            {"packed_key": f"PC_{age},{country}", "y2019": group_share}
            for age in ("Y65_79", "Y80_MAX")
        ]
        daily_cases, tests, active_measures = 3000.0, 1e6, []
        for week in range(30):
            week_start = date(2020, 3, 2) + timedelta(weeks=week)
            # Posters have no effect but are confounded: they correlate with older populations and more testing.
            probabilities = {"Curfew": 0.4, "Masks": 0.5, "Posters": elderly_share / 30}
            active_measures.append(
                [
                    measure
                    for measure, prob in probabilities.items()
                    if rng.random() < prob
                ]
            )
            response = {
                "country": country,
                "date_start": week_start,
                "date_end": week_start + timedelta(6),
            }
            responses += [
                response | {"response_measure": measure}
                for measure in active_measures[-1]
            ] * 2
            lagged_measures = (
                active_measures[week - DELAY_WEEKS] if week >= DELAY_WEEKS else []
            )
            test_growth = rng.gauss(0.1 if "Posters" in lagged_measures else -0.1, 0.1)
            tests *= math.exp(test_growth)
            daily_cases *= math.exp(
                elderly_share / 125
                + test_growth / 2
                + sum(map(TRUE_EFFECTS.get, lagged_measures))
                + rng.gauss(0, 0.02)
            )
            label = f"{week_start:%G-W%V}"
            testing.append(
                {
                    "country": country,
                    "year_week": label,
                    "tests_done": f"{tests:.0f}",
                    "population": 10**7,
                }
            )
            report = {
                "country": country,
                "source": "S",
                "indicator": "confirmed cases",
                "daily_count": round(daily_cases),
            }
            cases += [
                report | {"date": week_start + timedelta(day)} for day in range(7)
            ]
    write_feed(output_dir, schemas.CASES_DEATHS, cases)
    write_feed(output_dir, schemas.COUNTRY_RESPONSE, responses)
    write_feed(output_dir, schemas.TESTING, testing)
    write_feed(output_dir, schemas.POPULATION_BY_AGE, population)
    return write_feed(output_dir, schemas.COUNTRY_LOOKUP, lookup)


def test_recovers_true_effects_controlling_for_testing_and_age(spark, tmp_path):
    rows = measure_effect_model(spark, write_synthetic_epidemic(tmp_path)).collect()
    assert {row.response_measure: row.effect for row in rows} == pytest.approx(
        TRUE_EFFECTS, abs=0.01
    )
    assert all(row.countries == 24 and 0 < row.standard_error < 0.01 for row in rows)


def test_every_measure_has_confidence_interval_on_edge_cases(spark, awkward_dir):
    rows = measure_effect_model(spark, awkward_dir).collect()
    assert len({row.response_measure for row in rows}) == len(rows) == 6
    assert all(
        -100
        <= row.low_percent
        < row.growth_change_percent
        < row.high_percent
        < math.inf
        for row in rows
    )
