"""Tests for natural-language question answering. The questions and truck names are synthetic."""

from datetime import date

import pytest

from curbside.operators.scorecard import build_scorecard
from curbside.plans.insights.questions import answer_questions
from curbside.settings import IDLE
from tests.support import make_df, to_sorted_tuples

TODAY = date(2025, 6, 30)
EXPECTED_ANSWERS = {
    "Sales over the LAST 7 DAYS, please": [(None, 117.0)],
    "How many orders did we take in May?": [(None, 2.0)],
    "What was the revenue per order yesterday?": [(None, 55.0)],
    "How much did Noodle Café earn on 2025-06-29?": [("b", 100.0)],
    "Compare the sales of Noodle Café and taco van this week": [
        ("a-1", 17.0),
        ("b", 100.0),
    ],
    "What did truck a-1 earn today?": [("a-1", 7.0)],
    "Which truck had the lowest takings last week?": [("d", 0.0)],
    "Top 2 by revenue in the past 3 days": [("a-1", 17.0), ("b", 100.0)],
    "Revenue in the last two weeks": [(None, 117.0)],
    "Revenue in the last year": [(None, 1124.0)],
    "Revenue in June 2024": [(None, 2.0)],
    "Revenue in 1970": [(None, 40.0)],
    "Revenue in the last 99999999999999999999 days": [(None, 1164.0)],
    "Revenue from 2025-05-05 to 2025-06-29": [(None, 1110.0)],
    "Revenue in May 2025 of The Big Red Taco Van Number Two": [("c", 5.0)],
    "Idling in 2025-06-30 for truck Top Ten Orders": [("d", 90.0)],
    "Top five trucks by revenue in June": [("a-1", 17.0), ("b", 100.0), ("d", 0.0)],
    "Top 1000 trucks by idling since 2025-06-01": [("b", 20.0), ("d", 91.0)],
    "Which truck has the worst idling today?": [("d", 90.0)],
    "Which truck has the best idling today?": [("b", 20.0)],
}
EXPECTED_ANSWERS_WITHOUT_PERIOD = {
    "What was our revenue?": [(None, 1122.0)],
    "Which truck had the highest revenue?": [("a-1", 1017.0)],
    "Which 2 trucks were the busiest?": [("a-1", 3.0), ("b", 1.0)],
    "What is the fleet's NPS?": [(None, pytest.approx(100 / 3))],
}
EXPECTED_REFUSALS = {
    "Will it rain?": "unknown_measure",
    "": "unknown_measure",
    None: "unknown_measure",
    "What was the revenue in January?": "no_data",
    "Revenue in May 2024": "no_data",
    "Revenue from 2025-06-15 to 2025-06-01": "unknown_period",
    "Revenue on 2025-06-31": "unknown_period",
    "Revenue in the last few days": "unknown_period",
    "Revenue since the festival for truck Taco Van": "unknown_period",
    "Revenue of truck Nosuch": "unknown_truck",
    "Revenue today for truck Taco": "unknown_truck",
    "Revenue today for truck The Small Taco Van": "unknown_truck",
    "Orders today for truck Top Five Orders": "unknown_truck",
    "Revenue today for truck Twin": "ambiguous_truck",
    "Revenue and fuel today": "several_measures",
    "Revenue today without tips": "not_understood",
    "Speeding fines today": "unknown_measure",
    "How warm were the fridges?": "no_data",
}


@pytest.fixture(scope="module")
def answers(spark):
    sales = [
        ("a-1", "05-05", 1000),
        ("a-1", "06-29", 10),
        ("a-1", "06-30", 7),
        ("b", "06-29", 100),
    ]
    sales.append(("c", "05-01", 5))
    orders = [
        dict(truck_id=truck, order_ts=f"2025-{day}", total=total)
        for truck, day, total in sales
    ]
    orders.append(dict(truck_id="c", order_ts="2024-06-30", total=2))
    orders.append(dict(truck_id="c", order_ts="1970-01-01", total=40))
    ratings = [("a-1", 10), ("a-1", 10), ("b", 1)]
    reviews = [
        dict(truck_id=truck, review_ts="2025-06-01", rating=rating)
        for truck, rating in ratings
    ]
    idling = [("b", "2025-06-30", 20), ("d", "2025-06-30", 90), ("d", "2031-01-01", 1)]
    readings = [
        dict(truck_id=truck, event_ts=day, event_type=IDLE, amount=amount)
        for truck, day, amount in idling
    ]
    truck_names = {
        "a-1": "Taco Van",
        "b": " NOODLE CAFÉ ",
        "c": "The Big Red Taco Van Number Two",
    }
    truck_names |= {"d": "Top Ten Orders", "e": "Twin", "f": "twin", "g": None}
    truck = spark.createDataFrame(
        truck_names.items(), "truck_id string, truck_name string"
    )
    scorecard = build_scorecard(
        make_df(spark, "order_header", orders),
        make_df(spark, "telemetry_reading", readings),
        make_df(spark, "review", reviews),
        truck,
        TODAY,
        days=None,
    )
    question_rows = list(
        enumerate(
            [*EXPECTED_ANSWERS, *EXPECTED_ANSWERS_WITHOUT_PERIOD, *EXPECTED_REFUSALS]
        )
    )
    questions = spark.createDataFrame(question_rows, "question_id int, question string")
    return to_sorted_tuples(
        answer_questions(questions, scorecard, truck, TODAY),
        *("question", "status", "truck_id", "value"),
    )


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_question_returns_expected_values(answers, question):
    expected = [
        (question, "answered", *answer) for answer in EXPECTED_ANSWERS[question]
    ]
    assert [row for row in answers if row[0] == question] == expected


@pytest.mark.parametrize("question", EXPECTED_ANSWERS_WITHOUT_PERIOD)
def test_question_without_period_returns_assumed_period_status(answers, question):
    expected = [
        (question, "assumed_period", *answer)
        for answer in EXPECTED_ANSWERS_WITHOUT_PERIOD[question]
    ]
    assert [row for row in answers if row[0] == question] == expected


@pytest.mark.parametrize("question", EXPECTED_REFUSALS)
def test_unanswerable_question_returns_reason(answers, question):
    expected = [(question, EXPECTED_REFUSALS[question], None, None)]
    assert [row for row in answers if row[0] == question] == expected
