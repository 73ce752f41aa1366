"""Tests for jobs whose results can be expressed as reference SQL statements."""

import pytest

from curbside.jobs import find_jobs
from curbside.statements import load_statement, list_statement_names

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name in list_statement_names() if name in JOBS]


def test_every_statement_maps_to_a_job_or_is_a_shared_fragment():
    assert set(list_statement_names()) - set(JOBS) == {"message_fields"}


@pytest.mark.parametrize(
    ("name", "columns", "newest_first"),
    [
        ("fleet_revenue_daily", ["day"], True),
        ("fleet_nps_daily", ["day"], True),
        ("order_volume_daily", ["day"], False),
        ("review_volume_daily", ["day"], False),
        ("orders_to_leaderboard", ["window_days", "revenue_rank"], False),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, name, columns, newest_first):
    sort_keys = [
        [row[column] for column in columns]
        for row in JOBS[name](spark, awkward_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=newest_first)
