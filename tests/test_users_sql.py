"""Sign-up field extraction compared with DuckDB's JSON functions over the same rules."""

import os

import pytest

from stockyard.operators.sql import load
from stockyard.plans import jobs
from tests.compare import assert_same, duck

NAMES = ["validate_user_events", "user_primary_emails", "user_display_names", "user_event_times"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["onboard_users", "onboard_users_stream"])
def test_onboarding_matches_sql(spark, folder, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), load("onboard_users", provider="idp"))
