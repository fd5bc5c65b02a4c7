"""Media plan, totals, purge set, sessions and routing compared with DuckDB statements."""

import os

import pytest

from stockyard.functions.ids import DEFAULT_SALT
from stockyard.operators.media import DEFAULT_BASE_URL, DEFAULT_ROOT
from stockyard.operators.sql import load
from stockyard.plans import jobs
from tests.compare import assert_same, duck

PARAMS = {"root": DEFAULT_ROOT, "base_url": DEFAULT_BASE_URL, "salt": DEFAULT_SALT,
          "as_of": "(SELECT max(received_at) FROM draft_events)"}
NAMES = ["name_media_objects", "ingest_media_dry_run", "media_ingest_summary", "purge_entity_images",
         "active_sessions", "route_messages"]


def test_real_ingest_returns_the_dry_run_rows(spark, sf_dir):
    assert_same(jobs.ingest_media(spark, sf_dir), duck(sf_dir), load("ingest_media_dry_run", **PARAMS))
