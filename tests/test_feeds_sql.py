"""Feed cleaning compared with an independent DuckDB statement of the same rules."""

import os

import pytest

from stockyard.operators.sql import load
from stockyard.plans import jobs
from tests.compare import assert_same, duck

NAMES = ["normalize_product_feed", "normalize_variant_feed", "negative_adjustments", "variant_parent_skus",
         "duplicate_skus", "suppress_parent_adjustments", "dedupe_keep_last", "orphan_variants",
         "resolve_variant_parents", "inherit_variant_price", "slugify_catalog", "slugify_catalog_ascii"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_public_ids_match_sql(spark, folder):
    from stockyard.functions.ids import DEFAULT_SALT
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.assign_public_ids(spark, root), duck(root), load("assign_public_ids", salt=DEFAULT_SALT))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_slugs_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.assign_unique_slugs(spark, root), duck(root), load("assign_unique_slugs"))
