"""Results do not depend on how many partitions Spark uses."""

import pytest

from stockyard.plans import jobs
from tests.compare import rows_of_spark

AS_OF = "2026-07-01 00:00:00"
BUILDERS = {
    "units_sold": lambda s, d: jobs.units_sold(s, d, as_of=AS_OF),
    "dedupe_keep_last": jobs.dedupe_keep_last,
    "assign_unique_slugs": jobs.assign_unique_slugs,
    "draft_states": jobs.draft_states,
    "product_gallery": jobs.product_gallery,
    "order_media": jobs.order_media,
}


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_same_result_for_any_partitioning(spark, sf_dir, name):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "8", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of_spark(BUILDERS[name](spark, sf_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]
