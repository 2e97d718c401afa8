"""Check that expensive jobs stay within their per-table scan limits when tables are too large to broadcast."""

import re
from collections import Counter

import pytest

from tests.support import capture_file_scans
from visitbook.plans.inventory.build import adult_inventory_build, youth_inventory_build
from visitbook.plans.migration.check import migration_check
from visitbook.plans.release.instruments import release_battery_items

MAX_SCANS = {
    youth_inventory_build: {"youth_export": 3, "battery_scores": 1},
    adult_inventory_build: {"battery_scores": 1, "test_records": 1},
    migration_check: {"adult_export": 3, "adult_migrated": 3},
    release_battery_items: {"battery_items": 2},
}


@pytest.mark.parametrize("job", MAX_SCANS)
def test_large_table_scans_stay_within_limits(spark, data, configure, job):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1_000,
        }
    )
    scans = capture_file_scans(spark, lambda: job(spark, str(data / "sf0.001")))
    scan_counts = Counter(
        table
        for scan in scans
        for table in re.findall(r"(?s)\A.*?/(\w+)\.parquet", scan)
    )
    assert all(
        0 < scan_counts[table] <= limit for table, limit in MAX_SCANS[job].items()
    ), scan_counts
