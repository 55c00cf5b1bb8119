"""The nightly run changes all tables together or none."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratus.plans import nightly
from stratus.plans.catalog import table
from stratus.sources.releases import Release
from tests.compare import assert_same

NAMES = ["hourly_readings", "daily_temp_rollups", "monthly_temp_rollups", "annual_precip_rollups"]


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_nightly_run_matches_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_same(nightly.nightly_rollup_run(spark, folder), folder, nightly.NIGHTLY_ROLLUP_RUN_SQL)


def _digests(spark, root: str) -> dict:
    release = Release(spark, root)
    rows = {name: release.read(name) for name in release.tables}
    return {name: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*sorted(df.columns)))).first()) for name, df in rows.items()}


def test_a_stopped_run_changes_nothing_and_a_rerun_nothing_more(spark, sf0001, scratch, monkeypatch):
    nightly.first_release(spark, sf0001, scratch)
    before, messages = _digests(spark, scratch), table(spark, sf0001, "feed_messages")
    assert set(before) == set(NAMES)

    real = Release.upsert

    def stopped(self, name, *args, **kwargs):
        real(self, name, *args, **kwargs)
        if name == "monthly_temp_rollups":
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Release, "upsert", stopped)
        with pytest.raises(RuntimeError):
            nightly.run_nightly(spark, scratch, messages)
    assert _digests(spark, scratch) == before
    report = nightly.run_nightly(spark, scratch, messages)
    after = _digests(spark, scratch)
    assert set(after) == {*NAMES, "feed_rejects"} and all(after[name] != before[name] for name in NAMES[:2])
    assert spark.table("nightly_hourly_readings").count() == after["hourly_readings"][0]
    again = nightly.run_nightly(spark, scratch, messages)
    assert _digests(spark, scratch) == after
    assert again.drop("replaced").exceptAll(report.drop("replaced")).count() == 0 and again.where("not replaced").count() == 0
