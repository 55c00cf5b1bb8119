"""Quality, station, summary and calendar jobs compared with their SQL on DuckDB."""

from __future__ import annotations

import pytest

from stratus.plans import calendar as C
from stratus.plans import quality as Q
from stratus.plans import stations as ST
from stratus.plans import summaries as SU
from tests.compare import assert_same

CASES = [
    (Q.data_completeness_report, Q.DATA_COMPLETENESS_REPORT_SQL),
    (Q.missing_hour_gaps, Q.MISSING_HOUR_GAPS_SQL),
    (Q.invalid_reading_dates, Q.INVALID_READING_DATES_SQL),
    (Q.delivery_audit, Q.DELIVERY_AUDIT_SQL),
    (Q.precipitation_double_count_audit, Q.PRECIPITATION_DOUBLE_COUNT_AUDIT_SQL),
    (ST.station_details, ST.STATION_DETAILS_SQL),
    (ST.readings_with_station, ST.READINGS_WITH_STATION_SQL),
    (ST.readings_with_sky_condition, ST.READINGS_WITH_SKY_CONDITION_SQL),
    (ST.sky_condition_frequency, ST.SKY_CONDITION_FREQUENCY_SQL),
    (ST.station_activity_report, ST.STATION_ACTIVITY_REPORT_SQL),
    (ST.orphan_readings, ST.ORPHAN_READINGS_SQL),
    (ST.station_list_conflicts, ST.STATION_LIST_CONFLICTS_SQL),
    (SU.station_daily_summary, SU.STATION_DAILY_SUMMARY_SQL),
    (SU.monthly_climate_summary, SU.MONTHLY_CLIMATE_SUMMARY_SQL),
    (SU.country_monthly_summary, SU.COUNTRY_MONTHLY_SUMMARY_SQL),
    (SU.wind_rose, SU.WIND_ROSE_SQL),
    (Q.quality_control_readings, Q.QUALITY_CONTROL_READINGS_SQL),
    (Q.reconcile_archive_with_readings, Q.RECONCILE_ARCHIVE_WITH_READINGS_SQL),
    (ST.nearest_reporting_station, ST.NEAREST_REPORTING_STATION_SQL),
    (C.station_calendar, C.STATION_CALENDAR_SQL),
    (C.period_calendar_labels, C.PERIOD_CALENDAR_LABELS_SQL),
    (C.closed_periods, C.CLOSED_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), folder, sql)
