"""Calendar results are UTC whatever the session's time zone is."""

import pytest

from sparklens.plans import access_logs, movies
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize(
    "job, sql",
    [
        (movies.ratings_by_year, movies.RATINGS_BY_YEAR_SQL),
        (movies.ratings_in_both_years, movies.RATINGS_IN_BOTH_YEARS_SQL),
        (access_logs.daily_status_counts, access_logs.DAILY_STATUS_COUNTS_SQL),
        (access_logs.late_log_lines, access_logs.LATE_LOG_LINES_SQL),
    ],
)
def test_calendar_jobs_in_another_session_time_zone(spark, sf001, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = job(spark, sf001)
        assert_same_rows(df, duck(sf001), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
