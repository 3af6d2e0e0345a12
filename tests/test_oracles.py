"""Jobs over the stored tables compared with independent DuckDB statements."""

import pytest

from helpers import columns_of_duck, duck, rows_of_duck, rows_of_spark
from userfeed.plans import history_checks as H
from userfeed.plans import profiles as P
from userfeed.plans import summaries as S
from userfeed.plans import users_table as U

CASES = [
    (U.scan_users, U.SCAN_USERS_SQL),
    (U.users_in_domain, U.USERS_IN_DOMAIN_SQL),
    (U.age_bands, U.AGE_BANDS_SQL),
    (U.operating_systems, U.OPERATING_SYSTEMS_SQL),
    (U.missing_city_genders, U.MISSING_CITY_GENDERS_SQL),
    (U.city_gender_zero_filled, U.CITY_GENDER_ZERO_FILLED_SQL),
    (U.total_report, U.TOTAL_REPORT_SQL),
    (U.gender_report, U.GENDER_REPORT_SQL),
    (U.age_gender_report, U.AGE_GENDER_REPORT_SQL),
    (U.city_gender_report, U.CITY_GENDER_REPORT_SQL),
    (U.os_report, U.OS_REPORT_SQL),
    (U.ordered_city_report, U.ORDERED_CITY_REPORT_SQL),
    (U.count_cube, U.COUNT_CUBE_SQL),
    (U.loads_per_day, U.LOADS_PER_DAY_SQL),
    (U.rerun_duplicates, U.RERUN_DUPLICATES_SQL),
    (U.password_audit, U.PASSWORD_AUDIT_SQL),
    (U.consistency_check, U.CONSISTENCY_CHECK_SQL),
    (U.gender_values, U.GENDER_VALUES_SQL),
    (U.city_variants, U.CITY_VARIANTS_SQL),
    (H.repeats_removed, H.REPEATS_REMOVED_SQL),
    (H.daily_reports, H.DAILY_REPORTS_SQL),
    (S.summary_file_lines, S.SUMMARY_FILE_LINES_SQL),
    (S.archive_sections, S.ARCHIVE_SECTIONS_SQL),
    (S.report_count_changes, S.REPORT_COUNT_CHANGES_SQL),
    (S.summaries_rebuilt, S.SUMMARIES_REBUILT_SQL),
    (P.stored_profile_versions, P.STORED_PROFILE_VERSIONS_SQL),
    (P.anonymous_profiles, P.ANONYMOUS_PROFILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql_statement(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    got = job(spark, root)
    assert got.columns == columns_of_duck(con, sql)
    assert rows_of_spark(got) == rows_of_duck(con, sql)


@pytest.mark.parametrize("job,column", [
    (U.distinct_users_by_city, "users_address_city"),
    (U.distinct_users_per_day, "date_insertion"),
])
def test_distinct_estimates_within_five_percent(spark, data_dir, job, column):
    root = f"{data_dir}/sf0.01"
    con = duck(root)
    exact = dict(con.execute(
        f"SELECT {column}, count(DISTINCT users_id) FROM user_history GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in job(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n
