"""Every job stated in SQL returns exactly the rows of that statement."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from portlens.plans import analysis, audits, checks, lake_jobs, movements, places, profiles, reports, studies
from portlens.plans.sql import TRAVELLERS_CTE, with_ctes
from portlens.streaming import dashboard

CASES = [
    (profiles.origin_counts, profiles.ORIGIN_COUNTS_SQL),
    (profiles.origins_diversity, profiles.ORIGINS_DIVERSITY_SQL),
    (profiles.port_profile, profiles.PORT_PROFILE_SQL),
    (profiles.port_year_profile, profiles.PORT_YEAR_PROFILE_SQL),
    (profiles.port_month_profile, profiles.PORT_MONTH_PROFILE_SQL),
    (profiles.race_diversity, profiles.RACE_DIVERSITY_SQL),
    (profiles.city_profile, profiles.CITY_PROFILE_SQL),
    (analysis.analysis_table, analysis.ANALYSIS_TABLE_SQL),
    (analysis.diversity_correlation, analysis.DIVERSITY_CORRELATION_SQL),
    (analysis.diversity_correlation_per_city, analysis.DIVERSITY_CORRELATION_PER_CITY_SQL),
    (analysis.unmatched_port_share, analysis.UNMATCHED_PORT_SHARE_SQL),
    (reports.busiest_ports, reports.BUSIEST_PORTS_SQL),
    (reports.top_origins_per_port, reports.TOP_ORIGINS_PER_PORT_SQL),
    (reports.port_age_counts, reports.PORT_AGE_COUNTS_SQL),
    (reports.top_port_age_groups, reports.TOP_PORT_AGE_GROUPS_SQL),
    (reports.gender_breakdown, reports.GENDER_BREAKDOWN_SQL),
    (reports.port_gender_counts, reports.PORT_GENDER_COUNTS_SQL),
    (reports.month_token_counts, reports.MONTH_TOKEN_COUNTS_SQL),
    (reports.distinct_travellers_by_cicid, reports.DISTINCT_TRAVELLERS_BY_CICID_SQL),
    (reports.ports_without_airport, reports.PORTS_WITHOUT_AIRPORT_SQL),
    (reports.cities_without_airport, reports.CITIES_WITHOUT_AIRPORT_SQL),
    (reports.city_names_in_several_states, reports.CITY_NAMES_IN_SEVERAL_STATES_SQL),
    (reports.repeated_iata_codes, reports.REPEATED_IATA_CODES_SQL),
    (reports.near_miss_city_matches, reports.NEAR_MISS_CITY_MATCHES_SQL),
    (reports.origin_residence_mismatch, reports.ORIGIN_RESIDENCE_MISMATCH_SQL),
    (reports.airport_type_of_ports, reports.AIRPORT_TYPE_OF_PORTS_SQL),
    (reports.arrivals_by_mode, reports.ARRIVALS_BY_MODE_SQL),
    (reports.visa_type_mix_per_port, reports.VISA_TYPE_MIX_PER_PORT_SQL),
    (audits.late_rows_by_delivery_lag, audits.LATE_ROWS_BY_DELIVERY_LAG_SQL),
    (studies.difference_in_differences, studies.DIFFERENCE_IN_DIFFERENCES_SQL),
    (studies.matched_city_comparison, studies.MATCHED_CITY_COMPARISON_SQL),
    (audits.monthly_ingest, audits.MONTHLY_INGEST_SQL),
    (audits.arrival_schema_check, audits.ARRIVAL_SCHEMA_CHECK_SQL),
    (audits.delivery_audit, audits.DELIVERY_AUDIT_SQL),
    (audits.port_intake_funnel, audits.PORT_INTAKE_FUNNEL_SQL),
    (audits.cleaning_rule_hit_rates, audits.CLEANING_RULE_HIT_RATES_SQL),
    (audits.rejected_origins, audits.REJECTED_ORIGINS_SQL),
    (audits.arrivals_missing_age, audits.ARRIVALS_MISSING_AGE_SQL),
    (audits.exact_duplicate_arrivals, audits.EXACT_DUPLICATE_ARRIVALS_SQL),
    (audits.distinct_arrival_records, audits.DISTINCT_ARRIVAL_RECORDS_SQL),
    (audits.repeated_city_rows, audits.REPEATED_CITY_ROWS_SQL),
    (audits.airport_region_tokens, audits.AIRPORT_REGION_TOKENS_SQL),
    (audits.incomplete_city_rows, audits.INCOMPLETE_CITY_ROWS_SQL),
    (audits.incomplete_airport_rows, audits.INCOMPLETE_AIRPORT_ROWS_SQL),
    (checks.completeness_report, checks.COMPLETENESS_REPORT_SQL),
    (checks.duplicate_report, checks.DUPLICATE_REPORT_SQL),
    (checks.null_audit, checks.NULL_AUDIT_SQL),
    (checks.cardinality_difference, checks.CARDINALITY_DIFFERENCE_SQL),
    (checks.cicid_violations, checks.CICID_VIOLATIONS_SQL),
    (movements.daily_port_movements, movements.DAILY_PORT_MOVEMENTS_SQL),
    (movements.stay_length_by_port, movements.STAY_LENGTH_BY_PORT_SQL),
    (movements.visitors_present_per_day, movements.VISITORS_PRESENT_PER_DAY_SQL),
    (dashboard.daily_dashboard_refresh, dashboard.DASHBOARD_REFRESH_SQL),
    (places.nearest_port_of_entry, places.NEAREST_PORT_OF_ENTRY_SQL),
    (lake_jobs.build_travellers, lake_jobs.BUILD_TRAVELLERS_SQL),
    (lake_jobs.build_cities, lake_jobs.BUILD_CITIES_SQL),
    (lake_jobs.build_airports, lake_jobs.BUILD_AIRPORTS_SQL),
    (lake_jobs.build_and_check_lake, lake_jobs.BUILD_AND_CHECK_LAKE_SQL),
    (lake_jobs.rebuild_lake_rerunnable, lake_jobs.BUILD_TRAVELLERS_SQL),
    (lake_jobs.lake_append_rerun, lake_jobs.LAKE_APPEND_RERUN_SQL),
    (lake_jobs.lake_create_once, lake_jobs.BUILD_CITIES_SQL),
    (lake_jobs.travellers_partition_roundtrip, lake_jobs.BUILD_TRAVELLERS_SQL),
    (lake_jobs.travellers_for_port_year, lake_jobs.TRAVELLERS_FOR_PORT_YEAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_its_sql(spark, data_root, scale, job, sql):
    folder = str(data_root / scale)
    got = job(spark, folder).collect()
    want = duck(folder).sql(sql).fetchall()
    assert_same_rows(got, want)


def test_approximate_median_is_within_its_rank_bound(spark, data_root):
    folder = str(data_root / "sf0.01")
    approx = {r["port"]: r["median_age"] for r in profiles.approx_port_median_age(spark, folder).collect()}
    ages = duck(folder).sql(
        with_ctes(TRAVELLERS_CTE) + " SELECT port, list(age ORDER BY age) FROM t GROUP BY port"
    ).fetchall()
    for port, sorted_ages in ages:
        n = len(sorted_ages)
        target = (n + 1) // 2
        slack = max(1, n // 10000)
        allowed = set(sorted_ages[max(0, target - 1 - slack): min(n, target + slack)])
        assert approx[port] in allowed


def test_approximate_distinct_admissions_within_ten_percent(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {r["port"]: r["approx_admissions"] for r in movements.approx_distinct_admissions_per_port(spark, folder).collect()}
    exact = dict(
        duck(folder).sql(
            "SELECT i94port, count(DISTINCT admnum) FROM arrivals WHERE i94port IS NOT NULL GROUP BY i94port"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for port, n in exact.items():
        assert abs(got[port] - n) <= 0.1 * n


def test_feature_vectors_follow_the_analysis_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    packed = analysis.analysis_features(spark, folder).collect()
    rows = duck(folder).sql(analysis.ANALYSIS_TABLE_SQL).fetchall()
    want = [
        (r[0], r[1], r[2], tuple(float(v) for v in r[3:]))
        for r in rows
        if all(v is not None for v in r[3:])
    ]
    assert_same_rows([(r["port"], r["city"], r["state"], tuple(r["features"])) for r in packed], want)
