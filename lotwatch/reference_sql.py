"""Reference DuckDB statements of what the queries return, keyed by query name.

Each statement reads the stored tables as relations of the same names. They restate the
queries independently of the DataFrame plans, so the tests can compare the two.
"""

from __future__ import annotations

from lotwatch.plans import (
    aggregates,
    analytics,
    dashboard,
    history,
    ingest_jobs,
    marts,
    planning,
    quality,
    reports,
    series,
    shortages,
    staging,
)


def oracle_queries() -> dict[str, str]:
    return {
        "staging_observations": staging.STAGING_SQL,
        "staging_test_run": staging.STAGING_TEST_RUN_SQL,
        "carpark_dimension": marts.DIMENSION_SQL,
        "availability_fact": marts.FACT_SQL,
        "latest_availability": marts.LATEST_AVAILABILITY_SQL,
        "hourly_trends": reports.HOURLY_TRENDS_SQL,
        "time_category_report": reports.TIME_CATEGORY_SQL,
        "site_hour_profile": reports.SITE_HOUR_PROFILE_SQL,
        "dashboard_selection": dashboard.DASHBOARD_SELECTION_SQL,
        "kpi_cards": dashboard.KPI_CARDS_SQL,
        "filtered_kpi_cards": dashboard.FILTERED_KPI_CARDS_SQL,
        "availability_map": dashboard.AVAILABILITY_MAP_SQL,
        "availability_by_area": dashboard.AVAILABILITY_BY_AREA_SQL,
        "daily_cycle": dashboard.DAILY_CYCLE_SQL,
        "availability_by_category": dashboard.AVAILABILITY_BY_CATEGORY_SQL,
        "area_hour_heatmap": dashboard.AREA_HOUR_HEATMAP_SQL,
        "most_crowded_carparks": dashboard.MOST_CROWDED_SQL,
        "expected_availability": dashboard.EXPECTED_AVAILABILITY_SQL,
        "current_vs_typical": dashboard.CURRENT_VS_TYPICAL_SQL,
        "model_key_tests": quality.MODEL_KEY_TESTS_SQL,
        "lot_type_value_check": quality.LOT_TYPE_VALUE_CHECK_SQL,
        "fact_dimension_relationship_check": quality.RELATIONSHIP_CHECK_SQL,
        "capacity_check": quality.CAPACITY_CHECK_SQL,
        "completeness_gaps": quality.COMPLETENESS_GAPS_SQL,
        "report_reconciliation": quality.REPORT_RECONCILIATION_SQL,
        "duplicate_observation_audit": quality.DUPLICATE_AUDIT_SQL,
        "renamed_carparks": quality.RENAMED_CARPARKS_SQL,
        "daily_raw_quality": quality.DAILY_RAW_QUALITY_SQL,
        "stale_series": quality.STALE_SERIES_SQL,
        "anomalous_readings": analytics.ANOMALOUS_READINGS_SQL,
        "pending_lake_files": ingest_jobs.PENDING_LAKE_FILES_SQL,
        "processed_manifest_refresh": ingest_jobs.PROCESSED_MANIFEST_REFRESH_SQL,
        "message_quarantine": ingest_jobs.MESSAGE_QUARANTINE_SQL,
        "message_partition_audit": ingest_jobs.MESSAGE_PARTITION_AUDIT_SQL,
        "lake_line_quarantine": ingest_jobs.LAKE_LINE_QUARANTINE_SQL,
        "lake_load_audit": ingest_jobs.LAKE_LOAD_AUDIT_SQL,
        "dimension_history": history.DIMENSION_HISTORY_SQL,
        "full_carpark_periods": history.FULL_PERIODS_SQL,
        "hourly_occupancy_rate": planning.HOURLY_OCCUPANCY_SQL,
        "dashboard_aggregates": aggregates.DASHBOARD_AGGREGATES_SQL,
        "free_on_arrival_chance": series.FREE_ON_ARRIVAL_SQL,
        "area_lots_timeline": series.AREA_LOTS_TIMELINE_SQL,
        "nearby_alternatives": planning.NEARBY_ALTERNATIVES_SQL,
        "shortage_hotspots": shortages.SHORTAGE_HOTSPOTS_SQL,
    }
