"""Each job agrees with its reference SQL, on the regular tables and on the odd ones
(nulls, repeated rows and repeated keys)."""

import pytest

from oracle import assert_same
from vigil.plans import (
    accounts,
    catalog,
    drivers,
    embeddings,
    forecasts,
    ledger,
    payloads,
    platform,
    publish,
    replica,
    reports,
    shared,
    slides,
    versions,
)

CASES = [
    ("account_check_suite", accounts.account_check_suite, accounts.ACCOUNT_SUITE_VERDICTS_SQL),
    ("incomplete_accounts", accounts.incomplete_accounts, accounts.INCOMPLETE_ACCOUNTS_SQL),
    ("invalid_emails", accounts.invalid_emails, accounts.INVALID_EMAILS_SQL),
    ("unexpected_account_types", accounts.unexpected_account_types,
     accounts.UNEXPECTED_ACCOUNT_TYPES_SQL),
    ("orders_check_suite", shared.orders_check_suite, shared.ORDERS_SUITE_VERDICTS_SQL),
    ("lineitem_key_uniqueness", shared.lineitem_key_uniqueness, shared.LINEITEM_REPEATED_KEYS_SQL),
    ("lineitem_number_gaps", shared.lineitem_number_gaps, shared.LINEITEM_NUMBER_GAPS_SQL),
    ("orders_customer_relationships", shared.orders_customer_relationships,
     shared.ORDERS_WITHOUT_CUSTOMER_SQL),
    ("orders_missing_lineitems", shared.orders_missing_lineitems,
     shared.ORDERS_WITHOUT_LINEITEMS_SQL),
    ("shipdate_before_orderdate", shared.shipdate_before_orderdate,
     shared.SHIPPED_BEFORE_ORDERED_SQL),
    ("event_type_freshness", shared.event_type_freshness, shared.EVENT_TYPE_FRESHNESS_SQL),
    ("user_deadline_freshness", shared.user_deadline_freshness, shared.USER_DEADLINE_FRESHNESS_SQL),
    ("documents_pending_labels", shared.documents_pending_labels,
     shared.DOCUMENTS_PENDING_LABELS_SQL),
    ("event_props_validation", shared.event_props_validation, shared.EVENT_PROPS_CLASSES_SQL),
    ("ledger_chain_reconciliation", ledger.ledger_chain_reconciliation, ledger.NET_BALANCE_MISMATCHES_SQL),
    ("transfer_sequence_gaps", ledger.transfer_sequence_gaps, ledger.TRANSFER_SEQUENCE_GAPS_SQL),
    ("ledger_missing_transfers", ledger.ledger_missing_transfers, ledger.LEDGER_MISSING_TRANSFERS_SQL),
    ("ledger_amount_accuracy", ledger.ledger_amount_accuracy, ledger.LEDGER_AMOUNT_ACCURACY_SQL),
    ("ledger_duplicate_postings", ledger.ledger_duplicate_postings, ledger.LEDGER_DUPLICATE_POSTINGS_SQL),
    ("ledger_orphan_postings", ledger.ledger_orphan_postings, ledger.LEDGER_ORPHAN_POSTINGS_SQL),
    ("ledger_daily_totals_check", ledger.ledger_daily_totals_check, ledger.LEDGER_DAILY_TOTALS_SQL),
    ("daily_balance_drift", ledger.daily_balance_drift, ledger.DAILY_BALANCE_DRIFT_SQL),
    ("driver_location_accuracy", drivers.driver_location_accuracy, drivers.DRIVER_FAR_PINGS_SQL),
    ("vehicle_type_accuracy", drivers.vehicle_type_accuracy, drivers.VEHICLE_TYPE_MISMATCH_SQL),
    ("ping_position_not_null", drivers.ping_position_not_null, drivers.PING_POSITION_NOT_NULL_SQL),
    ("implausible_ping_jumps", drivers.implausible_ping_jumps, drivers.IMPLAUSIBLE_JUMPS_SQL),
    ("driver_ping_quality", drivers.driver_ping_quality, drivers.DRIVER_PING_QUALITY_SQL),
    ("replica_diff", replica.replica_diff, replica.REPLICA_DIFF_SQL),
    ("load_verification", replica.load_verification, replica.LOAD_VERIFICATION_SQL),
    ("payload_validation", payloads.payload_validation, payloads.PAYLOAD_CLASSES_SQL),
    ("payload_quality_by_endpoint", payloads.payload_quality_by_endpoint, payloads.PAYLOAD_QUALITY_BY_ENDPOINT_SQL),
    ("thumbnail_backlog", slides.thumbnail_backlog, slides.THUMBNAIL_BACKLOG_SQL),
    ("orphan_thumbnails", slides.orphan_thumbnails, slides.ORPHAN_THUMBNAILS_SQL),
    ("freshness_check_run", platform.freshness_check_run, platform.FRESHNESS_VERDICTS_SQL),
    ("deadline_check_run", platform.deadline_check_run, platform.DEADLINE_VERDICTS_SQL),
    ("missed_deliveries", platform.missed_deliveries, platform.MISSED_DELIVERIES_SQL),
    ("late_arrivals", platform.late_arrivals, platform.LATE_ARRIVALS_SQL),
    ("sla_breach_minutes", platform.sla_breach_minutes, platform.SLA_BREACH_SQL),
    ("failed_run_streaks", platform.failed_run_streaks, platform.FAILED_RUN_STREAKS_SQL),
    ("partition_backfills", platform.partition_backfills, platform.PARTITION_BACKFILLS_SQL),
    ("hourly_freshness_compliance", platform.hourly_freshness_compliance, platform.HOURLY_FRESHNESS_SQL),
    ("registry_orphans", platform.registry_orphans, platform.REGISTRY_ORPHANS_SQL),
    ("upstream_staleness", platform.upstream_staleness, platform.UPSTREAM_STALENESS_SQL),
    ("arrival_anomalies", platform.arrival_anomalies, platform.ARRIVAL_ANOMALIES_SQL),
    ("row_count_anomalies", platform.row_count_anomalies, platform.ROW_COUNT_ANOMALIES_SQL),
    ("lineage_depth", platform.lineage_depth, platform.LINEAGE_DEPTH_SQL),
    ("stale_ancestors", platform.stale_ancestors, platform.STALE_ANCESTORS_SQL),
    ("asset_health_board", reports.asset_health_board, reports.ASSET_HEALTH_SQL),
    ("quality_scorecard", reports.quality_scorecard, reports.QUALITY_SCORECARD_SQL),
    ("check_alerts", reports.check_alerts, reports.CHECK_ALERTS_SQL),
    ("dimension_daily_trend", reports.dimension_daily_trend, reports.DIMENSION_DAILY_TREND_SQL),
    ("check_flakiness", reports.check_flakiness, reports.CHECK_FLAKINESS_SQL),
    ("owner_scorecard", reports.owner_scorecard, reports.OWNER_SCORECARD_SQL),
    ("owner_alert_digest", reports.owner_alert_digest, reports.OWNER_ALERT_DIGEST_SQL),
    ("asset_sla_report", reports.asset_sla_report, reports.ASSET_SLA_REPORT_SQL),
    ("downstream_impact", platform.downstream_impact, reports.DOWNSTREAM_IMPACT_SQL),
    ("duplicate_emails", accounts.duplicate_emails, accounts.DUPLICATE_EMAILS_SQL),
    ("check_incidents", reports.check_incidents, reports.CHECK_INCIDENTS_SQL),
    ("cadence_drift", platform.cadence_drift, platform.CADENCE_DRIFT_SQL),
    ("embedding_near_duplicates", embeddings.embedding_near_duplicates, embeddings.EXACT_PAIRS_SQL),
    ("dimension_coverage", reports.dimension_coverage, reports.DIMENSION_COVERAGE_SQL),
    ("account_materialize", publish.account_materialize, publish.ACCOUNTS_AS_WRITTEN_SQL),
    ("check_results_archive", publish.check_results_archive, publish.ARCHIVED_RESULTS_SQL),
    ("update_volume_partitions", publish.update_volume_partitions, publish.UPDATE_VOLUMES_SQL),
    ("replica_upsert", publish.replica_upsert, publish.REPLICA_AFTER_MERGE_SQL),
    ("account_gated_publish", publish.account_gated_publish, publish.GATED_PUBLISH_VERDICTS_SQL),
    ("branch_balance_accuracy", replica.branch_balance_accuracy, replica.BRANCH_BALANCES_SQL),
    ("catalog_search_index", catalog.catalog_search_index, catalog.SEARCH_INDEX_SQL),
    ("freshness_forecast", forecasts.freshness_forecast, forecasts.FRESHNESS_FORECAST_SQL),
    ("runtime_regressions", forecasts.runtime_regressions, forecasts.RUNTIME_REGRESSIONS_SQL),
    ("last_good_versions", versions.last_good_versions, versions.LAST_GOOD_VERSIONS_SQL),
    ("partition_refresh_plan", versions.partition_refresh_plan, versions.PARTITION_WAVES_SQL),
    ("schema_drift", versions.schema_drift, versions.SCHEMA_DRIFT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def batch_stale_episodes(spark, root):
    from pyspark.sql import functions as F

    from vigil.streaming.freshness import stale_episodes

    m = spark.read.parquet(f"{root}/materializations.parquet")
    times = m.where("status = 'SUCCESS' AND updated_at IS NOT NULL").select(
        "asset_key", F.col("updated_at").alias("t")).distinct()
    reg = spark.read.parquet(f"{root}/asset_registry.parquet").where(
        "max_age_minutes IS NOT NULL").select("asset_key", "max_age_minutes")
    return stale_episodes(times, reg, "2026-12-02 00:00:00")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stale_episodes_match_reference_sql(spark, request, which):
    from vigil.streaming.freshness import STALE_EPISODES_SQL

    root = request.getfixturevalue(which)
    assert_same(batch_stale_episodes(spark, root), root, STALE_EPISODES_SQL)
