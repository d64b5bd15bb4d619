"""Compare each exact report and table job with its SQL definition, using dirty data skewed towards one vehicle."""

import pytest

from roadledger.jobs import assignments as assignment_jobs
from roadledger.jobs import daily, missed_days
from roadledger.jobs import events as event_jobs
from roadledger.jobs import fleet as fleet_jobs
from roadledger.jobs import fuel as fuel_jobs
from roadledger.plans.assignments import feed, history
from roadledger.plans.assignments import reports as assignments
from roadledger.plans.events import reports as events
from roadledger.plans.fleet import reports as fleet
from roadledger.plans.fleet.maintenance import services
from roadledger.plans.fleet.state import upsert_state
from roadledger.plans.fuel import reports as fuel
from roadledger.plans.safety import reports as safety
from roadledger.plans.tracks import reports as tracks
from roadledger.sources.tables import read_tables
from tests.comparing import assert_matches_sql
from tests.stopping import losing_shuffle_files

REPORTS = {
    "feed_history": assignments.feed_history,
    "assignment_conflicts": assignments.assignment_conflicts,
    "driver_stints": assignments.driver_stints,
    "feed_continuity_audit": assignments.feed_continuity_audit,
    "daily_roster": assignments.daily_roster,
    "driver_monthly_pay": assignments.driver_monthly_pay,
    "region_daily_cost": assignments.region_daily_cost,
    "history_reconciliation": assignments.history_reconciliation,
    "driver_double_booking": assignments.driver_double_booking,
    "driver_vehicle_pools": assignments.driver_vehicle_pools,
    "enriched_registry": fleet.enrich_registry,
    "orphan_vins": fleet.orphan_vins,
    "landing_manifest": fleet.landing_manifest,
    "bootstrapped_state": fleet.bootstrap_state,
    "swap_changes": fleet.swap_changes,
    "running_odometer": fleet.running_odometer,
    "state_drift_audit": fleet.state_drift_audit,
    "maintenance_due": fleet.maintenance_due,
    "service_effect": fleet.service_effect,
    "fuel_efficiency": fuel.fuel_efficiency,
    "fuel_outliers": fuel.fuel_outliers,
    "fuel_outlier_streaks": fuel.fuel_outlier_streaks,
    "model_efficiency_monthly": fuel.model_efficiency_monthly,
    "driver_fuel_waste": fuel.driver_fuel_waste,
    "fuel_transaction_audit": fuel.fuel_transaction_audit,
    "gps_odometer_check": fuel.gps_odometer_check,
    "fuel_price_outliers": fuel.fuel_price_outliers,
    "vehicle_operating_cost": fuel.vehicle_operating_cost,
    "zone_tags": safety.tag_zones,
    "zone_visits": safety.zone_visits,
    "zone_crossings": safety.zone_crossings,
    "violation_attribution": safety.violation_attribution,
    "driver_safety_scorecard": safety.driver_safety_scorecard,
    "repeat_offenders": safety.repeat_offenders,
    "violation_rollup": safety.violation_rollup,
    "speeding_episodes": safety.speeding_episodes,
    "speeding_hotspots": safety.speeding_hotspots,
    "track_steps": tracks.track_steps,
    "track_resample": tracks.track_resample,
    "trip_segments": tracks.trip_segments,
    "idle_stops": tracks.idle_stops,
    "driver_daily_hours": tracks.driver_daily_hours,
    "origin_destination_flows": tracks.origin_destination_flows,
    "hub_rank": tracks.hub_rank,
    "travel_time_from_hubs": tracks.travel_time_from_hubs,
    "convoy_pairs": tracks.convoy_pairs,
    "stop_places": tracks.stop_places,
    "tracker_health": tracks.tracker_health,
    "current_state": fleet.current_state,
    "landing_delays": fleet.landing_delays,
    "vehicle_utilisation": fleet.vehicle_utilisation,
    "payload_faults": events.payload_faults,
    "recovered_events": events.recovered_events,
    "unit_calibration": events.unit_calibration,
    "driver_shifts": tracks.driver_shifts,
    "shared_driver_ids": tracks.shared_driver_ids,
    "merged_asset_history": assignment_jobs.merge_asset_history,
    "refreshed_feed_history": assignment_jobs.refresh_feed_history,
    "history_revisions": assignment_jobs.build_history_revisions,
    "missed_day_snapshots": missed_days.preview_missed_days,
    "daily_run_manifest": daily.daily_landing,
    "advanced_state": daily.catch_up_state,
    "conformed_events": event_jobs.build_event_table,
    "ping_verdicts": event_jobs.clean_tracks,
    "registry_history": fleet_jobs.build_vehicle_dimension,
    "vehicle_daily_summary": fleet_jobs.build_daily_summary,
    "landed_fuel": fuel_jobs.land_fuel_files,
}


def refreshed_by_the_last_day(rows):
    is_new = rows.dt == rows.agg({"dt": "max"}).first()[0]
    return feed.refresh_history(
        feed.history_from_feed(rows.filter(~is_new)), rows, rows.filter(is_new)
    )


PLANS = {
    "refreshed_feed_history": (refreshed_by_the_last_day, ["assignment_feed"]),
    "asset_history": (history.asset_history, ["vehicle_assignments"]),
    "screened_assignments": (history.screen_assignments, ["vehicle_assignments"]),
    "timed_feed_history": (
        lambda rows: feed.with_validity_timestamps(feed.history_from_feed(rows)),
        ["assignment_feed"],
    ),
    "services": (services, ["maintenance_schedules"]),
    "advanced_state": (upsert_state, ["vehicle_state", "trip_sheets"]),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_definition(spark, rough_dir, name):
    assert_matches_sql(REPORTS[name](spark, rough_dir), name, rough_dir)


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_sql_definition(spark, rough_dir, name):
    plan, table_names = PLANS[name]
    assert_matches_sql(
        plan(*read_tables(spark, rough_dir, *table_names)), name, rough_dir
    )


@pytest.mark.parametrize(
    "name", ["track_steps", "driver_vehicle_pools", "daily_run_manifest"]
)
def test_job_recovers_from_lost_shuffle_files(spark, rough_dir, name):
    with losing_shuffle_files(spark) as shuffle_losses:
        assert_matches_sql(REPORTS[name](spark, rough_dir), name, rough_dir)
    assert shuffle_losses
