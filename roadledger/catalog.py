"""Registry of the jobs and reports exposed by the CLI."""

from roadledger.jobs import assignments as assignment_jobs
from roadledger.jobs import daily, loading, missed_days, retention
from roadledger.jobs import events as event_jobs
from roadledger.jobs import fleet as fleet_jobs
from roadledger.jobs import fuel as fuel_jobs
from roadledger.jobs import safety as safety_jobs
from roadledger.models import (
    drivers,
    forecasts,
    fuel_use,
    routes,
    tampering,
    trip_duration,
)
from roadledger.plans.assignments import reports as assignments
from roadledger.plans.events import reports as events
from roadledger.plans.fleet import reports as fleet
from roadledger.plans.fuel import reports as fuel
from roadledger.plans.safety import reports as safety
from roadledger.plans.tracks import reports as tracks
from roadledger.sources import changes
from roadledger.streaming import folding, fuel_alerts
from roadledger.streaming import jobs as streams

JOBS = (
    loading.load_landed_files,
    loading.load_table,
    assignment_jobs.build_asset_history,
    assignment_jobs.merge_asset_history,
    assignment_jobs.build_history_revisions,
    assignment_jobs.ingest_assignments,
    assignment_jobs.build_feed_history,
    assignment_jobs.refresh_feed_history,
    daily.daily_landing,
    daily.catch_up_state,
    daily.rebuild_state,
    missed_days.land_missed_days,
    retention.file_pings_by_day,
    retention.expire_pings,
    event_jobs.build_event_table,
    event_jobs.publish_pings,
    event_jobs.clean_tracks,
    fleet_jobs.build_vehicle_dimension,
    fleet_jobs.publish_calendar,
    fleet_jobs.build_daily_summary,
    fuel_jobs.unite_fuel,
    fuel_jobs.land_fuel_files,
    fuel_jobs.build_repaired_odometers,
    safety_jobs.backfill_violations,
    safety_jobs.compact_violations,
    streams.watch_violations,
    streams.watch_violations_with_editions,
    folding.fold_live_violations,
    streams.telemetry_monitor,
    streams.record_topics,
    streams.archive_events,
    streams.deduplicate_events,
    streams.count_violations,
    streams.count_zone_occupancy,
    streams.compare_topics,
    streams.track_positions,
    streams.track_sessions,
    streams.watch_geofences,
    streams.watch_drivers,
    fuel_alerts.watch_fuel,
)

REPORTS = (
    changes.current_rows,
    assignment_jobs.history_as_known,
    missed_days.preview_missed_days,
    assignments.file_history,
    assignments.feed_history,
    assignments.assignment_conflicts,
    assignments.driver_stints,
    assignments.feed_continuity_audit,
    assignments.daily_roster,
    assignments.driver_monthly_pay,
    assignments.region_daily_cost,
    assignments.history_reconciliation,
    assignments.driver_double_booking,
    assignments.driver_vehicle_pools,
    events.approx_heavy_senders,
    events.payload_faults,
    events.recovered_events,
    events.unit_calibration,
    fleet.enrich_registry,
    fleet.orphan_vins,
    fleet.landing_manifest,
    fleet.landing_delays,
    fleet.bootstrap_state,
    fleet.swap_changes,
    fleet.running_odometer,
    fleet.current_state,
    fleet.state_drift_audit,
    fleet.maintenance_due,
    fleet.service_effect,
    fleet.vehicle_utilisation,
    fleet_jobs.registry_as_of,
    fuel.fuel_efficiency,
    fuel.fuel_outliers,
    fuel.fuel_outlier_streaks,
    fuel.model_efficiency_monthly,
    fuel.driver_fuel_waste,
    fuel.fuel_transaction_audit,
    fuel.gps_odometer_check,
    fuel.fuel_price_outliers,
    fuel.vehicle_operating_cost,
    safety.safety_violations,
    safety.tag_zones,
    safety.zone_visits,
    safety.zone_crossings,
    safety.violation_attribution,
    safety.driver_safety_scorecard,
    safety.repeat_offenders,
    safety.violation_review_sample,
    safety.violation_rollup,
    safety.speeding_episodes,
    safety.speeding_hotspots,
    safety.approx_speed_percentiles,
    safety_jobs.check_zone_file,
    safety_jobs.count_zone_vehicles,
    tracks.track_points,
    tracks.track_steps,
    tracks.track_resample,
    tracks.trip_segments,
    tracks.track_simplify,
    tracks.idle_stops,
    tracks.driver_daily_hours,
    tracks.driver_shifts,
    tracks.shared_driver_ids,
    tracks.origin_destination_flows,
    tracks.hub_rank,
    tracks.travel_time_from_hubs,
    tracks.convoy_pairs,
    tracks.stop_places,
    tracks.tracker_health,
    drivers.driver_risk_model,
    drivers.driver_style_clusters,
    forecasts.odometer_forecast,
    forecasts.fuel_demand_forecast,
    fuel_use.fuel_use_model,
    trip_duration.trip_duration_model,
    routes.route_detours,
    tampering.tampering_scores,
)
