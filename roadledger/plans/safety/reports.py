"""Safety reports built from a directory of fleet tables."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.assignments.reports import feed_history
from roadledger.plans.events.codecs import GPS_TOPIC
from roadledger.plans.events.reports import read_archived_topic
from roadledger.plans.fleet.registry import get_current_vehicles
from roadledger.plans.safety import conduct, dashboards, speeding, violations, zones
from roadledger.plans.safety.violations import SPEED_LIMIT_KMPH
from roadledger.plans.tracks.points import track_points, track_steps
from roadledger.sources.tables import read_table, read_tables


def _read_pings_and_zones(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "gps_pings", "restricted_zones")


def _load_flagged_events(spark: SparkSession, data_dir: str, limit: float) -> DataFrame:
    return violations.flag_events(*_read_pings_and_zones(spark, data_dir), limit)


def safety_violations(
    spark: SparkSession, data_dir: str, limit: float = SPEED_LIMIT_KMPH
) -> DataFrame:
    """Rebuild the streaming job's violation facts from archived GPS messages, to test a new limit or zone list."""
    messages = read_archived_topic(spark, data_dir, GPS_TOPIC)
    return violations.safety_violations(
        messages, read_table(spark, data_dir, "restricted_zones"), limit
    )


def tag_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each ping with the first restricted zone that contains it."""
    tagged = zones.tag_zones(*_read_pings_and_zones(spark, data_dir))
    return tagged.select("ping_id", "is_restricted_zone", "zone_order", "zone_name")


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle visit to a restricted zone."""
    pings, restricted_zones = _read_pings_and_zones(spark, data_dir)
    return zones.zone_visits(track_points(pings), restricted_zones)


def zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that crossed a restricted zone between two consecutive pings."""
    pings, restricted_zones = _read_pings_and_zones(spark, data_dir)
    return zones.zone_crossings(track_steps(track_points(pings)), restricted_zones)


def violation_attribution(
    spark: SparkSession, data_dir: str, limit: float = SPEED_LIMIT_KMPH
) -> DataFrame:
    """Attribute each violation to the driver assigned to the vehicle at the time."""
    return conduct.violation_attribution(
        _load_flagged_events(spark, data_dir, limit), feed_history(spark, data_dir)
    )


def driver_safety_scorecard(
    spark: SparkSession, data_dir: str, limit: float = SPEED_LIMIT_KMPH
) -> DataFrame:
    """Rank drivers by weekly violation rate (violations per ping)."""
    return conduct.driver_safety_scorecard(_load_flagged_events(spark, data_dir, limit))


def repeat_offenders(
    spark: SparkSession, data_dir: str, limit: float = SPEED_LIMIT_KMPH
) -> DataFrame:
    """Find drivers with ten or more violations within 24 hours."""
    return conduct.repeat_offenders(_load_flagged_events(spark, data_dir, limit))


def violation_review_sample(
    spark: SparkSession, data_dir: str, limit: float = SPEED_LIMIT_KMPH, seed: int = 0
) -> DataFrame:
    """Return a uniform, reproducible sample of each driver's violations for a safety officer to review."""
    return conduct.violation_review_sample(
        _load_flagged_events(spark, data_dir, limit), seed=seed
    )


def violation_rollup(
    spark: SparkSession, data_dir: str, limit: float = SPEED_LIMIT_KMPH
) -> DataFrame:
    """Roll up violations by day, model and zone, with subtotals."""
    vehicles = get_current_vehicles(read_table(spark, data_dir, "vehicle_registry"))
    return dashboards.violation_rollup(
        _load_flagged_events(spark, data_dir, limit), vehicles
    )


def speeding_episodes(
    spark: SparkSession, data_dir: str, limit: float = SPEED_LIMIT_KMPH
) -> DataFrame:
    """Return one row per continuous speeding episode."""
    return speeding.speeding_episodes(read_table(spark, data_dir, "gps_pings"), limit)


def speeding_hotspots(
    spark: SparkSession,
    data_dir: str,
    top: int = speeding.NUM_HOTSPOTS,
    limit: float = SPEED_LIMIT_KMPH,
) -> DataFrame:
    """Return the map cells with the most speeding vehicles."""
    return speeding.speeding_hotspots(
        read_table(spark, data_dir, "gps_pings"), top, limit
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles for each zone and for pings outside all zones."""
    return speeding.speed_percentiles(*_read_pings_and_zones(spark, data_dir))
