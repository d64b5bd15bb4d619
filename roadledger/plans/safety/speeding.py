"""Speeding episodes, hotspots and speed percentiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from roadledger.functions.geo import map_cell
from roadledger.operators.sequences import runs
from roadledger.plans.safety.violations import SPEED_LIMIT_KMPH, is_overspeeding
from roadledger.plans.safety.zones import tag_zones
from roadledger.plans.tracks.points import (
    MOVING_KMPH,
    TRACK_ORDER,
    deduplicate_readings,
    has_valid_position,
    has_valid_speed,
    unbroken,
)

EPISODE_GAP_SECONDS = 300
NUM_HOTSPOTS = 100
SKETCH_MERGE_BUCKETS = 512
PERCENTILES = {"p50": 0.5, "p85": 0.85, "p99": 0.99}


def speeding_episodes(
    pings: DataFrame, speed_limit: float = SPEED_LIMIT_KMPH
) -> DataFrame:
    """Sessionize each vehicle's consecutive pings above the speed limit into one row per episode."""
    episodes = runs(
        deduplicate_readings(pings, has_valid_speed()),
        TRACK_ORDER,
        ["driver_id"],
        of=is_overspeeding(speed_limit),
        continues=lambda prev, curr: unbroken(prev, curr, EPISODE_GAP_SECONDS),
        measures={"max_speed": (F.max, col("speed_kmph"))},
    )
    return episodes.select(
        "vin",
        col("first.event_ts").alias("start_ts"),
        col("last.event_ts").alias("end_ts"),
        "first.driver_id",
        col("length").alias("pings"),
        "max_speed",
    )


def speeding_hotspots(
    pings: DataFrame, top_n: int = NUM_HOTSPOTS, speed_limit: float = SPEED_LIMIT_KMPH
) -> DataFrame:
    """Return the `top_n` map cells ranked by number of distinct speeding vehicles."""
    over_limit = is_overspeeding(speed_limit)
    cells = (
        pings.filter(has_valid_position() & has_valid_speed())
        .groupBy(
            map_cell(col("latitude")).alias("cell_lat"),
            map_cell(col("longitude")).alias("cell_lon"),
        )
        .agg(
            count_distinct(when(over_limit, col("vehicle_id"))).alias(
                "speeding_vehicles"
            ),
            count_if(over_limit).alias("overspeed_pings"),
            count("*").alias("pings"),
        )
        .filter("overspeed_pings > 0")
    )
    sort_keys = [
        -col("speeding_vehicles"),
        -col("overspeed_pings"),
        struct(*cells.columns).alias("cell"),
    ]
    top_cells = (
        cells.select(struct(*sort_keys).alias("entry")).orderBy("entry").limit(top_n)
    )
    ranked = top_cells.agg(sort_array(collect_list("entry")).alias("entries")).select(
        posexplode("entries")
    )
    return ranked.select((col("pos") + 1).alias("hotspot_rank"), "col.cell.*")


def speed_percentiles(
    pings: DataFrame, zones: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate `PERCENTILES` of moving speeds per zone. The null-zone row covers pings outside all zones.

    Partial sketches are merged in two stages, so that no single task merges all those of the skewed null zone.
    """
    zone_keys = ["zone_order", "zone_name"]
    sketch_size = min(max(round(3 / rank_error), 8), 65_535)
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", sketch_size), lit([*PERCENTILES.values()])
    )
    return (
        tag_zones(
            pings.filter(has_valid_position() & has_valid_speed(MOVING_KMPH)), zones
        )
        .withColumn("share", spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy(*zone_keys, "share")
        .agg(
            count("*").alias("pings"),
            kll_sketch_agg_double("speed_kmph", sketch_size).alias("sketch"),
        )
        .groupBy(*zone_keys)
        .agg(
            F.sum("pings").alias("pings"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )
