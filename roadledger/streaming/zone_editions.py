"""Versioned zone files that a running stream applies from their effective timestamps."""

import logging
import re
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, unix_micros

from roadledger.plans.safety.zones import ZoneIndex
from roadledger.sources import files
from roadledger.sources.scratch import persistent_scratch_scope
from roadledger.sources.zone_files import read_zones

_VERSION_FILENAME_PATTERN = re.compile(r"(\d{8}T\d{6}(?:\.\d{1,6})?Z)_(-?\d+)\.json")
_EPOCH = datetime.fromtimestamp(0, UTC)

log = logging.getLogger(__name__)


def format_version_filename(version_id: int, effective_from: datetime) -> str:
    """Build a filename from a version's effective time and ID. Fractional seconds are optional when parsing."""
    return f"{effective_from.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}_{version_id}.json"


class ZoneVersions:
    """The initial zone list and a directory of later versions, each of which replaces the whole list."""

    def __init__(self, first: DataFrame, folder: str) -> None:
        self._spark = first.sparkSession
        self._folder = folder
        self._read_as_of: dict[str, float] = {}
        self._effective_from: dict[int, int] = {}
        self._lists: dict[int | None, DataFrame] = {None: first}
        self._indexes: dict[int | None, ZoneIndex] = {}

    def refresh(self) -> None:
        """Load new or modified version files. Invalid files are logged and skipped."""
        for filename in files.list_child_names(self._spark, self._folder):
            path = files.join(self._folder, filename)
            if filename.startswith(("_", ".")) or self._read_as_of.get(
                filename
            ) == files.get_modification_time(self._spark, path):
                continue
            self._read_as_of[filename] = files.get_modification_time(self._spark, path)
            try:
                self._take_in(filename, path)
            except ValueError as error:
                log.warning("skipped zone edition %s: %s", filename, error)

    def _take_in(self, filename: str, path: str) -> None:
        if not (match := _VERSION_FILENAME_PATTERN.fullmatch(filename)):
            raise ValueError("The name is not of the form yyyyMMddTHHmmssZ_ID.json.")
        version_id = int(match[2])
        effective_from = datetime.fromisoformat(match[1])
        with persistent_scratch_scope():
            self._lists[version_id] = read_zones(self._spark, path)
        self._indexes.pop(version_id, None)
        self._effective_from[version_id] = (effective_from - _EPOCH) // timedelta(
            microseconds=1
        )

    def _index(self, version_id: int | None) -> ZoneIndex:
        if version_id not in self._indexes:
            with persistent_scratch_scope():
                self._indexes[version_id] = ZoneIndex.build(self._lists[version_id])
        return self._indexes[version_id]

    def tag(self, events_df: DataFrame, event_time: Column) -> DataFrame:
        """Add the version in effect at event time (`edition_id`, null for the initial list) and its zone tags.

        Cache `events_df` first, as it is scanned once per matching version.
        """
        versions_desc = sorted(
            (
                [effective_from, version_id]
                for version_id, effective_from in self._effective_from.items()
            ),
            reverse=True,
        )
        eligible_versions = F.filter(
            lit(versions_desc).cast("array<array<long>>"),
            lambda entry: entry[0] <= unix_micros(event_time),
        )
        versioned_df = events_df.withColumn("edition_id", get(eligible_versions, 0)[1])
        version_ids = [
            row.edition_id
            for row in versioned_df.select("edition_id").distinct().collect()
        ] or [None]
        tagged_dfs = (
            self._index(version_id).tag(
                versioned_df.filter(col("edition_id").eqNullSafe(version_id))
            )
            for version_id in version_ids
        )
        return reduce(DataFrame.union, tagged_dfs)
