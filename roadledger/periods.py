"""Default report dates. Every report also accepts its dates as arguments."""

from datetime import date

QUARTER_START = date(2024, 10, 1)
QUARTER_END = date(2024, 12, 31)

# Train/test split: models are trained on dates before the cutoff and evaluated on dates on or after it.
FUEL_CUTOFF = date(2024, 12, 1)
DEMAND_CUTOFF = date(2024, 12, 18)
TRACKING_CUTOFF = date(2024, 12, 25)

# The merged asset history gets a full load up to this date and daily incremental updates from then on.
OPENING_DAY = date(2024, 12, 28)

# End date of the backfill preview.
CATCH_UP_DAY = date(2025, 1, 10)
