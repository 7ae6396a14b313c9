"""Default timestamps and thresholds.

A dataset is a point-in-time snapshot of the API, so its queries are evaluated as of that time
rather than wall-clock time. Every function that uses one of these defaults takes it as an argument.
"""

from datetime import UTC, datetime

from skyledger.functions.times import HOUR

DEFAULT_AS_OF = datetime(2025, 7, 3, 12, 30, tzinfo=UTC)

# Watermark for incremental updates: rows ingested at or after this time are treated as new.
NEW_ROWS_SINCE = datetime(2025, 7, 3, tzinfo=UTC)

# Train/test cutoffs: models are trained on earlier data and evaluated on later data.
FORECAST_TRAINING_END = datetime(2025, 6, 27, tzinfo=UTC)
DAILY_TRAINING_END = datetime(2025, 6, 23, tzinfo=UTC)

# Runs are six hours apart; the extra hour allows for run duration and API latency.
MAX_GAP_SECONDS = 7 * HOUR

# Data is considered stale once it reaches this age.
FRESHNESS_THRESHOLD_MINUTES = 90
