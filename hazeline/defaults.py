"""Default parameters of the named queries. Jobs never read the system clock, so reruns are deterministic."""

from datetime import datetime

# UTC as-of times: the snapshot time of the stored tables, and the time by which all updates have arrived.
STORED_AS_OF = datetime(2025, 11, 1, 12)
DELIVERED_AS_OF = datetime(2025, 11, 3, 12)

# Times at which to check alert expiry: three hours, one day and one month after DELIVERED_AS_OF.
EXPIRY_TIMES = (
    datetime(2025, 11, 3, 15),
    datetime(2025, 11, 4, 12),
    datetime(2025, 12, 3, 12),
)

# Train/test cutoff: models are fitted on hours before this time and evaluated on the rest.
HOLD_OUT_FROM = datetime(2025, 11, 1)

# Default city for single-city reports.
FEATURED_CITY = "Port Velmora"
