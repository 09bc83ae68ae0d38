"""Business defaults shared by several jobs. Each can be overridden through a job parameter."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

# Currencies monitored for alerts and used as base currencies for cross rates and baskets.
WATCHLIST = ("USD", "EUR", "CNY")

# Threshold for a large daily rate change, as a fraction.
LARGE_MOVE = Decimal("0.02")

# Delay from the start of a quote's date (UTC) to the morning alert run that evaluates it.
ALERT_DELAY = timedelta(days=1, hours=7)

# Earliest quote date stored in the warehouse.
FIRST_DAY = date(2025, 7, 1)

# Schema and name of the raw rates table in the change log, and the prefix of its CDC topics.
SOURCE_SCHEMA = "fx"
SOURCE_TABLE = "daily_rates_raw"
TOPIC_PREFIX = "rawpg"

# Trial runs over a data directory use this timestamp for their rows, so that results are reproducible.
FIXED_CLOCK = datetime(2027, 1, 1, 7, 0, tzinfo=timezone.utc)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
