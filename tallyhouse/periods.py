"""Default cutoff dates that named queries use to split historical data.

The current date is never hardcoded: reporting dates and run times default to the system clock.
"""

from datetime import date

PREVIOUS_REPORTING_DATE = date(2024, 7, 1)

# Models are trained on data before these dates and evaluated on the data that follows.
TRAINING_CUTOFF = date(2024, 7, 1)
FORECAST_START = date(2024, 9, 1)
REPEAT_PURCHASE_CUTOFF = date(2024, 10, 1)
