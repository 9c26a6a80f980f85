"""Default parameters for the built-in queries."""

from datetime import date

INDEX_SYMBOL = "ZMAIN.XQ"
RUN_DATE = date(2024, 8, 22)

# Time range shown in the dashboard panels.
CHART_FROM = "2024-07-16 09:59:40.555"
CHART_TO = "2024-08-22 21:42:39.723"

# Train/test split date: models and tuned rules are fitted on earlier data and evaluated from this date onward.
TEST_FROM = date(2024, 1, 1)
