"""Default dates for job parameters."""

from datetime import date, datetime

LOG_START = datetime(2024, 12, 1)
EXPORT_TIME = datetime(2025, 1, 15)
CSV_LOAD_TIME = datetime(2025, 2, 1)

REPORT_YEAR = 2024
YEAR_END_CLOSE = datetime(2025, 1, 1)
BUSINESS_DATE = date(2025, 1, 14)
MODEL_CUTOFF = datetime(2024, 10, 1)
