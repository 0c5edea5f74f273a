"""Default timestamps for the named queries, fixed so that runs on the same extracts are reproducible."""

from datetime import datetime

# The current time as seen by the dashboards and the daily job.
NOW = datetime(2024, 1, 15, 12)
TODAY = NOW.date()
# The processing timestamp for rows that a job adds to silver.
RUN_TIME = datetime(2024, 1, 17, 6)
# Models train on tweets created before this cutoff and score the rest.
TRAINING_END = datetime(2024, 1, 13)
