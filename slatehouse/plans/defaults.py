"""Default timestamps for the runnable queries, fixed so that runs are reproducible."""

from datetime import datetime

# Reference time for report lookback windows.
AS_OF = datetime(2023, 2, 1)

# Load timestamp that jobs set on the rows they write.
RUN_TIME = datetime(2023, 3, 1)
