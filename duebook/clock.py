"""Default run timestamp and as-of date for all jobs.

Jobs never read the system clock, which keeps reruns reproducible. They take `now` or `as_of`
as an argument, defaulting to the time of the year-end extract.
"""

from datetime import datetime

NOW = datetime(2021, 12, 31, 18)
AS_OF = NOW.date()
