"""The capture calendar of the delivered rating feeds.

Change capture starts with an initial load on the first snapshot day and then runs once per
calendar day, each day against the day before. These are the defaults of the jobs; every job
takes its days as parameters.
"""

import datetime as dt

CAPTURE_START = dt.date(2025, 3, 1)
CAPTURE_END = dt.date(2025, 3, 30)
# A mid-range run day used by the single-day jobs.
RUN_DAY = dt.date(2025, 3, 12)
# Ratings first loaded up to this day train the models; later ones are scored.
TRAINING_END = dt.date(2025, 3, 20)
