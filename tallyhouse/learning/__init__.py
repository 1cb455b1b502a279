"""Models trained on warehouse data. Each takes the same kind of input folder as the reports."""

from datetime import date

SCORING_START_DATE = date(2019, 7, 1)
"""Default cutoff: models train on purchases before this date and score the rest."""
