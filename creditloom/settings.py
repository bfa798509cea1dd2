"""Default settings shared by all jobs."""

from datetime import date

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

# As-of date, used as the end date of open, overdue accounts and as the reference for recency.
# Fixed so that results are reproducible; pass `run_date` to override it.
RUN_DATE = date(2021, 1, 1)

# Random seed for splits, folds, sampling and model training.
SEED = 42
