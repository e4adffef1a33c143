"""Rating scale and default analysis settings."""

from fractions import Fraction

# The rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_BOUNDS = (MIN_RATING, MAX_RATING)

# A rating of at least this many stars counts as a like.
LIKE_THRESHOLD = 4.0

# Regularization strength of the served model, and the grid searched during tuning: 0, 0.5, ..., 10.
DEFAULT_LAMBDA = 4.5
LAMBDA_GRID = tuple(step / 2 for step in range(21))

# Holdout fractions. The test fraction applies to the rows remaining after the validation split.
VALIDATION_FRACTION = Fraction(1, 10)
TEST_FRACTION = Fraction(1, 5)

# Each random split uses its own seed, so the splits are independent.
VALIDATION_SEED = 1
TEST_SEED = 2
FOLD_SEED = 3
TIER_SEED = 4

# Minimum rating counts for a group to appear in the profile of a full-size rating history.
MIN_MOVIE_RATINGS = 25_000
MIN_USER_RATINGS = 3_000
MIN_GENRES_RATINGS = 100_000
FULL_SIZE_HISTORY = 9_000_000
