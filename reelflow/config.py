"""Default parameters of the standard jobs."""

# Movies with more rating rows than this are kept; linked, rated movies with
# fewer are banned and their ratings pruned.  A count equal to it is neither.
PRUNE_THRESHOLD = 25

# Final model: rank 20, 10 iterations, regularization 0.05, seed 99.
ALS_RANK = 20
ALS_MAX_ITER = 10
ALS_REG = 0.05
SEED = 99

# Grid search: ranks (outer loop) by regularization (inner loop), 5 iterations, 3 fits at a time.
GRID_RANKS = (8, 10, 12, 14)
GRID_REGS = (0.001, 0.01, 0.05)
GRID_MAX_ITER = 5
GRID_PARALLELISM = 3

# Hash split: bucket 0-5 train, 6-7 validation, 8-9 test.
SPLIT_TRAIN_BUCKETS = 6
SPLIT_VALIDATION_BUCKETS = 2

# Result sizes: new users get 10 movies, known users 15.
N_NEW_USER = 10
N_KNOWN_USER = 15
N_SIMILAR = 10

# Rating feed: valid star values are 0.5 .. 5.0 in half steps.
MIN_STARS = 0.5
MAX_STARS = 5.0

# Favourites of a new user rated by the title-search recommender.
FAVOURITE_RATING = 5.0

# Fold-in regularization (lambda, scaled by the number of rated items).
FOLD_IN_REG = 0.05
