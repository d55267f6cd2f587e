"""Constants of the recommendation workflow, kept in one place.

The values below are the behaviour the workflow is defined by (thresholds, grid,
seeds, topic and list sizes). Jobs accept overrides but default to these.
"""

from __future__ import annotations

from dataclasses import dataclass

# Minimum number of ratings a user, then a product, needs to stay in training data.
MIN_RATINGS = 5
# Length of every recommendation list.
TOP_N = 5
# Seed used for the train/test split text, fold assignment and ALS.
SEED = 42
# Topic that carries rating messages.
RATINGS_TOPIC = "user-ratings"
# Tuning grid: factor ranks and regularisation strengths, cross-validated on 3 folds.
GRID_RANKS = (10, 50, 100)
GRID_REG_PARAMS = (0.01, 0.1, 1.0)
NUM_FOLDS = 3
# ALS iterations, Spark's default.
MAX_ITER = 10
# ALS rating blocks, and so tasks per ALS stage. Factors start from random values
# drawn per block, so a fixed number makes a model repeatable on any cluster;
# raise it for training data too large for this many tasks.
NUM_BLOCKS = 16
# Share of pairs (in percent) that go to the training split.
TRAIN_PERCENT = 80
# Lateness allowed for hourly activity, in seconds after the end of the window.
ALLOWED_LATENESS_SECONDS = 24 * 3600


@dataclass(frozen=True)
class TrainConfig:
    """Settings of one training run."""

    min_ratings: int = MIN_RATINGS
    ranks: tuple[int, ...] = GRID_RANKS
    reg_params: tuple[float, ...] = GRID_REG_PARAMS
    num_folds: int = NUM_FOLDS
    max_iter: int = MAX_ITER
    seed: int = SEED
    train_percent: int = TRAIN_PERCENT
    # Ranks fitted at the same time within a fold.
    parallelism: int = 3
    # ALS rating blocks (see NUM_BLOCKS).
    num_blocks: int = NUM_BLOCKS
