"""Defaults shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Sales span of the data set, used to validate forecast requests.
MIN_DATE = "2009-12-01"
MAX_DATE = "2011-12-09"

# Default forecast start moment.
DEFAULT_START = "2011-09-08 00:00:00"

# Feature build: tick length in days, EWMA span, rolling price window.
TICK_DAYS = 7
EWMA_SPAN = 12
ROLLING_PRICE_TICKS = 8
N_LAGS = 4

# Price search: grid of candidate prices from 80 % to 120 % of the current price.
PRICE_GRID_STEPS = 50
PRICE_GRID_LOW = 0.8
PRICE_GRID_HIGH = 1.2

# Price-scenario augmentation strength (log1p offset of the label).
AUGMENT_STRENGTH = 0.8

# Number of expanding-window folds.
N_FOLDS = 5

# Largest product dimension (rows) that is broadcast to the scan side of a join.
MAX_BROADCAST_PRODUCTS = 2_000_000


@dataclass(frozen=True)
class ModelParams:
    """Boosted-tree settings of the demand model (absolute-error loss).

    learning_rate 0.199, depth at most 10, at least 10 rows per leaf,
    column share 0.75 and seed 42 are the tuned values the model ships with.
    ``cat_smooth`` smooths the target encoding that stands for the product code.
    Trees grow level by level, to the depth that ``num_leaves`` needs.
    """

    learning_rate: float = 0.19904709713421861
    max_depth: int = 10
    min_child_samples: int = 10
    colsample_bytree: float = 0.7494696540438294
    num_leaves: int = 106
    cat_smooth: float = 14.439340080677592
    seed: int = 42
    max_rounds: int = 1000
    early_stopping_rounds: int = 30
    max_bins: int = 32
