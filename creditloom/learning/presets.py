"""Preset hyperparameters for each learner, and the tuning grid for the main model."""

from dataclasses import replace

from creditloom.learning.boosting import Boosting
from creditloom.learning.forest import Forest
from creditloom.learning.stumps import AdaptiveStumps

MAIN = Boosting(
    n_trees=100,
    max_depth=4,
    rate=0.3,
    row_share=0.8,
    min_child_weight=4,
    positive_weight=0.35,
)
BASIC = replace(MAIN, positive_weight=0.1)
LARGE = Boosting(
    n_trees=256,
    max_depth=6,
    rate=0.1,
    row_share=0.8,
    feature_share=0.8,
    min_child_weight=2,
    positive_weight=0.08,
)
GRADIENT = Boosting(n_trees=150, max_depth=3, rate=0.1)
DEEP = Boosting(n_trees=200, max_depth=6, rate=0.1, l2=3.0)
STUMPS = AdaptiveStumps(n_stumps=100, rate=0.8)
FOREST = Forest(n_trees=30, min_rows_per_leaf=3)

# The boosted models to compare, keyed by name.
CANDIDATE_MODELS = {
    "basic": BASIC,
    "large": LARGE,
    "gradient": GRADIENT,
    "deep": DEEP,
    "stumps": STUMPS,
}

PARAM_GRID = {
    "max_depth": (2, 3),
    "n_trees": (100, 200),
    "row_share": (0.8, 1.0),
    "min_child_weight": (2, 4),
    "positive_weight": (0.35, 0.4),
}
