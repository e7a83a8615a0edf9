"""Registry that maps model names to learner factories."""

from collections.abc import Callable
from functools import partial
from typing import Any

from flatgauge.models.base import Learner
from flatgauge.models.boosting import BoostedTrees
from flatgauge.models.boosting_tree import BoostingSettings
from flatgauge.models.linear import (
    ElasticNet,
    Lasso,
    LeastSquares,
    MeanBaseline,
    MedianBaseline,
    Ridge,
)
from flatgauge.models.random_forest import RandomForest


def _build_boosted_learner(**settings: Any) -> Learner:
    return BoostedTrees(BoostingSettings(**settings))


def _build_depthwise_learner(max_depth: int = 6, **settings: Any) -> Learner:
    """Build a boosted learner limited only by depth. Leaves may hold one row, so an L2 penalty shrinks small ones."""
    return _build_boosted_learner(
        **dict(
            max_depth=max_depth, leaves=2**max_depth, min_leaf_rows=1, l2_penalty=1.0
        )
        | settings
    )


LEARNERS: dict[str, Callable[..., Learner]] = {
    "mean": MeanBaseline,
    "median": MedianBaseline,
    "linear": LeastSquares,
    "ridge": Ridge,
    "lasso": Lasso,
    "elastic_net": ElasticNet,
    "random_forest": RandomForest,
    "boosted": _build_boosted_learner,
    "log_boosted": partial(_build_boosted_learner, log_target=True),
    "depthwise_boosted": _build_depthwise_learner,
}


def create_learner(name: str, **settings: Any) -> Learner:
    """Create the learner registered under `name`. `settings` override individual defaults."""
    if name not in LEARNERS:
        raise ValueError(f"Unknown model {name!r}; use one of {', '.join(LEARNERS)}")
    return LEARNERS[name](**settings)
