"""Logistic scorecard: a minimal predictor that can replace the tree model for scoring."""

from dataclasses import dataclass, field

import numpy as np

from fraudlens.schemas import FEATURES
from fraudlens.session import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class Scorecard:
    """Linear model whose margin is ``intercept`` plus a weighted sum of capped features. Missing values count as 0."""

    intercept: float
    weights: dict[str, float]
    caps: dict[str, float] = field(default_factory=dict)

    def predict_proba(self, features: np.ndarray) -> np.ndarray:
        """Return the non-fraud and fraud probabilities for each row."""
        margin = np.full(len(features), self.intercept)
        for name, weight in self.weights.items():
            values = features[:, FEATURES.index(name)].astype(np.float64)
            margin += weight * np.minimum(
                np.where(np.isnan(values), 0, values), self.caps.get(name, np.inf)
            )
        with np.errstate(over="ignore"):
            fraud_probability = 1 / (1 + np.exp(-margin))
        return np.column_stack([1 - fraud_probability, fraud_probability])


EXAMPLE_SCORECARD = Scorecard(
    intercept=-3.05,
    weights={
        "transaction_value": 0.004,
        "subscription_type_code": 0.5,
        "tenure_months": -0.01,
        "channel_code": -0.3,
    },
    caps={"tenure_months": 120},
)
