"""Boosted-tree models: training, versioned storage, scoring on executors and explainability."""
