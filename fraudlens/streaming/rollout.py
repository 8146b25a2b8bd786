"""Model rollout and rollback without restarting the live job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fraudlens.models.ensemble import Model
from fraudlens.models.store import load_models
from fraudlens.operators.scoring import (
    Predictor,
    SuppliedModel,
    collect_deployment_history,
    score_as_deployed,
)
from fraudlens.schemas import TABLE_SCHEMAS
from fraudlens.sources.timed_table import RecordBounds


class RolloutScorer:
    """Scores each transaction using the deployment that was active at its arrival time.

    The ``deployments`` table is reread for every micro-batch, and a version's trees are loaded from ``models`` when it
    becomes active, so updates to either take effect without a restart. Versions listed in ``predictors`` use the
    caller-supplied predictor instead.
    """

    def __init__(
        self,
        deployments: str,
        models: str,
        predictors: Mapping[str, Predictor] | None = None,
    ):
        self._deployments = deployments
        self._models = models
        self._supplied = {
            name: SuppliedModel(predictor, name)
            for name, predictor in (predictors or {}).items()
        }
        self._loaded: dict[str, Model | SuppliedModel] = {}

    def score(self, encoded: DataFrame, bounds: RecordBounds) -> DataFrame:
        """Add ``deployment_id``, ``status`` and the response to transactions that arrived within ``bounds``."""
        spark = encoded.sparkSession
        history = collect_deployment_history(
            spark.read.schema(TABLE_SCHEMAS["model_deployments"]).parquet(
                self._deployments
            )
        )
        active_at_start = [row for row in history if row.since <= bounds.first][-1:]
        active_deployments = active_at_start + [
            row for row in history if bounds.first < row.since <= bounds.last
        ]

        versions, available_models = {
            row.model_version for row in active_deployments
        }, self._loaded | self._supplied
        if missing_versions := versions - available_models.keys():
            available_models |= load_models(spark, self._models, missing_versions)
        self._loaded = {
            version: model
            for version, model in available_models.items()
            if version in versions
        }
        return score_as_deployed(
            encoded, "arrived_at", active_deployments, self._loaded
        )
