"""Versioned storage and loading of models as tree node tables."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudlens.models.ensemble import Model, ModelError
from fraudlens.models.locations import Locations
from fraudlens.schemas import TABLE_SCHEMAS
from fraudlens.sources.files import Folder
from fraudlens.sources.reports import read_result, replace_table
from fraudlens.sources.versions import TableVersions

# Models are serialized to every task, so limit the number of nodes loaded at once.
MAX_NODES = 250_000


def load_models(
    spark: SparkSession, path: str, versions: Iterable[str] | None = None
) -> dict[str, Model]:
    """Load the given versions (default: all) from a node table or model store. Missing versions are skipped."""
    store, nodes = _open_model_source(spark, path)
    if versions is not None:
        nodes = nodes.filter(col("model_version").isin(list(versions)))

    rows = nodes.limit(MAX_NODES + 1).toArrow().to_pylist()
    if len(rows) > MAX_NODES:
        raise ModelError(
            f"The models asked for in {path} have more than {MAX_NODES} nodes; load fewer versions"
        )
    models = {}
    for version in sorted({row["model_version"] for row in rows}):
        version_rows = [row for row in rows if row["model_version"] == version]
        models[version] = Model(
            version, version_rows, store.locations(spark, version) if store else None
        )
    return models


def iter_model_batches(spark: SparkSession, path: str) -> Iterator[list[Model]]:
    """Yield all model versions in batches of at most ``MAX_NODES`` nodes."""
    batch, batch_node_count = [], 0
    for version, node_count in sorted(
        _open_model_source(spark, path)[1].groupBy("model_version").count().collect()
    ):
        if batch and batch_node_count + node_count > MAX_NODES:
            yield list(load_models(spark, path, batch).values())
            batch, batch_node_count = [], 0
        batch = [*batch, version]
        batch_node_count = batch_node_count + node_count
    if not batch:
        raise ModelError(f"There are no models in {path}")
    yield list(load_models(spark, path, batch).values())


def load_model(spark: SparkSession, path: str, version: str) -> Model:
    """Load one version, or raise :class:`ModelError`."""
    models = load_models(spark, path, [version])
    if not models:
        raise ModelError(f"There is no model {version!r} in {path}")
    return models[version]


@dataclass(frozen=True)
class ModelStore:
    """Append-only store of each model version's trees and artifacts, allowing rollback to any version."""

    path: str

    @property
    def nodes_path(self) -> str:
        return f"{self.path}/nodes"

    def artifact_path(self, version: str, name: str) -> str:
        """Where a table that belongs to a version lies, such as its evaluation or its location dictionary."""
        return f"{self.path}/artifacts/{quote(version, safe='')}/{name}"

    def versions(self, spark: SparkSession) -> list[str]:
        prefix = "model_version="
        return [
            unquote(name.removeprefix(prefix))
            for name in Folder(spark, self.nodes_path).names(prefix)
        ]

    def add_locations(self, version: str, dictionary: DataFrame) -> DataFrame:
        """Store and return the full location dictionary used to train and score a version."""
        if version in self.versions(dictionary.sparkSession):
            raise ModelError(
                f"Model {version!r} exists in {self.path}, and other codes would change its scores"
            )
        return replace_table(
            dictionary, self.artifact_path(version, "location_dictionary")
        )

    def locations(self, spark: SparkSession, version: str) -> Locations | None:
        """A version's location dictionary, if it has one."""
        path = self.artifact_path(version, "location_dictionary")
        return (
            Locations(read_result(spark, path))
            if TableVersions(spark, path).current()
            else None
        )

    def add_coded(self, nodes: DataFrame, dictionaries: DataFrame) -> None:
        """Store new versions trained on dictionary-encoded locations, writing their dictionaries first.

        A version whose dictionary is missing is skipped, so it can never be loaded and scored without one.
        """
        matched = (
            nodes.select("model_version")
            .intersect(dictionaries.select("model_version"))
            .collect()
        )
        new_versions = sorted(
            {row.model_version for row in matched}
            - set(self.versions(nodes.sparkSession))
        )
        for version in new_versions:
            self.add_locations(
                version,
                dictionaries.filter(col("model_version") == version).drop(
                    "model_version"
                ),
            )
        self.add(nodes.filter(col("model_version").isin(new_versions)))

    def add(self, nodes: DataFrame) -> None:
        """Append new versions. Each is written as a single file, so readers never see a partial model."""
        new_nodes = nodes.filter(
            ~col("model_version").isin(self.versions(nodes.sparkSession))
        )
        new_nodes.repartition("model_version").write.mode("append").partitionBy(
            "model_version"
        ).parquet(self.nodes_path)


def _open_model_source(
    spark: SparkSession, path: str
) -> tuple[ModelStore | None, DataFrame]:
    """Return the model store at ``path`` (None for a plain node table) and its nodes."""
    store = ModelStore(path) if Folder(spark, path).contains("nodes") else None
    try:
        return store, spark.read.schema(TABLE_SCHEMAS["model_nodes"]).parquet(
            store.nodes_path if store else path
        )
    except AnalysisException as error:
        raise ModelError(f"Cannot read models from {path}") from error
