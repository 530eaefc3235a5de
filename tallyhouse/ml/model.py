"""Deployable fraud model: tree ensemble, category codes, version and evaluation result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from tallyhouse.errors import ModelError
from tallyhouse.ml.boosting import BoostingSettings
from tallyhouse.ml.features import FEATURES, REQUEST_CATEGORIES, CategoryCodes
from tallyhouse.ml.metrics import TARGET_AUC
from tallyhouse.ml.split import Split
from tallyhouse.ml.trees import TreeEnsemble
from tallyhouse.session import report_frame
from tallyhouse.sources import files, schemas

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class EvaluationResult:
    """Class counts and AUC on the evaluation set. `auc` is None if either class is missing."""

    positives: int
    negatives: int
    auc: float | None

    @property
    def meets_target(self) -> bool:
        return self.auc is not None and self.auc >= TARGET_AUC


@dataclass(frozen=True)
class FraudModel:
    """Fraud classifier that scores rows containing the eleven raw feature columns.

    Models trained by this library also store their settings and data split. Released models add an evaluation result.
    """

    trees: TreeEnsemble
    codes: CategoryCodes
    split: Split | None = None
    settings: BoostingSettings | None = None
    measurement: EvaluationResult | None = None

    @classmethod
    def from_trees(cls, trees_df: DataFrame) -> FraudModel:
        """Build a model from externally trained trees that use the `REQUEST_CATEGORIES` encoding."""
        return cls(
            TreeEnsemble.from_table(trees_df, FEATURES),
            CategoryCodes.of(trees_df.sparkSession, REQUEST_CATEGORIES),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        """Load a model written by `save`. Raise an error if it is missing or partially written."""
        files.require_path_exists(spark, f"{path}/{_METADATA_FILE}", "Model")
        metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
        trees_df = spark.read.schema(schemas.to_ddl(schemas.MODEL_TREES)).parquet(
            f"{path}/trees"
        )
        return cls(
            TreeEnsemble.from_table(trees_df, metadata["features"]),
            CategoryCodes(spark.read.parquet(f"{path}/category_codes")),
            Split.from_dict(metadata["split"]) if metadata["split"] else None,
            (
                BoostingSettings(**metadata["settings"])
                if metadata.get("settings")
                else None
            ),
            (
                EvaluationResult(**metadata["measurement"])
                if metadata.get("measurement")
                else None
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The metadata file is written last and acts as a completion marker."""
        trees_df = report_frame(
            spark, self.trees.as_rows(), schemas.to_ddl(schemas.MODEL_TREES)
        )
        trees_df.coalesce(1).write.parquet(f"{path}/trees")
        self.codes.table.write.parquet(f"{path}/category_codes")
        optional_fields = {
            "split": self.split,
            "settings": self.settings,
            "measurement": self.measurement,
        }
        serialized_fields = {
            name: value and asdict(value) for name, value in optional_fields.items()
        }
        metadata = {
            "version": self.version,
            "features": self.trees.features,
            **serialized_fields,
        }
        files.create_json(spark, f"{path}/{_METADATA_FILE}", metadata)

    @property
    def version(self) -> str:
        """The model identifier recorded with every decision."""
        return f"trees{len(self.trees.trees)}-{self.trees.fingerprint}"

    def score(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Return the `keep` columns (all by default) unchanged, plus unrounded `log_odds` and `fraud_probability`."""
        # Encoding overwrites the feature columns, so alias the passthrough columns to preserve their values.
        aliases = {f"_kept_{name}": name for name in keep or df.columns}
        passthrough_cols = (col(name).alias(alias) for alias, name in aliases.items())
        encoded_df = self.codes.encode(df.select(*FEATURES, *passthrough_cols))
        scored_df = encoded_df.select(
            *aliases, self.trees.log_odds().alias("log_odds")
        ).withColumnsRenamed(aliases)
        return scored_df.withColumn(
            "fraud_probability", 1 / (1 + exp(-col("log_odds")))
        )

    def test_rows(self, labelled_df: DataFrame) -> DataFrame:
        """Return the held-out test transactions, which were used for neither training nor early stopping."""
        if self.split is None:
            raise ModelError(
                "This model was not trained here, so its held-out rows are unknown"
            )
        return labelled_df.filter(self.split.is_test())
