"""Storage for trained models, their scores and their evaluation metrics."""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from ledgerhouse.files import HadoopPath
from ledgerhouse.session import create_scratch_folder
from ledgerhouse.sources.table import Table


class ModelStore:
    """Versioned storage for one model. Scoring uses the latest fully saved version.

    Models whose size grows with the data are stored in the ``weights`` table instead and applied with a join.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._versions = HadoopPath(spark, f"{folder}/versions")
        self.weights = Table(spark, f"{folder}/weights")
        self.scores = Table(spark, f"{folder}/scores")
        self.quality = Table(spark, f"{folder}/quality")

    @classmethod
    def temporary(cls, spark: SparkSession) -> ModelStore:
        """Create an empty store in a scratch folder."""
        return cls(spark, create_scratch_folder(spark, "model"))

    def save(self, model: PipelineModel | None, **metadata: float) -> None:
        """Save a new version with its training metadata. ``model`` is None if there was too little data to fit one."""
        relative_path = f"models/{uuid.uuid4().hex}" if model else None
        if model:
            model.save(f"{self._folder}/{relative_path}")
        self._versions.add_version(
            json.dumps({"location": relative_path, "notes": metadata})
        )

    def load(self) -> tuple[PipelineModel | None, dict[str, float]]:
        latest = self._versions.latest_version()
        if latest is None:
            raise FileNotFoundError(f"No model has been saved in {self._folder}")
        manifest = json.loads(latest)
        model = (
            PipelineModel.load(f"{self._folder}/{manifest['location']}")
            if manifest["location"]
            else None
        )
        return model, manifest["notes"]
