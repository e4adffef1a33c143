"""Numbered versions of the served model, each published atomically alongside the previous versions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import DEFAULT_LAMBDA
from halfstar.models.bias import BiasModel
from halfstar.storage.folder import Folder
from halfstar.storage.scratch import checkpoint_with_aggregates

TRAINING_COLUMNS = ("user_id", "movie_id", "rating", "rating_year")


@dataclass(frozen=True)
class ModelVersionStore:
    """Version 1 is trained on the history. Each later version also stores the feed ``events`` that it ingested.

    A version's model and events are published in one atomic step. If a refresh is interrupted before then, the
    previous version stays live and the events still count as new.
    """

    folder: Folder

    def latest(self) -> int:
        """Return the live version number, or 0 if there is none."""
        return len(self.folder.names())

    def model(self, version: int) -> BiasModel:
        return BiasModel.load(self._version(version) / "model")

    def start(
        self, history: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
    ) -> None:
        """Publish version 1, unless it already exists."""
        self._version(1).publish(
            lambda staging: BiasModel.fit(history, movies, lam=lam).save(
                staging / "model"
            )
        )

    def refresh(self, history: DataFrame, events: DataFrame, movies: DataFrame) -> None:
        """Publish a new version if any event is new. ``events`` must be valid and deduplicated.

        A single new rating changes ``mu`` and therefore every effect. Only the per-movie counts and sums could be
        reused, and the user pass scans all ratings anyway, so the model is fully refitted on the history and all events.
        """
        latest = self.latest()
        events = events.select("event_id", *TRAINING_COLUMNS)
        paths = [
            (self._version(version) / "events").path for version in range(2, latest + 1)
        ]
        ingested_events = (
            self.folder.spark.read.schema(events.schema).parquet(*paths)
            if paths
            else events.limit(0)
        )
        new_events, totals = checkpoint_with_aggregates(
            events.join(ingested_events, "event_id", "left_anti"), n=F.count("*")
        )
        if not totals["n"]:
            return

        def write_version(staging: Folder) -> None:
            train = history.select(*TRAINING_COLUMNS).unionByName(
                ingested_events.unionByName(new_events).drop("event_id")
            )
            (staging / "events").write_table(new_events)
            BiasModel.fit(train, movies, lam=self.model(latest).lam).save(
                staging / "model"
            )

        self._version(latest + 1).publish(write_version)

    def _version(self, version: int) -> Folder:
        return self.folder / f"v{version:06d}"
