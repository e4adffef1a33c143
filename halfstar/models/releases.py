"""Weekly candidate models for serving. A candidate is promoted only if it performs better on unseen ratings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.functions.numbers import EPSILON, double_sql, rmse_sql
from halfstar.models.bias import BiasModel
from halfstar.models.effects import (
    ALL_EFFECTS,
    NARROW_FIT_THRESHOLD,
    EffectFit,
    ModelSpec,
)
from halfstar.operators.frames import collect_aggregates
from halfstar.operators.partitions import run_concurrently
from halfstar.storage.folder import Folder

DECISION_FILE = "verdict.json"


class ReleaseDecision(NamedTuple):
    """RMSE of the candidate, the live model and the mean baseline on a week's ``n`` events. Weeks are ISO dates."""

    week_start: str
    n: int
    n_train: int
    live_week: str
    live_rmse: float | None
    candidate_rmse: float | None
    baseline_rmse: float | None
    promoted: bool


@dataclass(frozen=True)
class ReleaseLog:
    """One folder per week, containing that week's candidate as ``model`` and, once evaluated, ``verdict.json``.

    The latest decision determines the live model, so publishing it commits a release atomically. Until then, and
    after a rejection, the previous model stays live. Nothing is ever overwritten.
    """

    folder: Folder

    def verdicts(self) -> list[ReleaseDecision]:
        files = (self.folder / week / DECISION_FILE for week in self.folder.names())
        return [ReleaseDecision(**file.read_json()) for file in files if file.exists()]

    def live_week(self) -> str:
        """Return the week whose candidate is live. The first candidate is live by default."""
        weeks = self.folder.names()
        if not weeks:
            raise FileNotFoundError(f"No model has been released in {self.folder.path}")
        for week in reversed(weeks):
            if (file := self.folder / week / DECISION_FILE).exists():
                decision = ReleaseDecision(**file.read_json())
                return week if decision.promoted else decision.live_week
        return weeks[0]

    def live_model(self) -> BiasModel:
        return BiasModel.load(self._model_folder(self.live_week()))

    def run(
        self,
        history: DataFrame,
        events: DataFrame,
        movies: DataFrame,
        weeks: Sequence[str],
        lam: float,
    ) -> None:
        """Train, save and evaluate the candidates for ``weeks`` in order. They must follow the weeks already evaluated.

        Ratings must be valid, and ``events`` must also have ``week_start`` and ``genres``. Training does not depend
        on release decisions, so candidates are fitted in batches that share their passes over the history.
        """
        train = history.unionByName(events.drop("genres"), allowMissingColumns=True)
        for batch in batched(weeks, NARROW_FIT_THRESHOLD):
            if untrained_weeks := [
                week for week in batch if not self._model_folder(week).exists()
            ]:
                self._train(untrained_weeks, train, movies, lam)
            for week in batch:
                self._judge(week, events.filter(f"week_start = DATE '{week}'"))

    def _train(
        self, weeks: Sequence[str], train: DataFrame, movies: DataFrame, lam: float
    ) -> None:
        """Fit and save each week's model on the rows before that week, dropping keys that occur only in later rows."""
        specs = {
            week: ModelSpec.of(
                ALL_EFFECTS, lam, f"nvl(week_start < DATE '{week}', true)"
            )
            for week in weeks
        }
        fit = EffectFit(train, list(specs.values()), movies)

        def save_candidate(week: str) -> None:
            model = BiasModel.from_fit(fit, specs[week])
            seen_effects = {
                name: replace(lookup, table=lookup.table.filter(f"{name}_n > 0"))
                for name, lookup in model.effects.items()
            }
            replace(model, effects=seen_effects).save(self._model_folder(week))

        # Save the earliest week before the others: if it is the first candidate overall, it becomes the live model.
        save_candidate(weeks[0])
        run_concurrently(self.folder.spark, save_candidate, weeks[1:])

    def _judge(self, week: str, events: DataFrame) -> None:
        def evaluate_model(model_week: str) -> list:
            model = BiasModel.load(self._model_folder(model_week)).narrowed_to(events)
            metrics = [
                "count(*)",
                rmse_sql("prediction"),
                rmse_sql(double_sql(model.mu)),
            ]
            return [
                model.n_train,
                *collect_aggregates(model.predict_new(events), metrics),
            ]

        live_week = self.live_week()
        scores = run_concurrently(
            self.folder.spark, evaluate_model, dict.fromkeys([week, live_week])
        )
        (n_train, n, candidate_rmse, baseline_rmse), (*_, live_rmse, _) = (
            scores[0],
            scores[-1],
        )
        promoted = candidate_rmse is not None and all(
            candidate_rmse < rmse - EPSILON
            for rmse in (baseline_rmse, live_rmse)
            if rmse is not None
        )
        decision = ReleaseDecision(
            week,
            n,
            n_train,
            live_week,
            live_rmse,
            candidate_rmse,
            baseline_rmse,
            promoted,
        )
        (self.folder / week / DECISION_FILE).publish(
            lambda staging: staging.write_json(decision._asdict())
        )

    def _model_folder(self, week: str) -> Folder:
        return self.folder / week / "model"
