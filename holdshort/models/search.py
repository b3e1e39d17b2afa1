"""Results of hyperparameter tuning by cross-validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Generic, NamedTuple, TypeVar

Model = TypeVar("Model")


class Trial(NamedTuple):
    """One hyperparameter combination and its mean loss across folds."""

    setting: Mapping[str, float]
    loss: float

    def describe(self) -> str:
        """Format the hyperparameters as a string, such as 'trees=50, depth=4'."""
        return ", ".join(f"{name}={value:g}" for name, value in self.setting.items())


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest loss, choosing the first on a tie."""
    return min(trials, key=lambda trial: trial.loss)


@dataclass(frozen=True)
class SearchResult(Generic[Model]):
    """All trials, the name of the loss metric, and the best model refitted on all folds."""

    trials: Sequence[Trial]
    loss_name: str
    model: Model

    @property
    def best(self) -> Trial:
        """The trial whose hyperparameters were used to fit the model."""
        return best_trial(self.trials)
