"""Patience-based early stopping."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LossCurve:
    """The loss after each boosting round, indexed from 0."""

    losses: tuple[float, ...]
    patience: int

    @property
    def best(self) -> int:
        """The earliest round with the lowest loss, ignoring rounds past the stopping point."""
        best_round = 0
        for round_index, loss in enumerate(self.losses):
            if round_index > best_round + self.patience:
                break
            if loss < self.losses[best_round]:
                best_round = round_index
        return best_round

    @property
    def last_allowed(self) -> int:
        """The round at which training stops unless the loss improves."""
        return self.best + self.patience

    @property
    def has_stopped(self) -> bool:
        return len(self.losses) > self.last_allowed
