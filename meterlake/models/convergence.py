"""Stall detection for iterative solvers. There is no iteration limit, so slow fits may continue."""

from __future__ import annotations

import math
from dataclasses import dataclass


class StalledFitError(ArithmeticError):
    """Raised when a fit stops improving before it converges."""


@dataclass
class Progress:
    """Tracks a metric that a solver is expected to keep reducing."""

    patience: int
    lowest: float = math.inf
    idle_steps: int = 0

    def has_stalled(self, metric: float) -> bool:
        """Record the metric; return True after ``patience`` steps in a row with no new minimum."""
        self.idle_steps = 0 if metric < self.lowest else self.idle_steps + 1
        self.lowest = min(self.lowest, metric)
        return self.idle_steps >= self.patience
