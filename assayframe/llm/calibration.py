"""Calibrate raw classifier scores into probabilities with Platt scaling (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_MAX_NEWTON_ITERATIONS = 50


@dataclass(frozen=True)
class Sigmoid:
    """Logistic function that maps a raw score to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((self.slope * scores + self.intercept) / 2)) / 2

    def refit(
        self, scores: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.05
    ) -> "Sigmoid":
        """Fit a sigmoid to held-out scores, regularized toward this one (unchanged if no data)."""
        design_matrix = np.column_stack([scores, np.ones(len(scores))])
        prior = params = np.array([self.slope, self.intercept], float)

        def compute_loss(candidate: np.ndarray) -> float:
            log_loss = np.logaddexp(
                0, (1 - 2.0 * labels) * (design_matrix @ candidate)
            ).sum()
            return log_loss + l2_penalty / 2 * ((candidate - prior) ** 2).sum()

        for _ in range(_MAX_NEWTON_ITERATIONS):
            probs = Sigmoid(*params)(scores)
            gradient = design_matrix.T @ (probs - labels) + l2_penalty * (
                params - prior
            )
            hessian = design_matrix.T * (
                probs * (1 - probs)
            ) @ design_matrix + l2_penalty * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            if np.abs(step).max() < 1e-6:
                break
            params = min(
                (params - step / 4**damping for damping in range(5)), key=compute_loss
            )
        return Sigmoid(*params.tolist())
