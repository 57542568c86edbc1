"""Linear support vector machines for small samples, and one-versus-one classification from their margins."""

from itertools import combinations

import numpy as np

# Slope of the sigmoid that maps a margin to a confidence: a margin of 0 gives 0.5, and a margin of 1 gives 0.98.
_CONFIDENCE_SLOPE = 4.0


def fit_svm(
    features: np.ndarray,
    labels: np.ndarray,
    cost: float = 4.0,
    tolerance: float = 0.01,
    max_epochs: int = 100,
) -> np.ndarray:
    """Return the weights that minimise the class-balanced hinge loss for ``labels`` of 1 and -1.

    Uses dual coordinate descent (Hsieh et al., 2008). Include a constant feature to fit an intercept.
    """
    upper_bounds = (
        cost
        * len(labels)
        / (2 * np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum()))
    )
    squared_norms = np.einsum("ij,ij->i", features, features)
    weights = np.zeros(features.shape[1], features.dtype)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            residual = 1 - labels[row] * float(features[row] @ weights)
            step = (
                min(
                    max(duals[row] + residual / squared_norms[row], 0.0),
                    upper_bounds[row],
                )
                - duals[row]
            )
            if step:
                duals[row] += step
                weights += float(step * labels[row]) * features[row]
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights


def one_versus_one(
    margins: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted class and a confidence based on that class's minimum pairwise margin.

    ``margins`` has one column per class pair, in ``itertools.combinations`` order; a positive value is a vote for
    the first class. The class with the most votes wins, with ties broken by larger minimum margin, then lower index.
    """
    pairwise = np.full((len(margins), n_classes, n_classes), np.inf)
    for column, (first, second) in enumerate(combinations(range(n_classes), 2)):
        pairwise[:, first, second], pairwise[:, second, first] = (
            margins[:, column],
            -margins[:, column],
        )
    confidence = (1 + np.tanh(_CONFIDENCE_SLOPE / 2 * pairwise.min(axis=2))) / 2
    predictions = ((pairwise > 0).sum(axis=2) + confidence).argmax(axis=1)
    return predictions, confidence[np.arange(len(margins)), predictions]
