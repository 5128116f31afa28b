"""Training of linear classifiers on a bounded sample."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    pmod,
    row_number,
    xxhash64,
)

_OVERSAMPLING_FACTOR = 1.25
_ROWS_PER_BATCH = 64
_LBFGS_HISTORY_SIZE = 12
_MAX_ITERATIONS = 60
_TOLERANCE = 1e-7


def balanced_sample(
    df: DataFrame, label_col: str, key_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct (label, key) pairs, with an equal quota per label.

    Rows are selected by a hash of the key, so neither the sample nor each row's index (``place``)
    depends on the partitioning. Little more than the sample is shuffled, however large a class is.
    """
    df = df.select(label_col, key_col).filter(col(label_col).isNotNull())
    uniform_hash = pmod(xxhash64(key_col), 1 << 53) / (1 << 53)
    class_sizes = df.groupBy(label_col).agg(
        approx_count_distinct(key_col).alias("size")
    )
    class_sizes = class_sizes.orderBy(desc("size"), label_col).limit(max_rows).toArrow()
    quota = max_rows // max(len(class_sizes), 1)
    label_window = Window.partitionBy(label_col).orderBy(uniform_hash, key_col)
    round_robin_window = Window.orderBy("place", label_col)
    return (
        df.join(broadcast(df.sparkSession.createDataFrame(class_sizes)), label_col)
        .filter(uniform_hash * col("size") < _OVERSAMPLING_FACTOR * quota + 16)
        .distinct()
        .withColumn("place", row_number().over(label_window))
        .filter(col("place") <= quota)
        .select(
            label_col,
            key_col,
            (row_number().over(round_robin_window) - 1).alias("place"),
        )
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities with the logistic function."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float, scale: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression per column of ``targets`` (-1 or 1); return weights and biases.

    Uses L-BFGS to minimise the summed loss plus ``penalty`` times half the squared weights. To save
    memory, ``features`` may be quantised to small integers with a step size of ``scale``.
    """
    means = scale * features.mean(axis=0)

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        scaled_weights = (scale * weights).astype(np.float32)
        bias = params[-1] - means @ weights
        loss = penalty * np.vdot(weights, weights) / 2
        grad = penalty * weights
        bias_grad = 0
        for start in range(0, len(features), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            batch = features[rows].astype(np.float32, copy=False)
            margins = targets[rows] * (batch @ scaled_weights + bias)
            errors = -targets[rows] * sigmoid(-margins)
            loss = loss + np.logaddexp(0, -margins).sum()
            bias_grad = bias_grad + errors.sum(axis=0)
            grad += scale * (errors.T.astype(np.float32) @ batch).T
        return loss, np.vstack([grad - np.outer(means, bias_grad), bias_grad])

    params = np.zeros((features.shape[1] + 1, targets.shape[1]))
    loss, grad = loss_and_grad(params)
    history = []
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        while (trial := loss_and_grad(params + step))[0] > loss and np.abs(
            step
        ).max() > 1e-9:
            step /= 2
        if np.vdot(step, trial[1] - grad) > 0:
            history = [*history, (step, trial[1] - grad)][-_LBFGS_HISTORY_SIZE:]
        improvement = loss - trial[0]
        params, (loss, grad) = params + step, trial
        if improvement <= _TOLERANCE * max(loss, 1):
            break
    return params[:-1], params[-1] - means @ params[:-1]


def _apply_inverse_hessian(grad: np.ndarray, history: list[tuple]) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
