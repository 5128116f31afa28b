"""Iterative scaling: fit one positive factor per node so its expected and observed totals match.

Many rating models have this form. For each node with factor ``x``::

    observed + credit = x * (prior(x) + sum over its terms of weight * rate(x, partner's x))

These are the optimality conditions of a convex likelihood in ``log x``. They are solved by damped
scaling steps with momentum and adaptive restart (O'Donoghue and Candes, 2015), until they converge
within a tolerance.

Independent groups within a size limit are batched into tasks and solved locally with numpy. Larger
groups run the same iteration as joins and aggregations, so no group has to fit in one task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, exp, lit, log, pmod

from pitchledger.operators.joins import join_dimension
from pitchledger.operators.skew import split_by_group_size
from pitchledger.sources.workspace import materialize

Values = Column | np.ndarray

# A node and its partners are updated simultaneously, so each applies half of its correction.
_DAMPING = 0.5
# Steps in ``log x`` below this are indistinguishable from floating-point summation error.
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100_000
# Approximate number of terms per batch of small groups, regardless of the number of groups.
_TERMS_PER_BLOCK = 100_000


@dataclass(frozen=True)
class FixedPointSolver:
    """Solver for the scaling equations, configured with the model functions and key columns.

    ``node`` and ``partner`` name the columns that identify a term's endpoints within its ``group``.
    ``prior`` and ``rate`` may only use arithmetic, as they receive both Columns and numpy arrays.
    """

    group: Sequence[str]
    node: Sequence[str]
    partner: Sequence[str]
    credit: float
    prior: Callable[[Values], Values | float]
    rate: Callable[[Values, Values], Values]

    def solve(
        self, terms: DataFrame, tolerance: float = 1e-9, terms_per_task: int = 3_000_000
    ) -> DataFrame:
        """Return the ``factor`` of every node, solving each equation to within ``tolerance``.

        ``terms`` must have ``weight`` and ``observed`` columns, and every partner must also occur
        as a node. It is read more than once and should be checkpointed.
        """
        terms = terms.select(
            *self.group, *self.node, *self.partner, "weight", "observed"
        )
        small_groups, large_groups = split_by_group_size(
            terms, self.group, terms_per_task
        )
        factors = self._solve_in_tasks(small_groups, tolerance, terms_per_task)
        if large_groups is None:
            return factors
        return factors.unionByName(
            self._solve_with_joins(materialize(large_groups), tolerance)
        )

    def _solve_in_tasks(
        self, terms: DataFrame, tolerance: float, terms_per_task: int
    ) -> DataFrame:
        node_key = [*self.group, *self.node]
        partner_key = [*self.group, *self.partner]
        credit = self.credit
        prior = self.prior
        rate = self.rate

        def factorize(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
            return pc.index_in(values, values.unique()).to_numpy().astype(np.int64)

        def solve_batch(batch: pa.Table) -> pa.Table:
            endpoint_ids = np.zeros(2 * len(batch), np.int64)
            for node_col, partner_col in zip(node_key, partner_key, strict=True):
                codes = factorize(
                    pa.chunked_array(
                        [*batch[node_col].chunks, *batch[partner_col].chunks]
                    )
                )
                endpoint_ids = factorize(
                    pa.array(endpoint_ids * len(endpoint_ids) + codes)
                )
            node_idx, partner_idx = endpoint_ids.reshape(2, -1)
            nodes = batch.select(node_key).take(
                np.unique(node_idx, return_index=True)[1]
            )
            weight = batch["weight"].to_numpy().astype(float)
            target = (
                np.bincount(node_idx, batch["observed"].to_numpy().astype(float))
                + credit
            )
            log_x = lookahead = np.zeros(len(nodes))
            momentum_steps = 0
            for _ in range(_MAX_ITERATIONS):
                x = np.exp(lookahead)
                exposure = np.bincount(
                    node_idx, weight * rate(x[node_idx], x[partner_idx])
                )
                step = np.log(target / (x * (prior(x) + exposure)))
                if np.all(np.abs(step) <= tolerance / target + _TOLERANCE):
                    return nodes.append_column("factor", pa.array(x))
                delta = lookahead + _DAMPING * step - log_x
                momentum_steps = (
                    momentum_steps + 1 if np.sum(target * step * delta) > 0 else 0
                )
                log_x = log_x + delta
                lookahead = log_x + momentum_steps / (momentum_steps + 3) * delta
            raise ArithmeticError(
                f"The factors did not settle in {_MAX_ITERATIONS} steps"
            )

        num_cores = terms.sparkSession.sparkContext.defaultParallelism
        # Batches average at most a quarter of the task limit, leaving headroom for hash skew.
        num_batches = max(
            num_cores,
            math.ceil(terms.count() / min(_TERMS_PER_BLOCK, terms_per_task / 4)),
        )
        schema = terms.select(*node_key, lit(1.0).alias("factor")).schema
        return (
            terms.withColumn("_pack", pmod(F.hash(*self.group), lit(num_batches)))
            .repartitionById(num_batches, "_pack")
            .groupBy("_pack")
            .applyInArrow(solve_batch, schema)
        )

    def _solve_with_joins(self, terms: DataFrame, tolerance: float) -> DataFrame:
        node_key = [*self.group, *self.node]
        partner_key = dict(zip([*self.group, *self.partner], node_key, strict=True))
        x = exp("probe")
        target = col("target")
        step = col("step")
        delta = col("move")
        nodes = (
            terms.groupBy(*node_key)
            .agg((F.sum("observed") + self.credit).alias("target"))
            .withColumns({"settled": lit(0.0), "probe": lit(0.0)})
        )
        momentum_steps = 0
        for _ in range(_MAX_ITERATIONS):
            joined = join_dimension(
                terms, nodes.select(*node_key, x.alias("own")), node_key
            )
            joined = join_dimension(
                joined, nodes.select(*node_key, x.alias("other")), partner_key
            )
            exposure = F.sum(col("weight") * self.rate(col("own"), col("other")))
            updates = materialize(
                nodes.join(
                    joined.groupBy(*node_key).agg(exposure.alias("exposure")), node_key
                )
                .withColumn(
                    "step", log(target / (x * (col("exposure") + self.prior(x))))
                )
                .withColumn("move", col("probe") + _DAMPING * step - col("settled"))
            )
            has_converged, progress = updates.select(
                bool_and(F.abs(step) <= tolerance / target + _TOLERANCE),
                F.sum(target * step * delta),
            ).first()
            if has_converged:
                return updates.select(*node_key, x.alias("factor"))
            momentum_steps = momentum_steps + 1 if progress > 0 else 0
            nodes = updates.selectExpr(
                *node_key, "target", "settled + move as settled", "move"
            )
            nodes = nodes.withColumn(
                "probe", col("settled") + momentum_steps / (momentum_steps + 3) * delta
            )
        raise ArithmeticError(f"The factors did not settle in {_MAX_ITERATIONS} steps")
