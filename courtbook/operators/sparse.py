"""Repeated multiplication by a sparse matrix and its transpose, without reshuffling its entries."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtbook.functions.expressions import with_exprs, named_exprs, union_all
from courtbook.operators import linear
from courtbook.operators.joins import skew_join
from courtbook.workspace import (
    materialize,
    materialize_measured,
    release,
    get_shuffle_partitions,
)

MAX_PACKED_ROW_LENGTH = 200

_BLOCK_SCHEMA = (
    "block long, ids array<long>, lengths binary, places binary, weights binary"
)
# Per-column state that each block retains between solver iterations.
_INPUT_FIELDS = {
    "ridge": "f8",
    "diagonal": "f8",
    "residual": "f8",
    "is_shared": "?",
    "is_own": "?",
}
_STATE_DTYPE = np.dtype(
    [
        *_INPUT_FIELDS.items(),
        *((name, "f8") for name in ("x", "direction", "image", "product")),
    ]
)
_STEP_SCHEMA = (
    "receiver long, state binary, shared array<struct<place: int, id: long, product: double>>, "
    "squares double, fit double, curvature double"
)


class SparseMatrix:
    """A matrix X with one ``weight`` per ``row_id`` and column ``id``; one column's id may be null.

    Rows in the same ``neighbourhood`` should mostly use the same columns. They are packed into
    blocks of one Arrow batch each, and a multiplication sends each block only the vector entries
    for its columns. The few rows that are too long to pack are multiplied using joins instead.

    The blocks stay cached on the executors, partitioned and sorted, until the context manager exits.
    """

    def __init__(
        self, terms: DataFrame, max_packed_row_length: int = MAX_PACKED_ROW_LENGTH
    ):
        oversized = (
            terms.groupBy("row_id").count().filter(f"count > {max_packed_row_length}")
        )
        long_rows, metrics = materialize_measured(oversized, n="count(*)")
        self._loose = (
            materialize(terms.join(long_rows, "row_id", "left_semi"))
            if metrics["n"]
            else None
        )
        packable_rows = (
            skew_join(terms, long_rows, "row_id", "left_anti")
            .groupBy("neighbourhood", "row_id")
            .agg(*named_exprs(terms="collect_list(struct(id, weight))"))
        )
        sorted_rows = materialize(packable_rows).orderBy("neighbourhood", "row_id")
        packed = materialize(sorted_rows.mapInArrow(_pack_blocks, _BLOCK_SCHEMA))
        self._needs = packed.selectExpr(
            "block AS receiver", "posexplode(ids) AS (place, id)"
        )
        n_partitions = get_shuffle_partitions(terms.sparkSession)
        self._blocks = (
            packed.repartition(n_partitions, "block")
            .sortWithinPartitions("block")
            .persist()
        )
        # Populate the cache now: Spark only uses its partitioning once it is materialized.
        self._blocks.count()

    def __enter__(self) -> "SparseMatrix":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def gram_product(self, vector: DataFrame) -> DataFrame:
        """Multiply X'X by a vector of ``id`` and ``value``, returning partial ``product`` rows to sum by ``id``."""

        def join_vector_values(df: DataFrame) -> DataFrame:
            return df.join(
                vector.selectExpr("id AS vector_id", "value"), expr("id <=> vector_id")
            )

        block_inputs = (
            join_vector_values(self._needs)
            .select("receiver", "place", "value")
            .groupBy("receiver")
        )
        products = (
            self._blocks.groupBy("block")
            .cogroup(block_inputs)
            .applyInArrow(_multiply_block, "id long, product double")
        )
        if self._loose is None:
            return products
        row_sums = (
            join_vector_values(self._loose)
            .groupBy("row_id")
            .agg(*named_exprs(total="sum(weight * value)"))
        )
        return products.union(
            skew_join(self._loose, row_sums, "row_id").selectExpr(
                "id", "weight * total"
            )
        )

    def solve(self, system: DataFrame, tolerance: float) -> DataFrame:
        """Solve as `linear.solve` does with M = X'X, where ``system`` has one row per column of X.

        Each block stores the vector entries for its columns as arrays, so an iteration aggregates
        across blocks only for shared columns. If any row is too long to pack, this falls back to
        `linear.solve`, which aggregates every column.
        """
        if self._loose is not None:
            return linear.solve(system, self.gram_product, tolerance)
        initial_values = with_exprs(
            self._needs.join(
                system.withColumnRenamed("id", "unknown_id"), expr("id <=> unknown_id")
            ),
            residual="target",
            is_shared="count(*) OVER (PARTITION BY id) > 1",
            is_own="receiver = min(receiver) OVER (PARTITION BY id)",
        )
        state_df = materialize(
            initial_values.select("receiver", "place", *_INPUT_FIELDS)
            .groupBy("receiver")
            .applyInArrow(_init_block_state, _STEP_SCHEMA)
        )
        blocks = self._blocks.groupBy("block")

        def run_iteration(momentum: float, stride: float) -> dict:
            nonlocal state_df
            partial_products = state_df.selectExpr("receiver", "inline(shared)")
            totals = partial_products.selectExpr(
                "receiver", "place", "sum(product) OVER (PARTITION BY id) AS product"
            )
            block_inputs = union_all(
                [state_df.select("receiver", "state"), totals]
            ).groupBy("receiver")
            next_state_df, metrics = materialize_measured(
                blocks.cogroup(block_inputs).applyInArrow(
                    partial(_update_block_state, momentum, stride), _STEP_SCHEMA
                ),
                error="coalesce(sqrt(sum(squares)), 0D)",
                fit="sum(fit)",
                curvature="sum(curvature)",
            )
            release(state_df)
            state_df = next_state_df
            return metrics

        linear.conjugate_gradients(run_iteration, tolerance)
        final_states = state_df.select("receiver", "state").groupBy("receiver")
        return materialize(
            blocks.cogroup(final_states).applyInArrow(
                _extract_solution, "id long, x double"
            )
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        ids, weights = batch["terms"].flatten().flatten()
        encoded_ids = ids.dictionary_encode(null_encoding="encode")
        arrays = {
            "lengths": batch["terms"].value_lengths(),
            "places": encoded_ids.indices,
            "weights": weights.cast("f8"),
        }
        # Serialize to bytes: Spark copies binary values in bulk, but arrays element by element.
        serialized = {
            name: [values.to_numpy().tobytes()] for name, values in arrays.items()
        }
        yield pa.record_batch(
            {
                "block": batch["row_id"][:1],
                "ids": _wrap_in_list_array(encoded_ids.dictionary),
                **serialized,
            }
        )


def _wrap_in_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _local_product(block: pa.Table, vector: np.ndarray) -> np.ndarray:
    dtypes = {"lengths": "i4", "places": "i4", "weights": "f8"}
    lengths, col_idx, weights = (
        np.frombuffer(block[name][0].as_buffer(), dtype)
        for name, dtype in dtypes.items()
    )
    row_sums = np.add.reduceat(weights * vector[col_idx], np.cumsum(lengths) - lengths)
    return np.bincount(col_idx, weights * np.repeat(row_sums, lengths))


def _multiply_block(block: pa.Table, delivery: pa.Table) -> pa.Table:
    vector = np.zeros(len(block["ids"][0]))
    vector[delivery["place"].to_numpy()] = delivery["value"].to_numpy()
    return pa.table(
        {"id": block["ids"][0].values, "product": _local_product(block, vector)}
    )


def _init_block_state(given: pa.Table) -> pa.Table:
    state = np.zeros(len(given), _STATE_DTYPE)
    for name in _INPUT_FIELDS:
        state[name][given["place"].to_numpy()] = given[name].to_numpy()
    return _build_step_row(
        given["receiver"], state, np.zeros(0, int), pa.array([], pa.int64())
    )


def _update_block_state(
    momentum: float, stride: float, block: pa.Table, delivery: pa.Table
) -> pa.Table:
    """Apply one conjugate gradient step to a block. Shared columns get the same update in every block."""
    state = _deserialize_state(delivery)
    totals = delivery.select(["place", "product"]).drop_null()
    state["product"][totals["place"].to_numpy()] = totals["product"].to_numpy()
    preconditioned = state["residual"] / state["diagonal"]
    state["direction"] = preconditioned + momentum * state["direction"]
    state["image"] = (
        state["product"] + state["ridge"] * preconditioned + momentum * state["image"]
    )
    state["x"] += stride * state["direction"]
    state["residual"] -= stride * state["image"]
    state["product"] = _local_product(block, state["residual"] / state["diagonal"])
    shared_idx = np.flatnonzero(state["is_shared"])
    return _build_step_row(
        block["block"], state, shared_idx, block["ids"][0].values.take(shared_idx)
    )


def _build_step_row(
    block_id: pa.ChunkedArray,
    state: np.ndarray,
    shared_idx: np.ndarray,
    shared_ids: pa.Array,
) -> pa.Table:
    """Build a row with a block's state, partial products for shared columns and partial solver metrics."""
    preconditioned = state["residual"] / state["diagonal"]
    is_owned = state["is_own"]
    partial_products = pa.record_batch(
        {
            "place": shared_idx.astype("i4"),
            "id": shared_ids,
            "product": state["product"][shared_idx],
        }
    )
    return pa.table(
        {
            "receiver": block_id[:1],
            "state": [state.tobytes()],
            "shared": _wrap_in_list_array(partial_products.to_struct_array()),
            "squares": [np.sum(is_owned * state["residual"] ** 2)],
            "fit": [np.sum(is_owned * state["residual"] * preconditioned)],
            "curvature": [
                np.sum(
                    (state["product"] + is_owned * state["ridge"] * preconditioned)
                    * preconditioned
                )
            ],
        }
    )


def _deserialize_state(delivery: pa.Table) -> np.ndarray:
    return np.frombuffer(
        delivery["state"].drop_null()[0].as_buffer(), _STATE_DTYPE
    ).copy()


def _extract_solution(block: pa.Table, delivery: pa.Table) -> pa.Table:
    state = _deserialize_state(delivery)
    owned_idx = np.flatnonzero(state["is_own"])
    return pa.table(
        {"id": block["ids"][0].values.take(owned_idx), "x": state["x"][owned_idx]}
    )
