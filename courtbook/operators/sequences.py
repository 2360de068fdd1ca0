"""Window functions for sequences that may be too long for one task.

A regular window sends all rows of a key to one task. Here rows are range-partitioned by key and sort
order into evenly sized blocks, so a large key spans many blocks and small keys usually share one.
Blocks are processed independently, and the per-key window sees only one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from courtbook.functions.expressions import with_exprs, named_exprs, struct_of
from courtbook.workspace import materialize

CHUNK_ROWS = 20_000

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


class Sequences:
    """Rows grouped by ``key`` and strictly ordered by non-null columns.

    Args:
        value_cols: Columns to retain besides the key and sort columns. The input is materialized
            once, and all other columns are dropped.

    Attributes:
        rows: The materialized rows, with a ``block`` column that is non-decreasing within each key.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        value_cols: Sequence[str] = (),
    ):
        self.key = list(key)
        self.order = list(order_by)
        self._part = [*key, "block"]
        partitioned = df.select(*key, *order_by, *value_cols).repartitionByRange(
            *key, *order_by
        )
        self.rows = materialize(with_exprs(partitioned, block="spark_partition_id()"))

    def look_back(
        self,
        totals: Mapping[str, str] | None = None,
        earlier_highs: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return the rows with running aggregates per key.

        Args:
            totals: Running sums including the current row. Nulls count as 0.
            earlier_highs: Running maxima excluding the current row; null if no preceding row has a value.
        """
        sum_exprs = {
            name: f"sum(coalesce({sql}, 0))" for name, sql in (totals or {}).items()
        }
        max_exprs = {name: f"max({sql})" for name, sql in (earlier_highs or {}).items()}
        local_aggregates = with_exprs(
            self.rows,
            **{
                name: f"{sql} {self._within(_CUMULATIVE_FRAME)}"
                for name, sql in sum_exprs.items()
            },
            **{
                name: f"{sql} {self._within(_PRECEDING_FRAME)}"
                for name, sql in max_exprs.items()
            },
        )
        block_aggregates = self.rows.groupBy(self._part).agg(
            *named_exprs(**sum_exprs, **max_exprs)
        )
        prefix_aggregates = block_aggregates.selectExpr(
            *self._part,
            f"count(*) {self._across(_PRECEDING_FRAME)} > 0 AS _continues",
            *(
                f"sum({name}) {self._across(_PRECEDING_FRAME)} AS _{name}"
                for name in sum_exprs
            ),
            *(
                f"max({name}) {self._across(_PRECEDING_FRAME)} AS _{name}"
                for name in max_exprs
            ),
        )
        # Only a block's first key can continue from the previous block, so the broadcast
        # has at most one row per shuffle partition.
        carryover = broadcast(prefix_aggregates.filter("_continues"))
        return with_exprs(
            local_aggregates.join(carryover, self._part, "left"),
            **{name: f"{name} + coalesce(_{name}, 0)" for name in sum_exprs},
            **{name: f"greatest({name}, _{name})" for name in max_exprs},
        ).select(local_aggregates.columns)

    def runs(self, value: str, **counts: str) -> DataFrame:
        """Return one row per maximal run of consecutive equal, non-null values (gaps and islands).

        Each run has its key and value, a 1-based ``run_no``, ``is_last``, ``n_rows``, the structs
        ``first`` and ``last`` with the sort columns of its boundary rows, and the number of rows
        matching each condition in ``counts``.
        """
        with_neighbours = with_exprs(
            self.rows,
            before=f"lag({value}) {self._within()}",
            after=f"lead({value}) {self._within()}",
        )
        numbered = with_exprs(
            with_neighbours,
            run_no=f"sum(int(NOT before <=> {value})) {self._within(_CUMULATIVE_FRAME)}",
        )

        def boundary_row_sql(neighbour_col: str) -> str:
            return struct_of(
                **{
                    name: f"max(if({neighbour_col} <=> {value}, NULL, {name}))"
                    for name in self.order
                }
            )

        count_exprs = {
            "n_rows": "count(*)",
            **{name: f"count_if({sql})" for name, sql in counts.items()},
        }
        partial_runs = numbered.groupBy(*self._part, "run_no", value).agg(
            *named_exprs(
                first=boundary_row_sql("before"),
                last=boundary_row_sql("after"),
                **count_exprs,
            )
        )
        return self._join_pieces(partial_runs, value, list(count_exprs))

    def _join_pieces(
        self, pieces: DataFrame, value: str, tallies: Sequence[str]
    ) -> DataFrame:
        """Renumber block-local runs within each key and merge runs that span block boundaries."""
        summary_exprs = named_exprs(
            n_pieces="max(run_no)",
            head=f"min_by({value}, run_no)",
            tail=f"max_by({value}, run_no)",
        )
        new_runs_sql = f"n_pieces - int(head <=> lag(tail) {self._across()})"
        offsets = with_exprs(
            pieces.groupBy(self._part).agg(*summary_exprs), new_runs=new_runs_sql
        ).selectExpr(
            *self._part,
            f"sum(new_runs) {self._across(_CUMULATIVE_FRAME)} - n_pieces AS runs_before",
            f"sum(new_runs) OVER (PARTITION BY {', '.join(self.key)}) AS n_runs",
        )
        merge_exprs = named_exprs(
            is_last="run_no = max(n_runs)",
            first="min(first)",
            last="max(last)",
            **{name: f"sum({name})" for name in tallies},
        )
        renumbered = with_exprs(
            pieces.join(offsets, self._part), run_no="runs_before + run_no"
        )
        return renumbered.groupBy(*self.key, "run_no", value).agg(*merge_exprs)

    def trailing(
        self, df: DataFrame, row_no: str, frame: tuple[int, int], **aggregates: str
    ) -> DataFrame:
        """Add rolling aggregates over a small window to a DataFrame with 1-based row numbers per key.

        Each key is split into chunks, and the last rows of each chunk are replicated into the next.

        Args:
            frame: Start and end offsets in preceding rows: ``(9, 0)`` covers the last ten rows.
        """
        start_offset, end_offset = frame
        chunk_index = f"({row_no} DIV {CHUNK_ROWS})"
        chunked = with_exprs(
            df,
            _chunk=f"explode(sequence({chunk_index}, ({row_no} + {start_offset}) DIV {CHUNK_ROWS}))",
        )
        frame_sql = f"ROWS BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        window = f"OVER (PARTITION BY {', '.join(self.key)}, _chunk ORDER BY {row_no} {frame_sql})"
        windowed = with_exprs(
            chunked, **{name: f"{sql} {window}" for name, sql in aggregates.items()}
        )
        return windowed.filter(f"_chunk = {chunk_index}").drop("_chunk")

    def _within(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(self._part)} ORDER BY {', '.join(self.order)} {frame})"

    def _across(self, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(self.key)} ORDER BY block {frame})"
