"""Model evaluation on held-out data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtbook.functions.expressions import named_exprs
from courtbook.sources.tables import write_result

log = logging.getLogger(__name__)


def report_errors(
    predictions: DataFrame,
    output: str | None,
    group_by: Sequence[str] = (),
    **metrics: str,
) -> None:
    """Log the prediction count and each metric's mean, overall or per group, and write them to ``evaluation``."""
    agg_exprs = named_exprs(
        n_predictions="count(*)",
        **{name: f"avg({sql})" for name, sql in metrics.items()},
    )
    for row in write_result(
        predictions.groupBy(*group_by).agg(*agg_exprs), output, "evaluation"
    ).collect():
        log.info("Held-out evaluation: %s", row.asDict())
