"""Fill gaps in a table of counts so that every calendar period has a row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], step_col: str, steps: range
) -> DataFrame:
    """Return one row per key and step in `steps`, filling missing counts with 0.

    `counts` must have at most one row per key and step, and all its other columns must be counts.
    Null keys are grouped like any other key.
    """
    measures = [column for column in counts.columns if column not in (*keys, step_col)]
    by_step = map_from_entries(collect_list(struct(step_col, struct(*measures))))
    return (
        counts.groupBy(*keys)
        .agg(by_step.alias("_by_step"))
        .withColumn(step_col, explode(sequence(lit(steps[0]), lit(steps[-1]))))
        .withColumn("_found", try_element_at("_by_step", col(step_col)))
        .select(
            *keys,
            step_col,
            *(zeroifnull(f"_found.{name}").alias(name) for name in measures),
        )
    )
