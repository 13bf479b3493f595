"""Ranking within groups, by descending score.

Both top-k operators are safe on groups of any size: Spark keeps only each task's local top k
before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, rank, row_number


def rank_within(keys: Sequence[str], score_col: str) -> Column:
    """Rank rows in each group by descending score. Ties share a rank and leave gaps."""
    return rank().over(Window.partitionBy(*keys).orderBy(desc(score_col)))


def row_number_within(
    keys: Sequence[str], score_col: str, tiebreak: Sequence[str] = ()
) -> Column:
    """Number rows in each group by descending score, then by `tiebreak` ascending, nulls last."""
    order = [desc(score_col), *map(asc_nulls_last, tiebreak)]
    return row_number().over(Window.partitionBy(*keys).orderBy(*order))


def top_k_with_ties(
    df: DataFrame, keys: Sequence[str], score_col: str, k: int
) -> DataFrame:
    """Return each group's rows with a `ranking` of at most k. Ties can yield more than k rows."""
    return df.withColumn("ranking", rank_within(keys, score_col)).filter(
        col("ranking") <= k
    )


def top_k_exact(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    k: int,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top k rows, with the row number in `ranking`."""
    ranked = df.withColumn("ranking", row_number_within(keys, score_col, tiebreak))
    return ranked.filter(col("ranking") <= k)
