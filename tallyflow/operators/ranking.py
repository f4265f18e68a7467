"""Top-k selection that never sorts a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from tallyflow.operators.skew import row_bucket
from tallyflow.session import get_parallelism

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark limits each task's rows to ``k`` per group before the shuffle, but only up to the window
    group limit threshold. For a larger ``k``, a first pass over salted groups does the same.
    If ``keys`` is empty, all rows form one group, which is limited in the same way.
    """

    def rank_and_limit(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return input_df.withColumn("place", rank).filter(col("place") <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salt = row_bucket(df, get_parallelism(spark))
        df = rank_and_limit(df.withColumn("_share", salt), [*keys, "_share"]).drop(
            "_share"
        )
    return rank_and_limit(df, keys)


def latest_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the last ``k`` rows of each group by ``order_by``; ``place`` 1 is the latest."""
    return top_k(df, keys, [desc(name) for name in order_by], k)
