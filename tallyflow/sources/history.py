"""Load historical readings by time range from a store, Parquet table or database."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyflow.functions.times import timestamp_ntz_lit
from tallyflow.sources.database import DatabaseTable
from tallyflow.sources.files import HadoopPath
from tallyflow.sources.stores import ParquetStore

# Either a path to a store or plain Parquet table, or a database table.
ReadingsSource = str | DatabaseTable


def read_time_range(
    spark: SparkSession,
    source: ReadingsSource,
    store_factory: Callable[[str], ParquetStore],
    start: datetime = datetime.min,
    end: datetime = datetime.max,
) -> DataFrame:
    """Load readings from ``start`` to ``end`` inclusive, of the type defined by ``store_factory``.

    The filter is pushed down to databases, and stores list only the matching date partitions. An
    empty store returns no rows, while a missing store raises an error.
    """
    store = store_factory(source if isinstance(source, str) else source.name)
    if isinstance(source, DatabaseTable):
        return source.read_between(spark, store.time_column, start, end)
    source_path = HadoopPath(spark, source)
    if source_path.exists() and store.is_laid_out(source_path.children()):
        readings_df = store.scan(spark, start.date(), end.date()).select(*store.columns)
    else:
        readings_df = spark.read.parquet(source)
    return readings_df.filter(
        col(store.time_column).between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))
    )
