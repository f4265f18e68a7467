"""Helpers for running NumPy and Arrow code on the executors in size-bounded batches of text."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.llm.documents import text_or_empty
from tallyflow.session import add_package_to_worker_path

SLICE_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return ``text`` made safe for Python workers: non-null, with invalid UTF-8 replaced."""
    return make_valid_utf8(text_or_empty()).alias("text")


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It must yield output batches as dicts of columns."""
    _configure_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            release_memory()

    return df.mapInArrow(process_batches, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but call ``func`` on slices of about ``SLICE_BYTES`` of text."""
    return map_batches(
        df,
        lambda batch: (
            func(batch[row_slice]) for row_slice in text_slices(batch["text"])
        ),
        schema,
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF returning ``return_type``."""
    _configure_workers(spark)

    def process_texts(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )
        release_memory()
        return values

    return arrow_udf(process_texts, return_type)(sanitized_text())


def create_local_df(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples that can be read without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*records)) or [()] * len(arrow_schema)
    return spark.createDataFrame(
        pa.table(dict(zip(arrow_schema.names, columns)), arrow_schema), schema
    )


def release_memory() -> None:
    """Release unused memory from Arrow's pool so that NumPy and the tokenizer can use it."""
    pa.default_memory_pool().release_unused()


def text_slices(texts: pa.Array) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices that fit ``limit``, excluding each slice's last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in itertools.pairwise(boundaries)]


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Texts split on ASCII whitespace and encoded so that each distinct word is processed once.

    Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> DictionaryEncodedWords:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each entry of ``codes`` belongs to."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )


def _configure_workers(spark: SparkSession) -> None:
    """Default to small Arrow batches if no size is set, and add this package to the worker path."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)
    add_package_to_worker_path(spark)
