"""Helpers for running vectorized code in Spark tasks on size-bounded blocks of rows."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from starmart.sources.folders import resolve_path
from starmart.sources.scratch import new_scratch_path

# Vectorized code needs tens of times its input size in working memory, plus per-row overhead.
_BLOCK_BYTES = 3 << 20
_BYTES_PER_ROW = 512

_shipped_contexts = weakref.WeakSet()


def add_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add columns by applying ``compute_fn`` to blocks of ``input_col``, which must have no nulls.

    ``schema_ddl`` declares the output columns, e.g. ``"n_tokens bigint, ids binary"``, and
    ``compute_fn`` returns one array per column. Existing columns with the same names are replaced.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)

    @arrow_udf(schema)
    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for block in blocks(values):
                yield pa.StructArray.from_arrays(
                    compute_fn(values[block]), schema.names
                )

    # Mark the UDF nondeterministic, or Spark inlines it into filters on its result and runs it twice.
    temp_col = uuid.uuid4().hex
    computed_df = df.withColumn(
        temp_col, compute_blocks.asNondeterministic()(input_col)
    )
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def blocks(values: pa.Array) -> Iterator[slice]:
    """Split a string, binary or list array into slices of a few megabytes, keeping values intact."""
    if pa.types.is_nested(values.type):
        byte_sizes = (
            pc.list_value_length(values).to_numpy() * values.type.value_type.byte_width
        )
    else:
        byte_sizes = pc.binary_length(values).to_numpy()
    block_ids = np.cumsum(byte_sizes + _BYTES_PER_ROW, dtype=np.int64) // _BLOCK_BYTES
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it so that executors can import it without installing it.

    Skipped when running from an archive, which executors already have through ``--py-files``.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    file_system, zip_path = resolve_path(
        spark, f"{new_scratch_path(spark, package_dir.name)}.zip"
    )
    stream = file_system.create(zip_path)
    stream.write(buffer.getvalue())
    stream.close()
    sc.addPyFile(file_system.makeQualified(zip_path).toUri().toString())
    _shipped_contexts.add(sc)
