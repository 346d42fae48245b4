"""Helpers for running Python code over Arrow batches, with at most one batch in memory."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_REJECT_CORE_CONFS = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config, including core settings applied through a builder."""
    new_session = spark.newSession()
    confs = spark.conf.getAll
    reject_core_confs = confs.pop(_REJECT_CORE_CONFS, None)
    new_session.conf.set(_REJECT_CORE_CONFS, "false")
    for name, value in confs.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    if reject_core_confs is None:
        new_session.conf.unset(_REJECT_CORE_CONFS)
    else:
        new_session.conf.set(_REJECT_CORE_CONFS, reject_core_confs)
    return new_session


def with_arrow_batch_size(df: DataFrame, size: str = "4m") -> DataFrame:
    """Return ``df`` in a cloned session that limits Arrow batches to ``size``.

    Each Python worker retains the memory of the largest batch it has processed. The original
    session is never modified. If it already sets a batch size, ``df`` is returned unchanged.
    """
    spark = df.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    if BATCH_SIZE_CONF in spark.conf.getAll:
        return df
    session = _clone_session(spark)
    session.conf.set(BATCH_SIZE_CONF, size)
    df.select("*", F.lit(0).alias(view)).createGlobalTempView(view)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).drop(view)
    finally:
        # Dropping a view uncaches any identical plan. The dummy column makes the view's plan
        # distinct, so the caller's DataFrame stays cached.
        spark.catalog.dropGlobalTempView(view)


class SharedModel:
    """A bounded-size model whose arrays are broadcast and loaded once per Python worker."""

    def __init__(self, spark: SparkSession, model: object):
        buffers = []
        self._outline = cloudpickle.dumps(
            model, protocol=5, buffer_callback=buffers.append
        )
        self._arrays = spark.sparkContext.broadcast(buffers)

    @cached_property
    def model(self):
        return pickle.loads(self._outline, buffers=self._arrays.value)


def per_row(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply ``func`` to each row in an Arrow UDF. ``return_type`` is a DDL type string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*arrays)]
        return pa.array(results, arrow_type)

    apply.__name__ = getattr(func, "__name__", "per_row")
    return F.arrow_udf(apply, spark_type)(*columns)


def apply_batch_udf(
    func: Callable, return_type: str, *columns: Column, batch_size: int = 128
) -> Column:
    """Like ``per_row``, but ``func`` takes a list per column and yields a result per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = []
        for start in range(0, len(arrays[0]), batch_size):
            results += func(
                *(array.slice(start, batch_size).to_pylist() for array in arrays)
            )
        return pa.array(results, arrow_type)

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, spark_type)(*columns)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice has about ``max_bytes`` in ``column``, or a single row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            if end > start:
                yield batch.slice(start, end - start)
