"""Run small Python helpers over Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_values(func: Callable, column: Column | str, result_type: str) -> Column:
    """Apply ``func`` to every value of ``column`` using an Arrow UDF.

    The UDF is marked non-deterministic only to stop predicate pushdown from copying it into a
    filter and evaluating it again.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in values.to_pylist()], arrow_type)

    return arrow_udf(apply, spark_type).asNondeterministic()(column)


def iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with the same ``key``. The caller must bound the run size."""

    def iter_runs() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch[key])
            bounds = pairwise([0, *encoded.run_ends.to_pylist()])
            for value, (start, stop) in zip(encoded.values.to_pylist(), bounds):
                yield value, batch.slice(start, stop - start)

    for _, group in groupby(iter_runs(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])
