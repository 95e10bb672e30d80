"""The bridge for the few steps that built-in expressions cannot do."""

import inspect
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_in_batches(
    function: Callable, column: Column, returns: str, **options
) -> Column:
    """Apply ``function(value, **options)`` to each value of a column, moving data as Arrow batches.

    The function travels with the task, so executors do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(inspect.getmodule(function))
    return_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(return_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(
            [function(value.as_py(), **options) for value in values], arrow_type
        )

    apply.__name__ = function.__name__
    # The optimizer would otherwise copy the call into every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)
