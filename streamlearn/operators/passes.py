"""Training passes: each task reduces its rows to model-sized partial sums, which are then merged.

Model parameters change on every pass. Embedding them in column expressions would make Spark plan
and compile new code each time, so the passes run fixed NumPy kernels on Arrow batches instead.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from streamlearn.execution import cached
from streamlearn.operators import kernels

# Partial sums are collected directly up to this many values. Larger results are first aggregated
# with a shuffle, so that the amount collected to the driver is bounded regardless of input size.
MAX_COLLECTED_NUMBERS = 1 << 18

_SUMS_SCHEMA = StructType([StructField("sums", ArrayType(DoubleType()))])


def map_blocks(rows: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply a `kernels` function with `mapInArrow`, without requiring this package on executors."""
    cloudpickle.register_pickle_by_value(kernels)
    return rows.mapInArrow(func, schema)


class KernelAggregator:
    """Sums the output of NumPy kernels over a DataFrame."""

    def __init__(self, rows: DataFrame, packed: bool = False):
        self._rows = rows
        self._packed = packed

    def total(self, kernel: kernels.Kernel, shape: tuple[int, ...]) -> np.ndarray:
        """Return the kernel's sum over all rows, or zeros if the input is empty."""
        sum_partition = partial(kernels.add_up, kernel=kernel, packed=self._packed)
        partial_sums_df = map_blocks(self._rows, sum_partition, _SUMS_SCHEMA)
        total = np.zeros(math.prod(shape))
        if partial_sums_df.rdd.getNumPartitions() * total.size <= MAX_COLLECTED_NUMBERS:
            for (sums,) in partial_sums_df.collect():
                total += sums
        else:
            totals_df = (
                partial_sums_df.select(F.posexplode("sums")).groupBy("pos").sum("col")
            )
            for index, value in totals_df.collect():
                total[index] = value
        return total.reshape(shape)


@contextmanager
def repeated_passes(rows: DataFrame) -> Iterator[KernelAggregator]:
    """Yield a `KernelAggregator` for iterative training; read, convert and cache the rows once."""
    with cached(map_blocks(rows, kernels.pack, "block binary")) as blocks_df:
        yield KernelAggregator(blocks_df, packed=True)
