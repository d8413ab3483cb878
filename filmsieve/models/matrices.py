"""Single-pass aggregation of a DataFrame of any size into a fixed-size matrix."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_batch_matrices(
    df: DataFrame, size: int, batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the square matrices that ``batch_to_matrix`` returns for each Arrow batch of ``df``.

    Each task sums its own batches, and a shuffle combines the partial sums element-wise. Pass a
    nested function: it is serialized with the task, so executors do not need this package
    installed.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_to_matrix, batches), np.zeros((size, size))).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total[cells]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    matrix = np.zeros(size * size)
    matrix[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return matrix.reshape(size, size)
