"""Tables of vectors: which rows take part, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_rows(vectors: DataFrame, column: str, keep: list[str]) -> tuple[DataFrame, int]:
    """Rows as ``v``, the vector in doubles, and ``kept``, a struct of the columns ``keep``; and the vectors' length.

    Vectors that are null or empty, or hold null, NaN or an infinity, take no part;
    neither do those of another length than most (of the shorter one, if two are as
    common). The length is 0 if no vector is left.
    """
    rows = vectors.select(F.struct(*keep).alias("kept"), F.col(column).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.coalesce(finite & (F.size("v") > 0), F.lit(False)))
    common = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").head()
    width = common["width"] if common else 0
    return rows.filter(F.size("v") == width), width


def whole_steps(rows: DataFrame, steps: int, offset: int = 0, most: int = 1 << 31) -> DataFrame:
    """``rows`` with each component of ``v`` as the integer ``floor(steps * component) + offset``.

    Before the offset, integers beyond ``most`` in size become ``most``, so that sums stay exact.
    """
    return rows.withColumn("v", F.transform("v", lambda x: F.floor(F.greatest(F.lit(-float(most)), F.least(F.lit(float(most)), x * steps))) + offset))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A batch's vectors as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), width)


def add_up(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], width: int, shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all batches of what ``measure`` finds in a batch's vectors: an array of ``shape``.

    Each task adds up its own batches, and Spark adds up the tasks' sums, position by
    position. Sums of integers are exact.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(matrix(batch["v"], width)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "total"])

    whole = np.issubdtype(measure(np.zeros((0, width), np.int64 if "bigint" in dict(rows.dtypes)["v"] else float)).dtype, np.integer)
    sums = rows.select("v").mapInArrow(task, f"at int, total {'bigint' if whole else 'double'}").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros(int(np.prod(shape)), np.int64 if whole else float)
    out[sums["at"]] = sums["total"]
    return out.reshape(shape)
