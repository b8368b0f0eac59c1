"""Running totals over a whole table, in any order of its rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.session import store


def with_running_total(rows: DataFrame, amount: str, into: str, order: list[Column | str]) -> DataFrame:
    """Add the sum of ``amount``, an integer column without nulls, over all rows before each one in ``order``.

    Rows are sorted across partitions, summed up within each, and shifted by the sums of the
    partitions before; only one number for each partition passes through the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for some in batches:
            own = some.column(amount).to_numpy(zero_copy_only=False)
            ends = np.cumsum(own) + total
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(ends - own, pa.int64()), pa.array(np.full(len(own), part, np.int32))],
                                             names=[*some.schema.names, into, "_part"])
            total = int(ends[-1]) if len(own) else total

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    own = store(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInArrow(add, f"{fields}, `{into}` long, _part int"), "running-total")
    sums = sorted((r["_part"], r["total"]) for r in
                  own.groupBy("_part").agg(F.max(F.col(into) + F.col(amount)).alias("total")).collect())
    before = np.cumsum([0, *(total for _, total in sums)]).tolist()
    shifts = own.sparkSession.createDataFrame(
        [(part, shift) for (part, _), shift in zip(sums, before, strict=False)], "_part int, _shift long")
    return (own.join(F.broadcast(shifts), "_part")
            .withColumn(into, F.col(into) + F.col("_shift")).drop("_part", "_shift"))
