"""The landing zone: fetched documents are appended here and streamed from here.

A fetcher appends each group of responses as new Parquet files; the incremental refresh reads
the folder with Structured Streaming between appends, so a batch holds whole groups.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.session import fresh_work_dir
from feedwright.sources.storage import list_names


def land_documents(docs: DataFrame, landing: str, group: str = "hour") -> Iterator[int]:
    """Append documents to ``landing`` one landing group at a time, in landing order.

    ``group`` is the granularity of the appends ('hour' or 'day' of ``landed_at``).  The
    list of groups is metadata (one value per hour or day) and is read on the driver; the
    documents themselves are written by Spark, as several files sorted by range where a group
    is large.  They are dealt to their groups in one pass; each append then reads only its own.
    Yields the number of appends so far after each one, before the next begins.
    """
    unit = {"hour": "hour", "day": "day"}[group]
    slot = F.date_trunc(unit, F.col("landed_at").cast("timestamp"))
    dealt = fresh_work_dir(docs.sparkSession, "landing-groups")
    docs.withColumn("slot", F.date_format(slot, "yyyy-MM-dd-HH")).write.mode("append").partitionBy("slot").parquet(dealt)
    slots = [name for name in list_names(docs.sparkSession, dealt) if name.startswith("slot=")]
    for n, s in enumerate(slots, 1):
        some = docs.sparkSession.read.schema(docs.schema).parquet(f"{dealt}/{s}")
        some.orderBy("landed_at", "doc_id").write.mode("append").parquet(landing)
        yield n
