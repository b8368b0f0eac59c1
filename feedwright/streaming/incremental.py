"""Incremental refresh: landed documents applied to the warehouse as a restartable stream.

``readStream`` watches the landing folder; each micro-batch goes through ``foreachBatch``:

1. the batch's documents are parsed once;
2. rules are checked -- ``repeat`` against this batch (landing order) and against earlier
   batches, of whose index only the pull days of this batch are read;
3. invalid documents are quarantined with their bodies;
4. valid documents are shredded; case charges are appended, per-day counts are appended as
   partial sums, and all five histories take the batch's rows in landing order.

Every output of batch ``n`` lives in its own ``batch=n`` folder (overwritten if the batch is
replayed) or in a history commit tagged with ``n``; a ``_batches/n.done`` marker is written
last.  Spark replays a batch whose commit it did not record, so a replay either finds the
marker and does nothing, or redoes exactly the unfinished steps: a history already committed
for ``n`` is skipped.  No document is applied twice with effect and none is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.operators.history import VERSION_COLUMNS
from feedwright.operators.history_store import HistoryStore
from feedwright.plans import feeds as FD
from feedwright.plans import warehouse as W
from feedwright.session import fresh_work_dir, store
from feedwright.sources import storage
from feedwright.sources.landing import land_documents
from feedwright.sources.tables import DOCUMENTS, read_documents

ORDER = ["landed_at", "doc_id"]
LANDED_INDEX = T.StructType([f for f in DOCUMENTS.fields if f.name in FD.META])
# Landing days per micro-batch when replaying an archive: a batch's fixed cost (a few dozen
# small jobs) is paid once per five days, and documents inside a batch still apply in order.
DAYS_PER_BATCH = 5


class StopAfterBatch(RuntimeError):
    """Raised on purpose to stop a run inside a batch, after its writes, before its marker."""


@dataclass
class IncrementalRefresh:
    spark: SparkSession
    warehouse: str
    stop_in_batch: int | None = None
    histories: bool = True  # False: only quarantine, case charges and counts are kept

    # ------------------------------------------------------------------ paths

    def _path(self, *parts) -> str:
        return "/".join([self.warehouse.rstrip("/"), *parts])

    def _done(self, batch_id: int) -> str:
        return self._path("_batches", f"{batch_id:08d}.done")

    def committed_batches(self) -> list[int]:
        names = storage.list_names(self.spark, self._path("_batches"))
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".done"))

    def store(self, table: str) -> HistoryStore:
        return HistoryStore(self.spark, self._path("history", W.HISTORY_NAMES[table]))

    # ------------------------------------------------------------------ one batch

    def _earlier_keys(self, meta: DataFrame, batch_id: int) -> DataFrame | None:
        """(feed, url, pulled_at) of documents that earlier batches landed for the pull days of this one.

        The index has a folder for each pull day and batch, so its cost follows the batch, whatever
        has landed before.  A replayed batch's own folders are left out.
        """
        days = [r.day for r in meta.select(F.to_date("pulled_at").cast("string").alias("day")).distinct().collect()]  # a few days
        folders = [f"{self._path('landed_index')}/pull_day={day}/{name}" for day in days
                   for name in storage.list_names(self.spark, f"{self._path('landed_index')}/pull_day={day}")
                   if int(name.removeprefix("batch=")) < batch_id]
        return self.spark.read.schema(LANDED_INDEX).parquet(*folders).select("feed", "url", "pulled_at").distinct() if folders else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if storage.exists(self.spark, self._done(batch_id)):
            return
        docs = batch.persist(StorageLevel.MEMORY_AND_DISK)
        parsed = FD.parse(docs).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._apply(docs, parsed, batch_id)
        finally:
            parsed.unpersist()
            docs.unpersist()
        if self.stop_in_batch is not None and batch_id == self.stop_in_batch:
            self.stop_in_batch = None
            raise StopAfterBatch(f"stopped inside batch {batch_id}")
        storage.write_text(self.spark, self._done(batch_id), "")

    def _apply(self, docs: DataFrame, parsed: DataFrame, batch_id: int) -> None:
        meta = docs.select(*FD.META)
        earlier = self._earlier_keys(meta, batch_id)
        repeats = FD.repeat_violations(docs)
        if earlier is not None:
            cross = (meta.join(earlier, ["feed", "url", "pulled_at"], "left_semi")
                     .select(*FD.META, F.lit("repeat").alias("rule"), F.lit(1).cast("bigint").alias("violations")))
            repeats = repeats.unionByName(cross).distinct()
        repeats = store(repeats, "repeated-documents")  # few, so that bodies and parsed documents aren't shuffled
        viol = FD.content_violations(parsed).unionByName(repeats)

        (meta.withColumn("pull_day", F.to_date("pulled_at")).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pull_day", "batch").parquet(self._path("landed_index")))
        quarantine = store(FD.quarantine_rows(viol).select("doc_id", "reasons"), "quarantined-documents")
        (docs.join(quarantine, "doc_id").write.mode("overwrite")
         .parquet(self._path("quarantine", f"batch={batch_id}")))

        valid = (parsed.filter(FD.content_ok(parsed)).join(repeats.select("doc_id"), "doc_id", "left_anti")
                 .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            self._load(valid, batch_id)
        finally:
            valid.unpersist()

    def _load(self, valid: DataFrame, batch_id: int) -> None:
        raw = FD.raw_tables(valid, keep_other_attributes=True)
        (FD.published("case_charges", raw["case_charges"]).write.mode("overwrite")
         .parquet(self._path("case_charges", f"batch={batch_id}")))
        pull_counts(valid).write.mode("overwrite").parquet(self._path("pull_counts", f"batch={batch_id}"))

        for name, rows in (raw.items() if self.histories else ()):
            history = self.store(FD.RAW_TO_LOAD[name])
            info = history.commit_info()
            if info is not None and info["info"].get("stream_batch") == batch_id:
                continue
            cols = FD.RAW_COLUMNS[name][:-2] + (["other_attrs"] if name == "cases" else []) + \
                ["primary_key", "updated_at"] + ORDER
            rows = rows.select(*cols)
            history.apply(rows, order=ORDER, info={"stream_batch": batch_id})

    # ------------------------------------------------------------------ the stream

    def run(self, landing: str, checkpoint: str) -> None:
        """Process everything landed since the last run as one batch and return when done.

        The files of one append have no order among themselves, so a batch must hold all of them.
        """
        stream = self.spark.readStream.schema(DOCUMENTS).parquet(landing)
        query = (stream.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    # ------------------------------------------------------------------ outputs

    def _committed(self, name: str) -> DataFrame:
        batches = self.committed_batches()
        return self.spark.read.parquet(*[self._path(name, f"batch={b}") for b in batches])

    def history(self, table: str) -> DataFrame:
        return self.store(table).read()

    def case_charges(self) -> DataFrame:
        return self._committed("case_charges")

    def quarantine(self) -> DataFrame:
        return self._committed("quarantine").select(*FD.META, "reasons")

    def pull_counts(self) -> DataFrame:
        parts = self._committed("pull_counts")
        return parts.groupBy("feed", "pull_date").agg(
            F.sum("n_documents").alias("n_documents"), F.sum("n_records").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"))


def pull_counts(valid: DataFrame) -> DataFrame:
    """Per feed and pull day: valid documents, records (rows or caseInfo elements) and bytes."""
    case_elements = F.aggregate(
        F.col("nodes"), F.lit(0),
        lambda acc, g: acc + F.size(F.filter(g["children"], lambda c: c["tag"] == F.lit(FD.CASE_TAG))))
    records = F.when(F.col("feed") == "cases", case_elements).otherwise(F.size("nodes"))
    return (valid.groupBy("feed", F.to_date("pulled_at").alias("pull_date"))
            .agg(F.count(F.lit(1)).alias("n_documents"), F.sum(records).cast("bigint").alias("n_records"),
                 F.sum("n_bytes").cast("bigint").alias("n_bytes")))


# ----------------------------------------------------------------------------- jobs (spark, dir)

def run_landed(spark: SparkSession, base_dir: str, stop_in_batch: int | None = None,
               days_per_batch: int = DAYS_PER_BATCH, histories: bool = True) -> IncrementalRefresh:
    """Land the documents of ``base_dir`` in landing order and stream them to a fresh warehouse.

    The stream runs after every ``days_per_batch`` landing days.

    With ``stop_in_batch`` the run is stopped inside that batch -- after its writes, before
    its marker and before Spark records it -- and restarted from the checkpoint.
    """
    root = fresh_work_dir(spark, "incremental")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    job = IncrementalRefresh(spark, f"{root}/warehouse", stop_in_batch=stop_in_batch, histories=histories)

    def refresh() -> None:
        try:
            job.run(landing, checkpoint)
        except Exception as exc:
            if stop_in_batch is None or "StopAfterBatch" not in str(exc):
                raise
            job.run(landing, checkpoint)

    days = 0
    for days in land_documents(read_documents(spark, base_dir), landing, group="day"):
        if days % days_per_batch == 0:
            refresh()
    if days % days_per_batch:
        refresh()
    return job


def _base_history(job: IncrementalRefresh) -> DataFrame:
    return job.history("base_loads").select("base", "base_name", "state_abv", "state", "phone_number",
                                            "updated_at", "primary_key", *VERSION_COLUMNS)


def incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final base history after streaming every landed document once, in landing order."""
    return _base_history(run_landed(spark, base_dir))


def incremental_refresh_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same history when the stream is stopped inside a batch and restarted."""
    return _base_history(run_landed(spark, base_dir, stop_in_batch=2))


def stream_case_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw case-charge rows appended as case documents land."""
    return run_landed(spark, base_dir, histories=False).case_charges()


def stream_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid documents quarantined as they land."""
    return run_landed(spark, base_dir, histories=False).quarantine()


def stream_pull_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-feed, per-day counts of valid landed documents, records and bytes."""
    return run_landed(spark, base_dir, histories=False).pull_counts()
