"""Type-2 history (slowly changing dimension) kept with the timestamp strategy.

Rules, per key, as pulls are applied in order:

* a key seen for the first time opens versions at the pull time;
* a later pull that carries the key closes its open versions at the new pull time and opens
  the new rows, even when nothing changed;
* a pull whose time is equal to or earlier than the open versions' start (a late or repeated
  pull) is ignored for that key;
* a key absent from a pull stays open (no hard deletes).

Every history row carries ``primary_key``, ``scd_id`` (MD5 of key, '|' and time),
``scd_updated_at`` and ``valid_from`` (both the pull time) and ``valid_to`` (NULL while open).

All of it is expressed as set operations so that one job can apply one pull, a whole
micro-batch of pulls, or the full archive at once.  Most keys of a large feed come in one pull only
and need no decision, so keys that come again are found first, by comparing short hashes.  Their rows
are reduced to distinct ``(key, pull)`` occurrences, so the windows run over a narrow table whose
per-key size is bounded by the number of pulls, not by the number of rows: a key holding a third of
all rows does not become one huge window partition.  The wide rows meet the decisions in one equi-join, which
broadcasts them where they are few; otherwise adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.keys import scd_id
from feedwright.session import store

VERSION_COLUMNS = ["scd_id", "scd_updated_at", "valid_from", "valid_to"]


def _with_versions(df: DataFrame, key: str, ts: str, valid_to: Column) -> DataFrame:
    return (df.withColumn("scd_id", scd_id(key, ts))
              .withColumn("scd_updated_at", F.col(ts))
              .withColumn("valid_from", F.col(ts))
              .withColumn("valid_to", valid_to))


def open_versions(rows: DataFrame, *, key: str = "primary_key", ts: str = "updated_at") -> DataFrame:
    """The versions that pulls open, before any is closed."""
    return _with_versions(rows.dropna(subset=[key, ts]), key, ts, F.lit(None).cast(rows.schema[ts].dataType))


def later_starts(starts: DataFrame, *, key: str = "primary_key") -> DataFrame:
    """``key, valid_from, valid_to`` of every version that a later one of its key closes.

    ``starts`` holds ``key`` and ``valid_from`` of all versions.  They are shuffled once, and each task
    sends a key's different starts only.  Keys of 32 hex digits, as ``surrogate_key`` gives them, are
    sent as the 16 bytes that they stand for.
    """
    is_hex = F.col(key).rlike("^[0-9a-f]{32}\\z")
    times = (starts.groupBy(F.when(is_hex, F.unhex(key)).alias("_bytes"), F.when(~is_hex, F.col(key)).alias("_text"))
             .agg(F.array_sort(F.collect_set("valid_from")).alias("times")).filter(F.size("times") > 1)
             .withColumn(key, F.coalesce("_text", F.lower(F.hex("_bytes")))))
    ends = F.arrays_zip(F.slice("times", F.lit(1), F.size("times") - 1).alias("valid_from"),
                        F.slice("times", F.lit(2), F.size("times") - 1).alias("valid_to"))
    return times.select(key, F.inline(ends))


def _key_hash(key: str) -> Column:
    return F.xxhash64(key).alias("_key_hash")


def met_again(pulls: DataFrame, times: list[str], starts: DataFrame | None = None, *, key: str = "primary_key") -> DataFrame:
    """Hashes of all keys that ``pulls`` holds with different ``times``, or that ``starts`` holds too.

    Only hashes and times are shuffled.  Keys that share a hash by chance may be among them.  The
    result is stored, so that Spark broadcasts it where it is small.
    """
    incomplete = reduce(Column.__or__, [F.col(c).isNull() for c in times])
    seen = pulls.select(_key_hash(key), *times, F.when(incomplete, 1).otherwise(0).alias("_kind"))
    if starts is not None:
        seen = seen.unionByName(starts.select(_key_hash(key), F.lit(2).alias("_kind")), allowMissingColumns=True)
    compared = [*times, "_kind"]
    ranges = seen.groupBy("_key_hash").agg(*[f(c).alias(f"{name}_{c}") for c in compared for name, f in (("min", F.min), ("max", F.max))])
    differ = reduce(Column.__or__, [F.coalesce(F.col(f"min_{c}") < F.col(f"max_{c}"), F.lit(False)) for c in compared])
    return store(ranges.filter(differ).select("_key_hash"), "keys-met-again")


def of_keys(rows: DataFrame, hashes: DataFrame, *, key: str = "primary_key") -> DataFrame:
    """The rows whose key has one of the ``hashes``."""
    return rows.withColumn("_key_hash", _key_hash(key)).join(hashes, "_key_hash", "left_semi").drop("_key_hash")


def merge_pulls(batch: DataFrame, starts: DataFrame | None = None, *, key: str = "primary_key",
                ts: str = "updated_at", order: list[str] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Apply a batch of pulls to a history.

    ``batch`` holds the data columns, ``key`` and ``ts``; ``order`` names columns giving the
    order in which its pulls are applied (default: by ``ts``; landing order for streams).
    ``starts`` holds ``key`` and ``valid_from`` of the versions stored so far.  A key never closes
    without a successor, so its latest start is that of its open versions.

    Returns the versions that the batch adds, and ``key, valid_from, valid_to`` of the stored
    versions that it closes (None without ``starts``).  Nothing stored is written again.
    """
    order = list(order or [ts])
    data_cols = [c for c in batch.columns if (c not in order or c in (key, ts)) and c not in VERSION_COLUMNS]
    occ_cols = list(dict.fromkeys([key, ts] + order))

    # A key's only pull opens versions that stay open.
    again = met_again(batch, occ_cols[1:], starts, key=key)
    occurrences = of_keys(batch.select(*occ_cols), again, key=key).distinct()
    if starts is not None:
        open_start = of_keys(starts, again, key=key).groupBy(key).agg(F.max("valid_from").alias("_open_from"))
        occurrences = occurrences.join(open_start, key, "left")
    else:
        occurrences = occurrences.withColumn("_open_from", F.lit(None).cast(batch.schema[ts].dataType))

    by_order = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    threshold = F.greatest(F.max(ts).over(by_order), F.col("_open_from"))
    following = Window.partitionBy(key).orderBy(ts).rowsBetween(1, Window.unboundedFollowing)
    decided = (occurrences.withColumn("_accepted", F.coalesce(F.col(ts) > threshold, F.lit(True)))
               .withColumn("_next", F.min(F.when(F.col("_accepted"), F.col(ts))).over(following)))
    # Stored, so that Spark broadcasts them where they are few, and the wide rows aren't shuffled.
    decided = store(decided, "decided-pulls")

    versions = (batch.dropna(subset=occ_cols).join(decided.select(*occ_cols, "_accepted", "_next"), occ_cols, "left")
                .filter(F.coalesce("_accepted", F.lit(True)))
                .transform(lambda d: _with_versions(d, key, ts, F.col("_next")))
                .select(*data_cols, *VERSION_COLUMNS))
    if starts is None:
        return versions, None
    closures = (decided.filter("_accepted and _open_from is not null")
                .groupBy(key).agg(F.max("_open_from").alias("valid_from"), F.min(ts).alias("valid_to")))
    return versions, closures


def replay_history(rows: DataFrame, *, key: str = "primary_key", ts: str = "updated_at") -> DataFrame:
    """The history that applying every pull of ``rows`` in time order leaves, in one job.

    One row per input row; ``valid_to`` is the next larger pull time of the same key.
    """
    pulls = rows.select(key, ts).distinct()
    nxt = pulls.withColumn("valid_to", F.lead(ts).over(Window.partitionBy(key).orderBy(ts)))
    out = rows.join(nxt, [key, ts], "inner")
    return (out.withColumn("scd_id", scd_id(key, ts))
               .withColumn("scd_updated_at", F.col(ts))
               .withColumn("valid_from", F.col(ts))
               .select(*rows.columns, *VERSION_COLUMNS))


def current_rows(rows: DataFrame, *, key: str = "primary_key", ts: str = "updated_at") -> DataFrame:
    """Rows of a key's latest pull: exactly the open versions of ``replay_history(rows)``.

    Computed as a narrow aggregate and a semi-join, without building closed versions.
    """
    latest = rows.groupBy(key).agg(F.max(ts).alias(ts))
    return rows.join(latest, [key, ts], "left_semi")


def at_time(moment) -> Column:
    """A naive time, given as text or datetime, as a literal that no session time zone shifts."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def latest_pull(df: DataFrame, ts: str = "updated_at") -> DataFrame:
    """Rows of the table's largest ``ts``.

    That one value is looked up first, so that the filter is a literal which reaches the scan and
    lets it skip all earlier pulls.
    """
    return df.filter(F.col(ts) == at_time(df.agg(F.max(ts)).first()[0]))


def as_of(history: DataFrame, moment) -> DataFrame:
    """Versions current at ``moment``: started at or before it and not closed by then."""
    t = moment if isinstance(moment, Column) else at_time(moment)
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
