"""Deal documents into shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie side by side.  The search for a
shard boundary starts with all hashes; each pass counts the exact bytes between many probes across
all partitions and keeps the gap that holds the boundary, until one end of it is close enough to
the target.  Where a single text weighs more than the tolerance, its copies are divided in turn, by
a hash of their ids.  Then the documents are exchanged once, straight to their places.

The passes read ids and sizes only, and the driver sees a few counts for each boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.session import store

SHARDS = 8
TOLERANCE = 0.002  # of a shard's share of the bytes
PROBES = 1024
PART_BYTES = 64 << 20
_END = 1 << 63


def _hash(column: Column) -> Column:
    """A hash from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(column), 1)


def _total(rows: DataFrame) -> int:
    return rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]


def splitters(rows: DataFrame, key: str, targets: list[int], slack: int) -> list[tuple[int, int, int]]:
    """For each target number of bytes, a ``key``, the bytes below it and those up to it.

    The target lies between the two numbers.  They are equal where the search could stop early,
    at a key with about as many bytes below it, give or take ``slack``.
    """
    gaps = dict.fromkeys(targets, (0, _END, 0, _total(rows)))  # first key, end, bytes below either
    while True:
        searched = sorted({gap for gap in gaps.values() if gap[1] - gap[0] > 1})
        if not searched:
            return [(gaps[t][0], *gaps[t][2:]) for t in targets]
        probe = F.lit(None)  # gaps are equal or apart
        for n, (low, end, _, _) in enumerate(searched):
            width = -(-(end - low) // PROBES)
            probe = F.when(F.col(key).between(low, end - 1), F.struct(
                F.lit(n).alias("gap"), F.expr(f"({key} - {low}L) div {width}L").alias("probe"))).otherwise(probe)
        counts = (rows.groupBy(probe.alias("at")).agg(F.min(key), F.max(key), F.sum("size"))
                  .dropna(subset="at").orderBy("at").collect())
        for t, gap in gaps.items():
            if gap in searched:
                less = gap[2]
                for at, low, high, size in counts:
                    if searched[at["gap"]] == gap:
                        if less + size > t:
                            break
                        less += size
                else:  # only without any bytes
                    low, high, size = 0, 0, 0
                if t - less <= slack:
                    gaps[t] = low, low + 1, less, less
                elif less + size - t <= slack:
                    gaps[t] = high + 1, high + 2, less + size, less + size
                else:
                    gaps[t] = low, high + 1, less, less + size


def boundaries(rows: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Where shards begin: pairs of text key and id key that divide ``rows`` by ``size``."""
    total = _total(rows)
    targets = [total * k // shards for k in range(1, shards)]
    slack = int(total / shards * tolerance)
    found, heavy = [], {}
    for t, (key, less, more) in zip(targets, splitters(rows, "_text_key", targets, slack), strict=True):
        if less == more:
            found.append((key, 0))
        else:
            heavy.setdefault(key, []).append(t - less)
    for text_key, inside in heavy.items():
        copies = rows.filter(F.col("_text_key") == text_key)
        for t, (key, less, more) in zip(inside, splitters(copies, "_id_key", inside, slack), strict=True):
            found.append((text_key, key if t - less <= more - t else key + 1))
    return sorted(found)


def shard(documents: DataFrame, shards: int = SHARDS, text: str = "text", tolerance: float = TOLERANCE,
          part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents with ``shard`` (from 0), ``slot`` (from 0 without gaps in each shard) and ``size``.

    ``size`` is the text in UTF-8 and one byte to end it, 1 for a null text; shards hold nearly
    equal bytes.  Equal texts share a shard unless that would miss its share by more than
    ``tolerance``.  Each shard is exchanged as several partitions of about ``part_bytes``, so no
    task handles a whole shard.  Columns already called ``shard``, ``slot`` or ``size`` are replaced.
    """
    keyed = documents.withColumns({
        "size": F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1,
        "_text_key": _hash(F.coalesce(F.col(text), F.lit(""))), "_id_key": _hash(F.col("doc_id"))})
    rows = store(keyed.select("size", "_text_key", "_id_key"), "sizes")
    own = F.lit(0)
    for text_key, id_key in boundaries(rows, shards, tolerance):
        past = (F.col("_text_key") > text_key) | ((F.col("_text_key") == text_key) & (F.col("_id_key") >= id_key))
        own = own + past.cast("int")
    parts = max(1, -(-_total(rows) // (shards * part_bytes)))
    part = own * parts + F.pmod("_id_key", F.lit(parts)).cast("int")
    counts = dict(rows.groupBy(part).count().collect())
    starts, before = [], 0
    for p in range(shards * parts):
        before = before if p % parts else 0
        starts.append((p, before))
        before += counts.get(p, 0)
    first = documents.sparkSession.createDataFrame(starts, "_part int, _first long")
    return (keyed.withColumn("_part", part)
            .repartitionById(shards * parts, F.col("_part")).sortWithinPartitions("_text_key", "_id_key")
            .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
            .join(F.broadcast(first), "_part")
            .withColumns({"shard": F.floor(F.col("_part") / parts).cast("int"), "slot": F.col("_row") + F.col("_first")})
            .drop("_text_key", "_id_key", "_part", "_row", "_first"))


def sharded_documents(spark, base_dir: str) -> DataFrame:
    """The shard and slot of every document; shards hold nearly equal bytes."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return shard(documents).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
