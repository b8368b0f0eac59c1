"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of fixed size.  The distinct blocks are sorted and numbered, so that
equal blocks share one integer name.  Then adjacent names are paired and the distinct pairs
numbered in turn, until every document is down to a single name.  Two texts are equal exactly
when they end at the same level with the same name; no hash decides it.

The text crosses the network once, to bring equal blocks together after each task has dropped
its own repeats.  Everything later moves integers only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.session import store

BLOCK_BYTES = 32_768


def _block_tag(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _numbered(df: DataFrame, *order: str) -> DataFrame:
    """Distinct rows with an integer ``name`` each, counted within every sorted partition."""
    return df.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def text_names(documents: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES, tag=_block_tag) -> DataFrame:
    """``doc_id, text_sha256, row, level, name`` for every row: texts are equal where level and name are.

    Null counts as an empty text.  Rows stand in for blocks by a 128-bit ``tag``; the tags are
    checked against the blocks themselves and drawn anew while two different blocks share one.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # Positions in bytes: a place in a binary value is found at once, however long it is.
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.length(raw) - 1, F.lit(0)) / block_bytes).cast("int")),
                         lambda i: F.substring(raw, i * block_bytes + 1, F.lit(block_bytes)))
    distinct = documents.select(F.explode(blocks).alias("block")).distinct()
    seed = 0
    while True:
        names = store(_numbered(distinct.withColumn("tag", tag(F.col("block"), seed)), "tag", "block")
                      .select("tag", "name"), "block-names")
        if names.groupBy("tag").count().filter("count > 1").isEmpty():
            break
        seed += 1
    rows = store(documents.select(
        "doc_id", F.sha2(raw, 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"),
        F.transform(blocks, lambda b: tag(b, seed)).alias("tags")), "block-tags")
    current = (rows.select("row", F.size("tags").alias("n"), F.posexplode("tags").alias("at", "tag"))
               .join(names, "tag").select("row", "n", "at", "name"))
    done, level = [], 0
    while True:
        current = store(current, "names")
        done.append(current.filter("n = 1").select("row", F.lit(level).alias("level"), "name"))
        rest = current.filter("n > 1")
        if rest.isEmpty():
            break
        half = (rest.groupBy("row", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.floor(F.col("at") / 2).cast("int").alias("at"))
                .agg(*(F.coalesce(F.max(F.when(F.col("at") % 2 == k, F.col("name"))), F.lit(-1)).alias(side)
                       for k, side in enumerate(("left", "right")))))
        pairs = store(_numbered(half.select("left", "right").distinct(), "left", "right"), "pair-names")
        current = half.join(pairs, ["left", "right"]).select("row", "n", "at", "name")
        level += 1
    return rows.drop("tags").join(reduce(DataFrame.unionByName, done), "row")


def with_keepers(documents: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest doc_id.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.  Of rows
    that also share the doc_id, one stays.
    """
    names = store(text_names(documents, text, block_bytes), "text-names")
    groups = names.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("group_size"))
    return names.join(groups, ["level", "name"]).select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        (F.col("keeper.row") == F.col("row")).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents without exact copies, all columns as they were; a null doc_id is an id like any other."""
    sha = "_text_sha256"
    keys = ["doc_id", sha]
    kept = with_keepers(documents, text).filter("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha256"))
    return (documents.withColumn(sha, F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col(sha) == F.col("_kept_sha256")), "left_semi")
            .dropDuplicates(keys).select(documents.columns))


def exact_copies(spark, base_dir: str) -> DataFrame:
    """Every document with the id of the equal text that stays in its place."""
    return with_keepers(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
