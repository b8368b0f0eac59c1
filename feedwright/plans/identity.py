"""Case identity across pulls that survives a corrected name.

The stable case key (normalised last name, first name and base) breaks when the feed corrects a
first name between pulls.  Rows are therefore linked by two rules and grouped into connected
components:

(a) equal case key;
(b) equal normalised last name and base, the same or adjacent pull days (adjacent in the list of
    distinct pull dates), and equal, non-empty sets of charge codes.

No pairs of rows are ever formed, and only case keys are linked, as rows of one key belong together
anyway.  For rule (b), the distinct pull days of each (last name, base, charge set) group are split
into runs of consecutive days (gaps and islands over one row per group and day); every row of a run
is linked by rule (b), directly or through the intervening days, to every other row of the run, and
to no row outside it, so each key of a run is linked to the run's smallest.  Groups with one key link
nothing and are left out.  A component is named by its smallest ``fk_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions.identity import case_key, normalize_name
from feedwright.operators.components import connected_components
from feedwright.session import checkpoint_root, store
from feedwright.sources.tables import read_load


def charge_sets(charges: DataFrame) -> DataFrame:
    """Per ``case_id``: the sorted distinct non-NULL charge codes (rows with none are absent)."""
    return (charges.filter(F.col("code").isNotNull())
            .groupBy("case_id").agg(F.array_sort(F.collect_set("code")).alias("charge_set")))


def pull_day_index(cases: DataFrame) -> DataFrame:
    """Each distinct pull date with its position in date order (one row per day)."""
    days = cases.select(F.to_date("updated_at").alias("pull_date")).distinct()
    return days.withColumn("day_index", F.dense_rank().over(Window.orderBy("pull_date")))


def linked_keys(cases: DataFrame, charges: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of case keys that share a name, base, run of pull days and charge set."""
    group = F.struct(normalize_name(F.col("name_last")).alias("last"), normalize_name(F.col("base_code")).alias("base"), "charge_set")
    members = store(
        cases.withColumn("pull_date", F.to_date("updated_at")).join(pull_day_index(cases), "pull_date")
        .select("fk_id", "name_last", "name_first", "base_code", "day_index")
        .join(charge_sets(charges), F.col("fk_id") == F.col("case_id"))
        .select(F.sha2(F.to_json(group), 256).alias("group"), case_key().alias("case_key"), "day_index")
        .groupBy("group", "case_key").agg(F.collect_set("day_index").alias("days")), "case-groups")

    several = members.groupBy("group").agg(F.count(F.lit(1)).alias("n_keys")).filter("n_keys > 1")
    grouped = members.join(several, "group", "left_semi").select("group", "case_key", F.explode("days").alias("day_index"))
    runs = grouped.select("group", "day_index").distinct().withColumn(
        "run", F.col("day_index") - F.row_number().over(Window.partitionBy("group").orderBy("day_index")))
    by_run = grouped.join(runs, ["group", "day_index"]).select("group", "run", "case_key").distinct()
    smallest = by_run.groupBy("group", "run").agg(F.min("case_key").alias("b"))
    return by_run.join(smallest, ["group", "run"]).select(F.col("case_key").alias("a"), "b").filter("a != b").distinct()


def link_case_rows(cases: DataFrame, charges: DataFrame) -> DataFrame:
    """``fk_id, component_id`` for every case row, ``component_id`` the smallest linked fk_id."""
    edges = store(linked_keys(cases, charges), "linked-keys")
    labels = connected_components(edges, edges.select(F.explode(F.array("a", "b")).alias("node")))
    rows = cases.filter("fk_id is not null and updated_at is not null").select("fk_id", case_key().alias("case_key"))
    keys = store(rows.groupBy("case_key").agg(F.min("fk_id").alias("first"))
                 .join(labels.withColumnRenamed("node", "case_key"), "case_key", "left")
                 .select("case_key", "first", F.coalesce("component", "case_key").alias("component")), "case-components")
    named = keys.groupBy("component").agg(F.min("first").alias("component_id"))
    return (rows.join(keys.join(named, "component").select("case_key", "component_id"), "case_key")
            .groupBy("fk_id").agg(F.min("component_id").alias("component_id")))


def case_identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link pull-scoped case rows into cases by key, or by name, base, day and charges."""
    checkpoint_root(spark)
    return link_case_rows(read_load(spark, base_dir, "case_loads"),
                          read_load(spark, base_dir, "case_charge_loads"))
