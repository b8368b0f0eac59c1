"""Docket reports: data quality, docket size and flow, outcomes, and history diffs.

Every report is a DataFrame job over the raw load tables (or the landed documents).  Grouped
counts rely on partial (map-side) aggregation, so a hot key -- one base holding a tenth of the
cases, one judge named on a tenth of the personnel rows -- is pre-aggregated before it is
shuffled.  Spark broadcasts lookups by their size.  Windows run over narrow per-key
aggregates (one row per key and pull), never over raw rows of a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.functions import rules
from feedwright.functions.identity import case_key
from feedwright.operators.history import as_of, latest_pull, replay_history
from feedwright.plans import warehouse as W
from feedwright.sources.tables import (LOAD_SCHEMAS, REQUIRED_COLUMNS, TABLE_NAMES, read_documents,
                                       read_load, read_table)

STATUS_ORDER = {"pending": 1, "scheduled": 2, "completed": 3}


def _seconds(name: str) -> Column:
    return F.unix_seconds(F.col(name).cast("timestamp"))


def _status_label(rank: Column) -> Column:
    return (F.when(rank == 3, "completed").when(rank == 2, "scheduled")
            .when(rank == 1, "pending").otherwise("absent"))


def _strip(c: Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _status() -> Column:
    return rules.case_status("trial_completion_date", "scheduled_trial_start_date")


# ----------------------------------------------------------------------------- data quality

def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surrogate keys occurring more than once within one pull of a raw table.

    The keys are counted first; only rows of repeated ones are then compared in full.
    """
    parts = []
    for table in W.LOAD_TABLES:
        df = W.keyed_load(spark, base_dir, table)
        data_cols = [c for c in df.columns if c != "primary_key"]
        repeated = (df.groupBy(F.col("updated_at").alias("_at"), F.col("primary_key").alias("_key"))
                    .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
        same = F.col("updated_at").eqNullSafe(F.col("_at")) & F.col("primary_key").eqNullSafe(F.col("_key"))
        parts.append(df.join(repeated, same, "left_semi").groupBy("updated_at", "primary_key")
                     .agg(F.count(F.lit(1)).alias("n_rows"),
                          F.count_distinct(F.struct(*data_cols)).alias("n_distinct"))
                     .select(F.lit(TABLE_NAMES[table]).alias("table_name"), "updated_at", "primary_key",
                             "n_rows", "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_case_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case charges whose parent case row never reached the case table (NULL ids included)."""
    charges = read_load(spark, base_dir, "case_charge_loads")
    cases = read_load(spark, base_dir, "case_loads").select(F.col("fk_id").alias("case_id")).distinct()
    return charges.join(cases, "case_id", "left_anti").select("case_id", "code", "prefix", "updated_at")


def unknown_charge_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current case charges whose code has no current charge-code definition."""
    charges = W.stg_case_charges(spark, base_dir)
    known = W.stg_charge_codes(spark, base_dir).select(F.col("code").alias("_code")).distinct()
    unknown = charges.join(known, F.col("code") == F.col("_code"), "left_anti")
    return unknown.groupBy("code").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.count_distinct("case_id").alias("n_cases"))


def unmatched_base_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case rows whose base code matches no current base."""
    cases = read_load(spark, base_dir, "case_loads")
    bases = W.stg_bases(spark, base_dir).select(F.col("base").alias("_base")).distinct()
    unmatched = cases.join(bases, F.col("base_code") == F.col("_base"), "left_anti")
    return unmatched.groupBy("base_code").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.count_distinct("updated_at").alias("n_pulls"))


def lookup_fanout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup codes with more than one current row, which multiply mart rows."""
    bases = (W.stg_bases(spark, base_dir).groupBy(F.col("base").alias("code"))
             .agg(F.count(F.lit(1)).alias("n_current"), F.array_sort(F.collect_set("base_name")).alias("variants"))
             .select(F.lit("bases").alias("table_name"), "code", "n_current", "variants"))
    codes = (W.stg_charge_codes(spark, base_dir).groupBy("code")
             .agg(F.count(F.lit(1)).alias("n_current"), F.array_sort(F.collect_set("detail")).alias("variants"))
             .select(F.lit("charge_codes").alias("table_name"), "code", "n_current", "variants"))
    return bases.unionByName(codes).filter(F.col("n_current") > 1)


def table_figures(columns: list[str], table: str) -> list[Column]:
    """Aggregates that a table's check needs: ``n``, its rows, and ``nulls``, those without a required value."""
    any_null = reduce(lambda found, c: found | F.col(c).isNull(), [c for c in REQUIRED_COLUMNS[table] if c in columns], F.lit(False))
    return [F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("nulls")]


def schema_violations(schema: T.StructType, table: str) -> dict[str, int]:
    """How many declared columns of a raw load table are missing or have another type."""
    declared, actual = ({f.name: f.dataType.simpleString() for f in some} for some in (LOAD_SCHEMAS[table], schema))
    return {"missing_column": len(declared.keys() - actual.keys()),
            "wrong_type": sum(actual[c] != kind for c, kind in declared.items() if c in actual)}


def table_violations(df: DataFrame, table: str) -> DataFrame:
    """One row per rule that a raw load table may break: columns, types, required values, rows at all.

    Schemas are compared from metadata; the value rules take one aggregate pass.
    """
    rules_ = {rule: F.lit(n) for rule, n in schema_violations(df.schema, table).items()}
    rules_ |= {"null_required": F.col("nulls"), "empty": (F.col("n") == 0).cast("int")}
    return df.agg(*table_figures(df.columns, table)).select(F.inline(F.array(*(
        F.struct(F.lit(TABLE_NAMES[table]).alias("table_name"), F.lit(rule).alias("rule"),
                 n.cast("bigint").alias("violations")) for rule, n in rules_.items()))))


def check_loads(spark: SparkSession, base_dir: str) -> None:
    """End the run with an error if any raw load table breaks its contract."""
    broken = table_contract_check(spark, base_dir).filter("violations > 0").collect()  # four rows a table at most
    if broken:
        raise ValueError("; ".join(f"{r.table_name}: {r.rule} ({r.violations})" for r in broken))


def table_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw load table against its declared columns, types and required values."""
    return reduce(DataFrame.unionByName, [table_violations(read_table(spark, base_dir, t), t) for t in W.LOAD_TABLES])


def overtaken(docs: DataFrame) -> DataFrame:
    """``doc_id, overtaken_by``: how many documents of the same feed were pulled later and landed earlier.

    Only documents that landed after a later one are looked up.  For each, what was pulled on later
    days and landed in earlier hours is taken from counts per pull day and landing hour; single
    documents are compared only within its own pull day and its own landing hour.
    """
    docs = docs.select("doc_id", "feed", "pulled_at", "landed_at", F.to_date("pulled_at").alias("day"),
                       F.date_trunc("hour", F.col("landed_at").cast("timestamp")).alias("hour"))
    cells = docs.groupBy("feed", "day", "hour").agg(F.count(F.lit(1)).alias("n"))
    # When the first later document landed, of the same pull day or (from one row per day) a later one.
    later_days = Window.partitionBy("feed").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = docs.groupBy("feed", "day").agg(F.min("landed_at").alias("first")).select(
        "feed", "day", F.min("first").over(later_days).alias("next_days"))
    later = Window.partitionBy("feed", "day").orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    late = (docs.withColumn("at", F.unix_micros(F.col("pulled_at").cast("timestamp")))
            .withColumn("same_day", F.min("landed_at").over(later))
            .join(days, ["feed", "day"]).filter(F.least("same_day", "next_days") < F.col("landed_at")).drop("same_day", "next_days", "at"))

    d, c, e = late.alias("d"), cells.alias("c"), docs.alias("e")
    whole = d.join(c, (F.col("d.feed") == F.col("c.feed")) & (F.col("c.day") > F.col("d.day")) & (F.col("c.hour") < F.col("d.hour")))
    after = (F.col("e.pulled_at") > F.col("d.pulled_at")) & (F.col("e.landed_at") < F.col("d.landed_at"))
    same_day = d.join(e, (F.col("d.feed") == F.col("e.feed")) & (F.col("d.day") == F.col("e.day")) & after)
    same_hour = d.join(e, (F.col("d.feed") == F.col("e.feed")) & (F.col("d.hour") == F.col("e.hour")) & (F.col("e.day") > F.col("d.day")) & after)
    one = F.lit(1).cast("bigint").alias("n")
    parts = [whole.select("d.doc_id", "c.n"), same_day.select("d.doc_id", one), same_hour.select("d.doc_id", one)]
    return reduce(DataFrame.unionByName, parts).groupBy("doc_id").agg(F.sum("n").alias("overtaken_by"))


def late_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that landed after a document of a later pull of the same feed."""
    docs = read_documents(spark, base_dir).select("doc_id", "feed", "pulled_at", "landed_at")
    # The difference of the stored times themselves, which no session time zone can shift.
    late = F.col("landed_at") - F.col("pulled_at")
    day, hour, minute, second = (F.extract(F.lit(unit), late) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    hours = (day * 86_400 + hour * 3600 + minute * 60 + second).cast("double") / 3600
    return docs.join(overtaken(docs), "doc_id").select("doc_id", "feed", "pulled_at", "landed_at", "overtaken_by", hours.alias("hours_late"))


# ----------------------------------------------------------------------------- case identity

def with_case_key(cases: DataFrame) -> DataFrame:
    return cases.withColumn("case_key", case_key("name_last", "name_first", "base_code"))


def case_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stable case key for every pull-scoped case row."""
    cases = read_load(spark, base_dir, "case_loads")
    return with_case_key(cases).select("fk_id", "case_key", F.to_date("updated_at").alias("pull_date"))


def case_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per case: first and last appearance, first scheduling, first result, pulls carried."""
    cases = with_case_key(read_load(spark, base_dir, "case_loads"))
    return cases.groupBy("case_key").agg(
        F.min("updated_at").alias("first_seen"),
        F.max("updated_at").alias("last_seen"),
        F.min(F.when(F.col("scheduled_trial_start_date").isNotNull(), F.col("updated_at"))).alias("first_scheduled"),
        F.min(F.when(F.col("trial_completion_date").isNotNull(), F.col("updated_at"))).alias("first_completed"),
        F.count_distinct(F.to_date("updated_at")).alias("n_pull_days"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def day_runs(cases: DataFrame) -> DataFrame:
    """Rows of each pull day's last run (a rerun replaces the earlier run that day)."""
    day_last = cases.groupBy(F.to_date("updated_at").alias("_day")).agg(F.max("updated_at").alias("_last"))
    return cases.join(day_last, F.col("updated_at") == F.col("_last"), "left_semi") \
        .withColumn("pull_day", F.to_date("updated_at"))


def _consecutive(days: DataFrame, col: str) -> DataFrame:
    """Each distinct day with the next one (the day list is one row per calendar day)."""
    w = Window.orderBy(col)
    return days.select(col).distinct().withColumn("next_day", F.lead(col).over(w))


def case_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How cases move between pending, scheduled, completed and absent between pull days."""
    cases = with_case_key(read_load(spark, base_dir, "case_loads"))
    runs = day_runs(cases)
    rank = (F.when(_status() == "completed", 3).when(_status() == "scheduled", 2).otherwise(1))
    per_day = runs.groupBy("case_key", "pull_day").agg(F.max(rank).alias("_rank"))
    days = _consecutive(runs.select("pull_day"), "pull_day")
    label = _status_label
    src = per_day.join(days, "pull_day").select("case_key", F.col("pull_day").alias("from_date"),
                                                F.col("next_day").alias("to_date"),
                                                F.col("_rank").alias("from_rank"))
    prev = days.select(F.col("pull_day").alias("from_date"), F.col("next_day").alias("to_date"))
    dst = per_day.join(prev, F.col("pull_day") == F.col("to_date")).select(
        "case_key", "from_date", "to_date", F.col("_rank").alias("to_rank"))
    moves = src.join(dst, ["case_key", "from_date", "to_date"], "full_outer").filter(F.col("to_date").isNotNull())
    return (moves.groupBy("from_date", "to_date", label(F.col("from_rank")).alias("from_status"),
                          label(F.col("to_rank")).alias("to_status"))
            .agg(F.count(F.lit(1)).alias("n_cases")))


def scheduling_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between a case first appearing and the trial start it was first given."""
    cases = with_case_key(read_load(spark, base_dir, "case_loads"))
    sched = F.col("scheduled_trial_start_date")
    per_case = cases.groupBy("case_key").agg(
        F.min("updated_at").alias("first_seen"),
        F.min_by(sched, F.when(sched.isNotNull(), F.struct("updated_at", sched))).alias("_first_text"),
        F.count(sched).alias("_n_sched"),
    ).filter(F.col("_n_sched") > 0)
    start = F.coalesce(F.try_to_date(F.col("_first_text"), "yyyy-MM-dd"),
                       F.try_to_date(F.col("_first_text"), "MM/dd/yyyy"))
    return per_case.select("case_key", "first_seen", start.alias("scheduled_start"),
                           F.date_diff(start, F.to_date("first_seen")).cast("int").alias("lead_days"))


# ----------------------------------------------------------------------------- docket size

def docket_backlog_by_pull(spark: SparkSession, base_dir: str) -> DataFrame:
    """Docket size at every pull, by status and by which marts a row reaches."""
    cases = read_load(spark, base_dir, "case_loads")
    act, ina = rules.is_active_case(), rules.is_inactive_case()
    st = _status()
    return cases.groupBy("updated_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(st == "pending").alias("n_pending"),
        F.count_if(st == "scheduled").alias("n_scheduled"),
        F.count_if(st == "completed").alias("n_completed"),
        F.count_if(act).alias("n_active"),
        F.count_if(ina).alias("n_inactive"),
        F.count_if(act & ina).alias("n_both"),
        F.count_if(~act & ~ina).alias("n_neither"),
    )


def cases_by_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases on the docket per base at the latest pull, by status."""
    cases = latest_pull(read_load(spark, base_dir, "case_loads"))
    st = _status()
    return cases.groupBy("base_code").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(st == "pending").alias("n_pending"),
        F.count_if(st == "scheduled").alias("n_scheduled"),
        F.count_if(st == "completed").alias("n_completed"),
    )


def docket_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases on the docket at every case pull per state of their base, by status.

    Rows are first counted per pull and base code (map-side partial aggregation, so a base
    holding a third of the docket is combined before the shuffle); only that small aggregate
    meets the base lookup.  A code with several current base rows counts under each distinct
    state, and a code with none under a NULL state.
    """
    cases = read_load(spark, base_dir, "case_loads").withColumn("_status", _status())
    per_base = cases.groupBy("updated_at", "base_code").agg(
        F.count(F.lit(1)).alias("n_cases"),
        *[F.count_if(F.col("_status") == s).alias(f"n_{s}") for s in STATUS_ORDER])
    states = W.stg_bases(spark, base_dir).select(F.col("base").alias("_base"), "state").distinct()
    joined = per_base.join(states, F.col("base_code") == F.col("_base"), "left")
    counts = ["n_cases"] + [f"n_{s}" for s in STATUS_ORDER]
    return joined.groupBy("updated_at", "state").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def trial_days_by_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated trial length per base for pending cases at the latest pull."""
    cases = latest_pull(read_load(spark, base_dir, "case_loads")).filter(rules.is_active_case())
    days = rules.strict_int("estimated_trial_days")
    return cases.select("base_code", days.alias("_days")).groupBy("base_code").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count("_days").alias("n_with_days"),
        F.min("_days").alias("min_days"),
        F.max("_days").alias("max_days"),
        F.avg("_days").alias("avg_days"),
    )


# ----------------------------------------------------------------------------- outcomes

def outcome_rates_by_rank_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Punishment rates per rank class among concluded cases at the latest pull."""
    cases = latest_pull(read_load(spark, base_dir, "case_loads")).filter(F.col("trial_completion_date").isNotNull())
    flags = rules.sentence_flag_columns("sentence")
    rated = cases.select(rules.rank_type("rank_abbrv").alias("rank_type"), *flags)
    return rated.groupBy("rank_type").agg(
        F.count(F.lit(1)).alias("n_cases"),
        *[F.avg(F.col(f).cast("double")).alias(f"{f}_rate") for f in rules.FLAG_NAMES])


def verdict_by_forum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Concluded cases by forum and verdict at the latest pull."""
    cases = latest_pull(read_load(spark, base_dir, "case_loads")).filter(F.col("trial_completion_date").isNotNull())
    return cases.groupBy("forum", "verdict").agg(F.count(F.lit(1)).alias("n_cases"))


def charge_article_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each article number is charged at the latest pull."""
    charges = latest_pull(read_load(spark, base_dir, "case_charge_loads"))
    articles = (W.stg_charge_codes(spark, base_dir)
                                  .select(F.col("code").alias("_code"), "article").distinct())
    mapped = charges.join(articles, F.col("code") == F.col("_code"), "left")
    return mapped.groupBy("article").agg(F.count(F.lit(1)).alias("n_charges"),
                                         F.count_distinct("case_id").alias("n_cases"))


def verdicts_by_article(spark: SparkSession, base_dir: str) -> DataFrame:
    """Concluded cases at the latest pull per article charged and verdict, with each verdict's share.

    A case counts once under every article among its charges (NULL when a code has no current
    definition).  Each case row has one verdict, so the verdict groups of an article partition its
    cases and the share is a window over the small (article, verdict) aggregate.
    """
    cases = latest_pull(read_load(spark, base_dir, "case_loads"))
    concluded = (cases.filter(F.col("trial_completion_date").isNotNull() & F.col("verdict").isNotNull()
                              & (F.col("verdict") != ""))
                 .select("fk_id", "verdict"))
    charges = read_load(spark, base_dir, "case_charge_loads").select("case_id", "code")
    articles = (W.stg_charge_codes(spark, base_dir)
                                  .select(F.col("code").alias("_code"), "article").distinct())
    mapped = (charges.join(concluded, F.col("case_id") == F.col("fk_id"))
              .join(articles, F.col("code") == F.col("_code"), "left"))
    counts = mapped.groupBy("article", "verdict").agg(F.count_distinct("fk_id").alias("n_cases"))
    per_article = Window.partitionBy("article")
    return counts.withColumn("share", F.col("n_cases") / F.sum("n_cases").over(per_article))


def listed_people(personnel: DataFrame) -> DataFrame:
    """``role, case_id, person`` for every name in a personnel row's list."""
    people = personnel.select(_strip(F.replace(F.col("title"), F.lit(":"), F.lit(""))).alias("role"), "case_id",
                              F.explode(F.split(F.col("name"), ",")).alias("_field"))
    return people.select("role", "case_id", _strip(F.col("_field")).alias("person")).filter(F.col("person") != "")


def personnel_case_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases naming each listed person under each role at the latest pull (all names count)."""
    people = listed_people(latest_pull(read_load(spark, base_dir, "case_personnel_loads")))
    return people.groupBy("role", "person").agg(F.count_distinct("case_id").alias("n_cases"))


def charge_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of distinct charge codes brought together in one case at the latest pull.

    Pairs are formed only within a case; a case's charges come from one XML element of a
    bounded document, so the pairs per case are bounded too.
    """
    charges = latest_pull(read_load(spark, base_dir, "case_charge_loads")).filter(F.col("code").isNotNull())
    codes = charges.select("case_id", "code").distinct()
    a = codes.select("case_id", F.col("code").alias("code_a"))
    b = codes.select("case_id", F.col("code").alias("code_b"))
    pairs = a.join(b, "case_id").filter(F.col("code_a") < F.col("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("n_cases"))


# ----------------------------------------------------------------------------- history diffs

def _state_per_pull(df: DataFrame, key: str, state_cols: list[str]) -> DataFrame:
    return df.groupBy(key, "updated_at").agg(
        F.array_sort(F.collect_set(F.struct(*state_cols))).alias("_state"))


def lookup_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each base's listed details changed from one pull to the next."""
    bases = read_load(spark, base_dir, "base_loads")
    per_pull = _state_per_pull(bases, "base", ["base_name", "state_abv", "state", "phone_number"])
    w = Window.partitionBy("base").orderBy("updated_at")
    logged = (per_pull.withColumn("previous_updated_at", F.lag("updated_at").over(w))
              .withColumn("_prev_state", F.lag("_state").over(w)))
    change = (F.when(F.col("previous_updated_at").isNull(), F.lit("added"))
              .when(F.col("_state") != F.col("_prev_state"), F.lit("changed")))
    return (logged.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("base", "updated_at", F.when(F.col("change") == "changed", F.col("previous_updated_at"))
                    .alias("previous_updated_at"), "change"))


def pull_diff_bases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base keys added, removed or changed between consecutive base pulls."""
    bases = W.keyed_load(spark, base_dir, "base_loads")
    per_pull = bases.groupBy("primary_key", "updated_at").agg(
        F.first("base").alias("base"),
        F.array_sort(F.collect_set(F.struct("state_abv", "state", "phone_number"))).alias("_state"))
    pulls = _consecutive(bases.select("updated_at"), "updated_at")
    src = per_pull.join(pulls, "updated_at").filter(F.col("next_day").isNotNull()).select(
        "primary_key", F.col("updated_at").alias("from_updated_at"), F.col("next_day").alias("to_updated_at"),
        F.col("base").alias("_from_base"), F.col("_state").alias("_from_state"))
    prev = pulls.filter(F.col("next_day").isNotNull()).select(
        F.col("updated_at").alias("from_updated_at"), F.col("next_day").alias("to_updated_at"))
    dst = per_pull.join(prev, F.col("updated_at") == F.col("to_updated_at")).select(
        "primary_key", "from_updated_at", "to_updated_at", F.col("base").alias("_to_base"),
        F.col("_state").alias("_to_state"))
    both = src.join(dst, ["primary_key", "from_updated_at", "to_updated_at"], "full_outer")
    change = (F.when(F.col("_from_state").isNull(), F.lit("added"))
              .when(F.col("_to_state").isNull(), F.lit("removed"))
              .when(F.col("_from_state") != F.col("_to_state"), F.lit("changed")))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("from_updated_at", "to_updated_at", "primary_key",
                    F.coalesce("_to_base", "_from_base").alias("base"), "change"))


DEFAULT_AS_OF = "2026-03-25 00:00:00"


def history_as_of(spark: SparkSession, base_dir: str, moment: str = DEFAULT_AS_OF) -> DataFrame:
    """Base rows current at a chosen moment."""
    hist = replay_history(W.keyed_load(spark, base_dir, "base_loads"))
    return as_of(hist, moment).select("base", "base_name", "state_abv", "state", "phone_number",
                                      "primary_key", "valid_from", "valid_to")


# ----------------------------------------------------------------------------- approximations

def approx_distinct_cases_by_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct cases per base (HyperLogLog++, 1% relative standard error)."""
    cases = with_case_key(read_load(spark, base_dir, "case_loads"))
    return cases.groupBy("base_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("case_key", rsd=0.01).cast("double").alias("approx_cases"))


def approx_trial_days_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of estimated trial days per case type (pending cases)."""
    cases = read_load(spark, base_dir, "case_loads").filter(rules.is_active_case())
    days = cases.select("case_type", rules.strict_int("estimated_trial_days").alias("_days")) \
        .filter(F.col("_days").isNotNull())
    q = F.percentile_approx("_days", [0.5, 0.9, 0.99], 10000)
    return days.groupBy("case_type").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "case_type", "n_rows", F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def approx_top_charge_codes(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most charged codes over every raw case-charge row.

    Counts are exact: a partially aggregated count per code is cheaper than any sketch while
    distinct codes number in the hundreds, and it meets every error bound.  The top-k is a
    distributed ``TakeOrderedAndProject`` (per-partition top-k, then a merge).
    """
    charges = read_load(spark, base_dir, "case_charge_loads").filter(F.col("code").isNotNull())
    counts = charges.groupBy("code").agg(F.count(F.lit(1)).alias("approx_count"))
    top = counts.orderBy(F.col("approx_count").desc(), F.col("code")).limit(k)
    w = Window.orderBy(F.col("approx_count").desc(), F.col("code"))
    return top.select(F.row_number().over(w).cast("int").alias("top_rank"), "code", "approx_count")

