"""Reports that follow cases over time: versions, workloads, bookings, waiting times, estimates.

Cases are recognised across pulls by their ``case_key``.  Windows run over one row per key and
pull or day, never over raw rows, so that a judge or base named everywhere fits into a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions import rules
from feedwright.operators.history import at_time, latest_pull
from feedwright.plans import feeds
from feedwright.plans.reports import case_lifecycle, day_runs, listed_people, with_case_key
from feedwright.session import publish, store, stored_path
from feedwright.sources.tables import read_load

CONTENT = ["case_key", "case_type", "scheduled_trial_start_date", "scheduled_trial_end_date",
           "estimated_trial_days", "trial_completion_date", "verdict", "forum", "sentence", "codes"]


def case_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per unbroken run of pulls in which a case had the same schedule, outcome and charges."""
    codes = (read_load(spark, base_dir, "case_charge_loads").groupBy(F.col("case_id").alias("fk_id"))
             .agg(F.array_sort(F.collect_set("code")).alias("codes")))
    cases = with_case_key(read_load(spark, base_dir, "case_loads"))
    contents = (cases.join(codes, "fk_id", "left")
                .withColumn("codes", F.coalesce("codes", F.array().cast("array<string>")))
                .select(*CONTENT, "updated_at").distinct())
    by_time = Window.orderBy("updated_at")  # one row per pull
    pulls = cases.select("updated_at").distinct().select(
        "updated_at", F.row_number().over(by_time).alias("pull"), F.lead("updated_at").over(by_time).alias("next"))
    run = F.col("pull") - F.row_number().over(Window.partitionBy(*CONTENT).orderBy("pull"))
    return (contents.join(pulls, "updated_at").withColumn("run", run).groupBy(*CONTENT, "run")
            .agg(F.min("updated_at").alias("valid_from"), F.max_by("next", "pull").alias("valid_to")).drop("run"))


def caseload_by_personnel_pull(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open cases that each listed judge and counsel is named on at every pull day."""
    cases = (day_runs(read_load(spark, base_dir, "case_loads")).filter(F.col("trial_completion_date").isNull())
             .select("fk_id", F.col("pull_day").alias("pull_date")))
    court = read_load(spark, base_dir, "case_personnel_loads").filter(F.lower("title").rlike("judge|counsel"))
    named = listed_people(court).join(cases, F.col("case_id") == F.col("fk_id"))
    return named.groupBy("pull_date", "role", "person").agg(F.count_distinct("fk_id").alias("n_open_cases"))


def personnel_double_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a person is scheduled for trials at two or more bases, at the latest pull."""
    start, end = rules.written_date("scheduled_trial_start_date"), rules.written_date("scheduled_trial_end_date")
    trials = (latest_pull(read_load(spark, base_dir, "case_loads")).filter(F.col("trial_completion_date").isNull())
              .select("fk_id", "base_code", start.alias("first_day"), end.alias("last_day"))
              .filter(F.col("first_day") <= F.col("last_day")))
    people = listed_people(read_load(spark, base_dir, "case_personnel_loads")).select("case_id", "person")
    days = trials.join(people, F.col("case_id") == F.col("fk_id")).select(
        "person", "fk_id", "base_code", F.explode(F.sequence("first_day", "last_day")).alias("trial_date"))
    return (days.groupBy("person", "trial_date")
            .agg(F.count_distinct("fk_id").alias("n_trials"), F.array_sort(F.collect_set("base_code")).alias("base_codes"))
            .filter(F.size("base_codes") > 1))


def time_to_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of cases still undecided after each number of days on the docket, per case type.

    A Kaplan-Meier estimate: a case without a result counts as undecided for as long as it was
    seen.  Cases on the docket from the first day are left out, as their true start is unknown.
    """
    cases = with_case_key(read_load(spark, base_dir, "case_loads"))
    types = cases.groupBy("case_key").agg(F.min_by("case_type", F.struct("updated_at", "fk_id")).alias("case_type"))
    earliest = cases.agg(F.min(F.to_date("updated_at"))).first()[0]
    seen = case_lifecycle(spark, base_dir).filter(F.to_date("first_seen") > F.lit(earliest).cast("date"))
    days = F.datediff(F.to_date(F.coalesce("first_completed", "last_seen")), F.to_date("first_seen"))
    counts = (seen.join(types, "case_key").groupBy("case_type", days.alias("days"))
              .agg(F.count(F.lit(1)).alias("n"), F.count("first_completed").alias("n_completed")))
    by_days = Window.partitionBy("case_type").orderBy("days")  # one row per number of days
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    undecided = F.product(1 - F.col("n_completed") / F.col("n_at_risk")).over(
        by_days.rowsBetween(Window.unboundedPreceding, 0))
    return (at_risk.filter(F.col("n_completed") > 0)
            .select("case_type", "days", "n_at_risk", "n_completed", undecided.alias("share_undecided")))


def trial_length_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated trial days against the scheduled span and the actual completion, per case type."""
    cases = with_case_key(read_load(spark, base_dir, "case_loads")).select(
        "case_key", "fk_id", "updated_at", "case_type",
        F.regexp_extract("estimated_trial_days", r"^ *([0-9]{1,9}) *\z", 1).try_cast("int").alias("estimate"),
        rules.written_date("scheduled_trial_start_date").alias("first_day"),
        rules.written_date("scheduled_trial_end_date").alias("last_day"),
        rules.written_date("trial_completion_date").alias("completed"))
    newest = F.struct((at_time("9999-12-31") - F.col("updated_at")).alias("age"), "fk_id")
    planned = F.col("estimate").isNotNull() & F.col("first_day").isNotNull() & F.col("last_day").isNotNull()
    plans = cases.groupBy("case_key").agg(
        F.min_by(F.struct("case_type", "estimate", "first_day", "last_day"), F.when(planned, newest)).alias("plan"),
        F.min_by("completed", newest).alias("completed")).filter(F.col("plan").isNotNull()).select("plan.*", "completed")
    span = F.datediff("last_day", "first_day") + 1 - F.col("estimate")
    actual = F.datediff("completed", "first_day") + 1 - F.col("estimate")
    return plans.groupBy("case_type").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.avg(span).alias("mean_span_error"), F.avg(F.abs(span)).alias("mean_abs_span_error"),
        F.count("completed").alias("n_completed"),
        F.avg(actual).alias("mean_completion_error"), F.avg(F.abs(actual)).alias("mean_abs_completion_error"))


DETAILS = ["base_code", "case_type", "trial_completion_date", "verdict", "forum", "sentence", "codes"]


def register_of_cases(cases: DataFrame, charges: DataFrame, bases: DataFrame) -> DataFrame:
    """One row per case among raw case rows: its span on the docket, state, latest details and charges.

    A case with a result shows its newest row that carries one.  Base names are those of the last
    day with base rows up to that row.  Equally new rows are settled by their values, NULL first.
    """
    codes = charges.groupBy(F.col("case_id").alias("fk_id")).agg(F.array_sort(F.collect_set("code")).alias("codes"))
    rows = with_case_key(cases).join(codes, "fk_id", "left").withColumn(
        "codes", F.coalesce("codes", F.array().cast("array<string>")))
    newest = F.struct((at_time("9999-12-31") - F.col("updated_at")).alias("age"), "updated_at", *DETAILS)
    concluded = F.min(F.when(F.col("trial_completion_date").isNotNull(), newest))
    spans = store(rows.groupBy("case_key").agg(
        F.to_date(F.min("updated_at")).alias("first_seen"), F.to_date(F.max("updated_at")).alias("last_seen"),
        F.coalesce(concluded, F.min(newest)).alias("row")), "case-spans")
    last_day = spans.agg(F.max("last_seen")).first()[0]
    details = spans.select("case_key", "first_seen", "last_seen", F.to_date("row.updated_at").alias("day"),
                           *[f"row.{name}" for name in DETAILS])

    named = bases.groupBy(F.to_date("updated_at").alias("base_day"), F.col("base").alias("base_code")).agg(
        F.array_sort(F.collect_set("base_name")).alias("base_names"))
    base_days = bases.select(F.to_date("updated_at").alias("day")).distinct().withColumn("base_day", F.col("day"))
    up_to_day = Window.orderBy("day")  # one row per day
    days = (details.select("day").distinct().join(base_days, "day", "full")
            .withColumn("base_day", F.last("base_day", True).over(up_to_day)))
    disposition = (F.when(F.col("trial_completion_date").isNotNull(), "concluded")
                   .when(F.col("last_seen") == F.lit(last_day).cast("date"), "open").otherwise("removed"))
    return (details.join(days, "day", "left").join(named, ["base_day", "base_code"], "left")
            .select("case_key", disposition.alias("disposition"), "first_seen", "last_seen", "base_code",
                    F.coalesce("base_names", F.array().cast("array<string>")).alias("base_names"),
                    *DETAILS[1:]))


def case_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every case ever on the docket, archived or newly landed, stored and published as ``case_register``."""
    landed = feeds.raw_tables(feeds.stored_valid(spark, base_dir))

    def rows(load: str, table: str, *columns: str) -> DataFrame:
        return read_load(spark, base_dir, load).select(*columns).unionByName(landed[table].select(*columns))

    path = stored_path(register_of_cases(
        rows("case_loads", "cases", "fk_id", "name_last", "name_first", *DETAILS[:-1], "updated_at"),
        rows("case_charge_loads", "case_charges", "case_id", "code"),
        rows("base_loads", "bases", "base", "base_name", "updated_at")), "case-register")
    publish(spark, "case_register", path)
    return spark.read.parquet(path)
