"""The docket warehouse: raw loads -> type-2 histories -> staging views -> joined views -> marts.

::

    base_loads            -> bases_history          -> stg_bases ---------------+
    charge_code_loads     -> charge_codes_history   -> stg_charge_codes ----+   |
    case_charge_loads     -> case_charges_history   -> stg_case_charges ----+-> charges_with_article --+
    case_loads            -> case_info_history      -> stg_cases_active ----+-> active_with_base ------+-> gold_active_cases
                                                    -> stg_cases_inactive --+-> inactive_with_base ----+-> gold_inactive_cases
    case_personnel_loads  -> case_personnel_history -> stg_case_personnel

Staging reads only the current (open) rows of each history.  The lookups (bases, charge codes)
are joined with a size-checked broadcast; the two marts join case rows to their charges on the
case id, which is the one shuffle join of the plan.  Case ids are scoped to one pull, so a case
pulled N times appears N times in each mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions import rules
from feedwright.functions.keys import packed_id, surrogate_key, unpacked_id
from feedwright.operators.history import current_rows, latest_pull, replay_history
from feedwright.sources.tables import KEY_COLUMNS, read_load

# Key of a base row known to be a duplicate listing; excluded from the base lookup by default.
DEFAULT_EXCLUDED_BASE_KEYS = ["c561c9ff3fd6a4b0da8774d4bf24ba59"]

LOAD_TABLES = ["base_loads", "charge_code_loads", "case_loads", "case_charge_loads", "case_personnel_loads"]

HISTORY_NAMES = {
    "base_loads": "bases_history",
    "charge_code_loads": "charge_codes_history",
    "case_loads": "case_info_history",
    "case_charge_loads": "case_charges_history",
    "case_personnel_loads": "case_personnel_history",
}

VIEW_NAMES = ["stg_bases", "stg_charge_codes", "stg_case_charges", "stg_case_personnel",
              "stg_cases_active", "stg_cases_inactive", "active_with_base", "inactive_with_base",
              "charges_with_article"]
MART_NAMES = ["gold_active_cases", "gold_inactive_cases"]


# ----------------------------------------------------------------------------- keys and history

def keyed(df: DataFrame, table: str) -> DataFrame:
    """Raw load rows with their ``primary_key``."""
    return df.withColumn("primary_key", surrogate_key(*KEY_COLUMNS[table]))


def keyed_load(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return keyed(read_load(spark, base_dir, table), table)


def current_of(df: DataFrame, table: str) -> DataFrame:
    """The open rows of the history of a load table."""
    return current_rows(keyed(df, table))


# ----------------------------------------------------------------------------- staging views

def stage_bases(current: DataFrame, exclude_keys=None) -> DataFrame:
    keys = DEFAULT_EXCLUDED_BASE_KEYS if exclude_keys is None else list(exclude_keys)
    out = current.filter(~F.col("primary_key").isin(keys)) if keys else current
    return out.select("primary_key", "base", "base_name", "state", "state_abv", "updated_at")


def stage_charge_codes(current: DataFrame) -> DataFrame:
    return current.select(
        "primary_key", "code",
        rules.article_number("article").alias("article"),
        rules.article_suffix("article").alias("article_suffix"),
        F.col("definition").alias("detail"),
        "updated_at",
    )


def stage_case_charges(current: DataFrame) -> DataFrame:
    return current.select("primary_key", "case_id", "code", "prefix", "updated_at")


def stage_case_personnel(current: DataFrame) -> DataFrame:
    return current.select(
        "primary_key", "case_id",
        rules.clean_title("title").alias("title"),
        rules.name_slot("name", 1).alias("personnel_one"),
        rules.name_slot("name", 2).alias("personnel_two"),
        rules.name_slot("name", 3).alias("personnel_three"),
        rules.name_slot("name", 4).alias("personnel_four"),
        "updated_at",
    )


def _case_common(df: DataFrame) -> list:
    return [
        "primary_key",
        F.col("rank_abbrv").alias("rank_abv"),
        F.col("rank_title").alias("rank_full"),
        "rank_order", "base_code",
        F.col("name_first").alias("first_name"),
        F.col("name_last").alias("last_name"),
        "case_type",
    ]


def stage_cases_active(current: DataFrame) -> DataFrame:
    return current.filter(rules.is_active_case()).select(
        *_case_common(current),
        F.col("scheduled_trial_start_date").alias("schd_trial_start_date"),
        F.col("scheduled_trial_end_date").alias("schd_trial_end_date"),
        "estimated_trial_days",
        F.col("fk_id").alias("foreign_key"),
        F.lit("active").alias("case_status"),
        "updated_at",
        rules.rank_type("rank_abbrv").alias("rank_type"),
    )


def stage_cases_inactive(current: DataFrame) -> DataFrame:
    return current.filter(rules.is_inactive_case()).select(
        *_case_common(current),
        F.col("tr140a_url").alias("trial_url"),
        "trial_completion_date", "verdict", "forum", "sentence",
        F.col("fk_id").alias("foreign_key"),
        F.lit("inactive").alias("case_status"),
        "updated_at",
        rules.rank_type("rank_abbrv").alias("rank_type"),
        *rules.sentence_flag_columns("sentence"),
    )


# ----------------------------------------------------------------------------- joined views

def _base_lookup(stg_bases: DataFrame) -> DataFrame:
    return stg_bases.select(F.col("base").alias("_base"), "base_name", "state", "state_abv")


def active_with_base(stg_active: DataFrame, stg_bases: DataFrame) -> DataFrame:
    """Pending cases with base name and state; trial days made an integer (bad text fails)."""
    joined = stg_active.join(_base_lookup(stg_bases), F.col("base_code") == F.col("_base"), "left")
    return joined.select(
        "primary_key", "foreign_key", "case_status", "rank_type", "rank_abv", "first_name",
        "last_name", "case_type", "base_name", "state", "state_abv",
        rules.strict_int("estimated_trial_days").alias("estimated_trial_days"),
        "schd_trial_start_date", "schd_trial_end_date", "updated_at",
    )


def inactive_with_base(stg_inactive: DataFrame, stg_bases: DataFrame) -> DataFrame:
    joined = stg_inactive.join(_base_lookup(stg_bases), F.col("base_code") == F.col("_base"), "left")
    return joined.select(
        "primary_key", "foreign_key", "case_status", "rank_type", "rank_abv", "first_name",
        "last_name", "case_type", "base_name", "state", "state_abv", "trial_completion_date",
        "verdict", "sentence", "forum", "trial_url", *rules.FLAG_NAMES, "updated_at",
    )


def charges_with_article(stg_case_charges: DataFrame, stg_charge_codes: DataFrame) -> DataFrame:
    """Case charges with article, suffix and definition; code comes from the lookup side."""
    lookup = stg_charge_codes.select(F.col("code").alias("_code"), "article", "article_suffix", "detail")
    joined = stg_case_charges.withColumnRenamed("code", "_charged_code").join(
        lookup, F.col("_charged_code") == F.col("_code"), "left")
    return joined.select(
        "primary_key", "case_id", "prefix", F.col("_code").alias("code"), "article",
        "article_suffix", "detail", "updated_at",
    )


_CHARGE_SIDE = ["primary_key", "case_id", "prefix", "code", "article", "article_suffix", "detail", "updated_at"]


def _with_charges(cases: DataFrame, charges: DataFrame, codes: DataFrame) -> DataFrame:
    """Every case row paired with its charges; a case without charges keeps one row.

    Articles and their long definitions are looked up last, so that the join on case ids doesn't shuffle them.
    Nor does it shuffle the charges' keys, which follow from case id and code, nor the text of case ids.
    """
    ch = charges.select(F.col("code").alias("_charged_code"), packed_id("case_id").alias("_ch_case_id"),
                        *[F.col(c).alias(f"_ch_{c}") for c in ("prefix", "updated_at")])
    charge_key = F.when(F.col("_ch_case_id").isNotNull(), surrogate_key("_ch_case_id", "_charged_code"))
    lookup = codes.select(*[F.col(c).alias(f"_ch_{c}") for c in ("code", "article", "article_suffix", "detail")])
    return (cases.withColumn("foreign_key", packed_id("foreign_key")).join(ch, F.col("foreign_key") == F.col("_ch_case_id"), "left")
            .withColumn("_ch_case_id", unpacked_id("_ch_case_id")).withColumn("_ch_primary_key", charge_key)
            .join(lookup, F.col("_charged_code") == F.col("_ch_code"), "left"))


def gold_active(charges: DataFrame, codes: DataFrame, cases: DataFrame) -> DataFrame:
    j = _with_charges(cases, charges, codes)
    ch = {c: F.col(f"_ch_{c}").alias(c) for c in _CHARGE_SIDE}
    return j.select(
        ch["primary_key"], ch["case_id"], ch["prefix"], ch["code"], ch["article"],
        ch["article_suffix"], ch["detail"], "case_status", "rank_type", "rank_abv", "first_name",
        "last_name", "case_type", "base_name", "state", "state_abv", "estimated_trial_days",
        "schd_trial_start_date", "schd_trial_end_date", ch["updated_at"],
    )


def gold_inactive(charges: DataFrame, codes: DataFrame, cases: DataFrame) -> DataFrame:
    j = _with_charges(cases, charges, codes)
    ch = {c: F.col(f"_ch_{c}").alias(c) for c in _CHARGE_SIDE}
    return j.select(
        ch["primary_key"], ch["case_id"], ch["prefix"], ch["code"], ch["article"],
        ch["article_suffix"], ch["detail"], "case_status", "rank_type", "rank_abv", "first_name",
        "last_name", "case_type", "base_name", "state", "state_abv", "trial_completion_date",
        "verdict", "sentence", "forum", *rules.MART_FLAG_ORDER, ch["updated_at"],
    )


# ----------------------------------------------------------------------------- composition

def relations_from_current(current: dict[str, DataFrame], exclude_keys=None) -> dict[str, DataFrame]:
    """The nine views and two marts from the current rows of the five histories."""
    rel = {
        "stg_bases": stage_bases(current["base_loads"], exclude_keys),
        "stg_charge_codes": stage_charge_codes(current["charge_code_loads"]),
        "stg_case_charges": stage_case_charges(current["case_charge_loads"]),
        "stg_case_personnel": stage_case_personnel(current["case_personnel_loads"]),
        "stg_cases_active": stage_cases_active(current["case_loads"]),
        "stg_cases_inactive": stage_cases_inactive(current["case_loads"]),
    }
    rel["active_with_base"] = active_with_base(rel["stg_cases_active"], rel["stg_bases"])
    rel["inactive_with_base"] = inactive_with_base(rel["stg_cases_inactive"], rel["stg_bases"])
    rel["charges_with_article"] = charges_with_article(rel["stg_case_charges"], rel["stg_charge_codes"])
    rel["gold_active_cases"] = gold_active(rel["stg_case_charges"], rel["stg_charge_codes"], rel["active_with_base"])
    rel["gold_inactive_cases"] = gold_inactive(rel["stg_case_charges"], rel["stg_charge_codes"], rel["inactive_with_base"])
    return rel


# ----------------------------------------------------------------------------- jobs (spark, dir)

def _history_job(table: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return replay_history(keyed_load(spark, base_dir, table))
    job.__name__ = HISTORY_NAMES[table]
    job.__doc__ = f"Type-2 history of every row of {table} across all pulls."
    return job


bases_history = _history_job("base_loads")
charge_codes_history = _history_job("charge_code_loads")
case_info_history = _history_job("case_loads")
case_charges_history = _history_job("case_charge_loads")
case_personnel_history = _history_job("case_personnel_loads")


def stg_bases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bases without the excluded duplicate key, ready for lookups."""
    return stage_bases(current_rows(keyed_load(spark, base_dir, "base_loads")))


def stg_charge_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current charge codes with the article split into number and suffix."""
    return stage_charge_codes(current_rows(keyed_load(spark, base_dir, "charge_code_loads")))


def stg_case_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current case charges."""
    return stage_case_charges(current_rows(keyed_load(spark, base_dir, "case_charge_loads")))


def stg_case_personnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current court personnel with a clean title and the first four names."""
    return stage_case_personnel(current_rows(keyed_load(spark, base_dir, "case_personnel_loads")))


def stg_cases_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cases still pending trial."""
    return stage_cases_active(current_rows(keyed_load(spark, base_dir, "case_loads")))


def stg_cases_inactive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cases with no scheduled trial start."""
    return stage_cases_inactive(current_rows(keyed_load(spark, base_dir, "case_loads")))


def active_with_base_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending cases with base name and state."""
    return active_with_base(stg_cases_active(spark, base_dir), stg_bases(spark, base_dir))


def inactive_with_base_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unscheduled cases with base name, state, outcome and flags."""
    return inactive_with_base(stg_cases_inactive(spark, base_dir), stg_bases(spark, base_dir))


def charges_with_article_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current case charges with article number, suffix and definition."""
    return charges_with_article(stg_case_charges(spark, base_dir), stg_charge_codes(spark, base_dir))


def gold_active_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting mart of pending cases, one row per charge."""
    return gold_active(stg_case_charges(spark, base_dir), stg_charge_codes(spark, base_dir), active_with_base_job(spark, base_dir))


def gold_inactive_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting mart of concluded or unscheduled cases, one row per charge."""
    return gold_inactive(stg_case_charges(spark, base_dir), stg_charge_codes(spark, base_dir), inactive_with_base_job(spark, base_dir))


def latest_pull_active_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pending-case mart computed from the most recent case pull only."""
    cases = latest_pull(read_load(spark, base_dir, "case_loads"))
    charges = latest_pull(read_load(spark, base_dir, "case_charge_loads"))
    awb = active_with_base(stage_cases_active(current_of(cases, "case_loads")), stg_bases(spark, base_dir))
    charged = stage_case_charges(current_of(charges, "case_charge_loads"))
    return gold_active(charged, stg_charge_codes(spark, base_dir), awb)


def latest_pull_inactive_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inactive-case mart computed from the most recent case pull only."""
    cases = latest_pull(read_load(spark, base_dir, "case_loads"))
    charges = latest_pull(read_load(spark, base_dir, "case_charge_loads"))
    iwb = inactive_with_base(stage_cases_inactive(current_of(cases, "case_loads")), stg_bases(spark, base_dir))
    charged = stage_case_charges(current_of(charges, "case_charge_loads"))
    return gold_inactive(charged, stg_charge_codes(spark, base_dir), iwb)


def classify_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank class of every case row."""
    cases = read_load(spark, base_dir, "case_loads")
    return cases.select("fk_id", "rank_abbrv", rules.rank_type("rank_abbrv").alias("rank_type"))


def sentence_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine punishment flags of every case row."""
    cases = read_load(spark, base_dir, "case_loads")
    return cases.select("fk_id", *rules.sentence_flag_columns("sentence"))
