"""Declared schemas of the landed documents and the five raw load tables, and their readers.

Every feed value is text, including dates, rank order and article numbers; only the load time
is a timestamp.  Readers never infer types: codes such as '007' must keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()

OTHER_ATTRS = T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("value", S)]))

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("feed", S),
    T.StructField("url", S),
    T.StructField("pulled_at", TS),
    T.StructField("landed_at", TS),
    T.StructField("status", S),
    T.StructField("elapsed_s", T.DoubleType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("body", S),
])

BASE_COLUMNS = ["base", "base_name", "state_abv", "state", "phone_number"]
CHARGE_CODE_COLUMNS = ["code", "article", "definition"]
CASE_ATTRIBUTE_COLUMNS = [
    "rank_abbrv", "rank_title", "rank_order", "base_code", "name_first", "name_last", "case_type",
    "scheduled_trial_start_date", "scheduled_trial_end_date", "estimated_trial_days",
    "tr140a_url", "trial_completion_date", "verdict", "forum", "sentence",
]
CASE_COLUMNS = ["fk_id"] + CASE_ATTRIBUTE_COLUMNS
CASE_CHARGE_COLUMNS = ["case_id", "code", "prefix"]
CASE_PERSONNEL_COLUMNS = ["case_id", "list_order", "title", "name"]


def _text_schema(columns, extra=()):
    return T.StructType([T.StructField(c, S) for c in columns] + list(extra))


LOAD_SCHEMAS = {
    "base_loads": _text_schema(BASE_COLUMNS, [T.StructField("updated_at", TS)]),
    "charge_code_loads": _text_schema(CHARGE_CODE_COLUMNS, [T.StructField("updated_at", TS)]),
    "case_loads": _text_schema(CASE_COLUMNS, [T.StructField("other_attrs", OTHER_ATTRS),
                                              T.StructField("updated_at", TS)]),
    "case_charge_loads": _text_schema(CASE_CHARGE_COLUMNS, [T.StructField("updated_at", TS)]),
    "case_personnel_loads": _text_schema(CASE_PERSONNEL_COLUMNS, [T.StructField("updated_at", TS)]),
}

# Columns that must never be NULL in each load table.
REQUIRED_COLUMNS = {
    "base_loads": BASE_COLUMNS + ["updated_at"],
    "charge_code_loads": CHARGE_CODE_COLUMNS + ["updated_at"],
    "case_loads": ["fk_id", "base_code", "updated_at"],
    "case_charge_loads": ["case_id", "code", "updated_at"],
    "case_personnel_loads": ["case_id", "updated_at"],
}

# Short names of the raw tables in reports, keyed by load table.
TABLE_NAMES = {
    "base_loads": "bases",
    "charge_code_loads": "charge_codes",
    "case_loads": "cases",
    "case_charge_loads": "case_charges",
    "case_personnel_loads": "case_personnel",
}

# Columns hashed (in declared order; the hash reverses them) into each table's primary_key.
KEY_COLUMNS = {
    "base_loads": ["base", "base_name"],
    "charge_code_loads": ["code", "article", "definition"],
    "case_loads": ["fk_id"],
    "case_charge_loads": ["case_id", "code"],
    "case_personnel_loads": ["case_id", "list_order", "title", "name"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<base_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(base_dir, name))


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed feed documents, one row per fetched response."""
    return spark.read.schema(DOCUMENTS).parquet(table_path(base_dir, "docket_documents"))


def read_load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw load table read with its declared schema (no inference)."""
    return spark.read.schema(LOAD_SCHEMAS[name]).parquet(table_path(base_dir, name))
