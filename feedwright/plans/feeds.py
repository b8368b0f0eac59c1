"""Landed feed documents -> validation, quarantine and the five raw tables.

Flow per refresh::

    docket_documents --mapInArrow parse (once)--> parsed documents
        |-- content rules (per document, no shuffle) --+
        |-- repeat rule (window over narrow metadata) -+--> violations --> quarantine
        +-- valid documents --inline--> bases / charge codes / cases / case charges / personnel

Feed rules, checked in order; a later content rule only when the earlier ones pass:

* ``status``          the response status is not '200' (then only ``repeat`` is also checked);
* ``malformed``       the body is not well-formed XML;
* ``entity``          the body has a document type declaration;
* ``empty``           the root has no child (lookups) or no grandchild (cases);
* ``missing_element`` lookup rows lacking a required element (violations = such rows);
* ``repeat``          an earlier-landed document has the same feed, url and pull time.

A valid document has no violation.  All shredding reads the nested parse with higher-order
functions and ``inline``, so it stays in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions.keys import surrogate_key, uuid_text
from feedwright.session import store
from feedwright.sources.tables import read_documents
from feedwright.sources.xml_shred import shred_documents

# Required sub-elements of each lookup row, with the column each becomes, in column order.
BASE_ELEMENTS = [("base", "base"), ("baseName", "base_name"), ("stateAbbrev", "state_abv"),
                 ("stateLongName", "state"), ("basePhone", "phone_number")]
CHARGE_ELEMENTS = [("specCode", "code"), ("specArticle", "article"), ("specDefinition", "definition")]
LOOKUP_ELEMENTS = {"bases": BASE_ELEMENTS, "charges": CHARGE_ELEMENTS}

# Case attributes kept as raw case columns, in column order.
CASE_ATTRIBUTES = [
    ("rankAbbrv", "rank_abbrv"), ("rank", "rank_title"), ("rankOrder", "rank_order"),
    ("baseCode", "base_code"), ("nameFirst", "name_first"), ("nameLast", "name_last"),
    ("caseType", "case_type"), ("scheduledTrialStartDate", "scheduled_trial_start_date"),
    ("scheduledTrialEndDate", "scheduled_trial_end_date"), ("estimatedTrialDays", "estimated_trial_days"),
    ("tr140aUrl", "tr140a_url"), ("trialCompletionDate", "trial_completion_date"),
    ("verdict", "verdict"), ("forum", "forum"), ("sentence", "sentence"),
]
CASE_TAG = "caseInfo"
CASE_REQUIRED_ATTRIBUTE = "baseCode"

FEEDS = ["bases", "charges", "cases"]

RULE_ORDER = ["status", "malformed", "entity", "empty", "missing_element", "repeat"]

META = ["doc_id", "feed", "url", "pulled_at", "landed_at"]

# Output columns of each raw table, in published order.
RAW_COLUMNS = {
    "bases": ["base", "base_name", "state_abv", "state", "phone_number", "primary_key", "updated_at"],
    "charge_codes": ["code", "article", "definition", "primary_key", "updated_at"],
    "cases": ["fk_id"] + [c for _, c in CASE_ATTRIBUTES] + ["primary_key", "updated_at"],
    "case_charges": ["case_id", "code", "prefix", "primary_key", "updated_at"],
    "case_personnel": ["case_id", "list_order", "title", "name", "primary_key", "updated_at"],
}

# The load table that each raw table extends.
RAW_TO_LOAD = {
    "bases": "base_loads",
    "charge_codes": "charge_code_loads",
    "cases": "case_loads",
    "case_charges": "case_charge_loads",
    "case_personnel": "case_personnel_loads",
}


# ----------------------------------------------------------------------------- parsing and rules

def parse(docs: DataFrame) -> DataFrame:
    """Parse each document once (body dropped); see ``sources.xml_shred``.

    When the documents arrive in fewer partitions than the cluster has cores (a few large
    files), they are spread round-robin first so that parsing uses every core.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < cores:
        docs = docs.repartition(cores)
    return shred_documents(docs)


def _has_child(node: Column, tag: str) -> Column:
    return F.exists(node["children"], lambda c: c["tag"] == F.lit(tag))


def _missing_rows(feed_elements) -> Column:
    """Number of root children lacking any required element of the lookup feed."""
    def lacks(n):
        present = None
        for tag, _ in feed_elements:
            cond = _has_child(n, tag)
            present = cond if present is None else (present & cond)
        return ~present
    return F.size(F.filter(F.col("nodes"), lacks))


def _rule_flags():
    """Row-local hit flags and counts of the content rules, in rule order."""
    n_grandchildren = F.aggregate(F.col("nodes"), F.lit(0), lambda acc, n: acc + F.size(n["children"]))
    is_lookup = F.col("feed").isin(list(LOOKUP_ELEMENTS))
    empty = F.when(is_lookup, F.size("nodes") == 0).otherwise(n_grandchildren == 0)
    missing = (F.when(F.col("feed") == "bases", _missing_rows(BASE_ELEMENTS))
               .when(F.col("feed") == "charges", _missing_rows(CHARGE_ELEMENTS))
               .otherwise(F.lit(0)))
    ok200 = F.coalesce(F.col("status") == "200", F.lit(False))
    wf = ok200 & F.coalesce(F.col("well_formed"), F.lit(False))
    no_dtd = wf & ~F.col("has_doctype")
    nonempty = no_dtd & ~empty
    return [
        ("status", ~ok200, F.lit(1)),
        ("malformed", ok200 & ~wf, F.lit(1)),
        ("entity", wf & F.col("has_doctype"), F.lit(1)),
        ("empty", no_dtd & empty, F.lit(1)),
        ("missing_element", nonempty & (missing > 0), missing),
    ], nonempty & (missing == 0)


def content_ok(parsed: DataFrame) -> Column:
    """True when a parsed document breaks no content rule (row-local, no shuffle)."""
    return _rule_flags()[1]


def content_violations(parsed: DataFrame) -> DataFrame:
    """Per-document rule rows (all rules but ``repeat``): META + rule, violations."""
    flags, _ = _rule_flags()
    candidates = F.array(*[F.struct(F.lit(rule).alias("rule"), hit.alias("hit"), n.alias("n"))
                           for rule, hit, n in flags])
    return (parsed.select(*META, F.inline(candidates))
            .filter(F.coalesce(F.col("hit"), F.lit(False)))
            .select(*META, "rule", F.col("n").cast("bigint").alias("violations")))


def content_reasons() -> Column:
    """The content rules that a parsed document breaks, as a list of their names."""
    return F.filter(F.array(*(F.when(F.coalesce(hit, F.lit(False)), rule) for rule, hit, _ in _rule_flags()[0])), lambda rule: rule.isNotNull())


def repeat_violations(docs: DataFrame) -> DataFrame:
    """Documents with an earlier-landed copy (same feed, url, pulled_at): META + rule, violations.

    The window runs over the narrow metadata only; one (feed, url, pull) group holds the
    copies of one response, so no group grows with the feed.
    """
    w = Window.partitionBy("feed", "url", "pulled_at").orderBy("landed_at", "doc_id")
    return (docs.select(*META)
            .withColumn("_copy", F.row_number().over(w))
            .filter(F.col("_copy") > 1)
            .select(*META, F.lit("repeat").alias("rule"), F.lit(1).cast("bigint").alias("violations")))


def repeated_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every repeated copy.

    They are stored first.  Spark then knows when they are few enough to be broadcast, and doesn't
    shuffle the parsed documents to find them.
    """
    return store(repeat_violations(docs).select("doc_id"), "repeated-documents")


def violations(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """All rule rows, META + rule + violations."""
    return content_violations(parsed).unionByName(repeat_violations(docs))


def valid_documents(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed documents without any violation.

    Content rules are a row-local filter on the parse; only the (rare) repeated copies need
    the window over metadata.
    """
    return parsed.filter(content_ok(parsed)).join(repeated_ids(docs), "doc_id", "left_anti")


def quarantine_rows(viol: DataFrame) -> DataFrame:
    """One row per invalid document with its sorted distinct broken rules."""
    return (viol.groupBy(*META)
            .agg(F.array_sort(F.collect_set("rule")).alias("reasons"))
            .select(*META, "reasons"))


# ----------------------------------------------------------------------------- shredding

def _first_text(children: Column, tag: str) -> Column:
    """Text of the first child element with ``tag``; an empty element gives 'None'."""
    first = F.get(F.filter(children, lambda c: c["tag"] == F.lit(tag)), 0)
    return F.coalesce(first["text"], F.lit("None"))


def lookup_rows(valid: DataFrame, feed: str) -> DataFrame:
    """One row per root child of valid ``feed`` documents, fields as declared text.

    Carries ``doc_id``, ``position`` (of the row in its document) and ``updated_at``.
    """
    rows = (valid.filter(F.col("feed") == feed)
            .select("doc_id", "landed_at", F.col("pulled_at").alias("updated_at"), F.inline("nodes")))
    fields = [_first_text(F.col("children"), tag).alias(col) for tag, col in LOOKUP_ELEMENTS[feed]]
    return rows.select("doc_id", "landed_at", "position", *fields, "updated_at")


def bases_rows(valid: DataFrame) -> DataFrame:
    rows = lookup_rows(valid, "bases")
    return rows.withColumn("primary_key", surrogate_key("base", "base_name"))


def charge_code_rows(valid: DataFrame) -> DataFrame:
    """First row per code within each document, in document order."""
    rows = lookup_rows(valid, "charges")
    first = Window.partitionBy("doc_id", "code").orderBy("position")
    kept = rows.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1).drop("_n")
    return kept.withColumn("primary_key", surrogate_key("code", "article", "definition"))


def case_elements(valid: DataFrame) -> DataFrame:
    """Every grandchild of the root of valid case documents, with a run-stable ``fk_id``."""
    groups = (valid.filter(F.col("feed") == "cases")
              .select("doc_id", "pulled_at", "landed_at", F.inline("nodes"))
              .select("doc_id", "pulled_at", "landed_at",
                      F.col("position").alias("group_position"), F.col("tag").alias("group_tag"),
                      F.col("children").alias("_elements")))
    elements = groups.select("doc_id", "pulled_at", "landed_at", "group_position", "group_tag",
                             F.inline("_elements"))
    fk = uuid_text(F.md5(F.concat_ws(":", F.col("doc_id").cast("string"),
                                     F.col("group_position").cast("string"),
                                     F.col("position").cast("string"))))
    return elements.withColumn("fk_id", fk)


def _attr(name: str) -> Column:
    return F.try_element_at(F.col("attributes"), F.lit(name))


def case_rows(elements: DataFrame, keep_other_attributes: bool = False) -> DataFrame:
    """caseInfo elements that carry a baseCode (an empty value counts) as raw case rows."""
    cases = elements.filter((F.col("tag") == CASE_TAG)
                            & F.map_contains_key("attributes", F.lit(CASE_REQUIRED_ATTRIBUTE)))
    cols = [F.col("fk_id")] + [_attr(a).alias(c) for a, c in CASE_ATTRIBUTES]
    if keep_other_attributes:
        known = F.array(*[F.lit(a) for a, _ in CASE_ATTRIBUTES])
        others = F.map_filter("attributes", lambda k, v: ~F.array_contains(known, k))
        other_attrs = F.when(F.size(others) > 0, F.transform(
            F.array_sort(F.map_entries(others)),
            lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value"))))
        cols.append(other_attrs.alias("other_attrs"))
    return (cases.select(*cols, F.col("pulled_at").alias("updated_at"), "doc_id", "landed_at")
            .withColumn("primary_key", surrogate_key("fk_id")))


def child_rows(elements: DataFrame) -> DataFrame:
    """Children of every grandchild (whatever its tag), linked by the parent's ``fk_id``."""
    return elements.select("doc_id", "landed_at", F.col("pulled_at").alias("updated_at"),
                           F.col("fk_id").alias("case_id"), "group_position",
                           F.col("position").alias("parent_position"), F.inline("children"))


def case_charge_rows(children: DataFrame) -> DataFrame:
    """Children with a ``code`` attribute, even an empty one; tags are ignored."""
    ch = children.filter(F.map_contains_key("attributes", F.lit("code")))
    return (ch.select("case_id", _attr("code").alias("code"), _attr("prefix").alias("prefix"),
                      "updated_at", "doc_id", "landed_at")
            .withColumn("primary_key", surrogate_key("case_id", "code")))


def case_personnel_rows(children: DataFrame) -> DataFrame:
    """Children without a ``code`` attribute."""
    ch = children.filter(~F.map_contains_key("attributes", F.lit("code")))
    return (ch.select("case_id", _attr("order").alias("list_order"), _attr("title").alias("title"),
                      _attr("name").alias("name"), "updated_at", "doc_id", "landed_at")
            .withColumn("primary_key", surrogate_key("case_id", "list_order", "title", "name")))


def raw_tables(valid: DataFrame, keep_other_attributes: bool = False) -> dict[str, DataFrame]:
    """The five raw tables from valid parsed documents (with ``doc_id``/``landed_at`` lineage)."""
    elements = case_elements(valid)
    children = child_rows(elements)
    return {
        "bases": bases_rows(valid),
        "charge_codes": charge_code_rows(valid),
        "cases": case_rows(elements, keep_other_attributes),
        "case_charges": case_charge_rows(children),
        "case_personnel": case_personnel_rows(children),
    }


def published(name: str, df: DataFrame) -> DataFrame:
    return df.select(*RAW_COLUMNS[name])


# ----------------------------------------------------------------------------- jobs (spark, dir)

def _docs_and_parse(spark: SparkSession, base_dir: str):
    docs = read_documents(spark, base_dir)
    return docs, parse(docs)


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    docs, parsed = _docs_and_parse(spark, base_dir)
    return valid_documents(docs, parsed)


def stored_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid documents, parsed once and stored, for jobs that shred several tables from them."""
    return store(_valid(spark, base_dir), "parsed-documents")


def feed_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every broken feed rule per landed document; a clean document has no row."""
    docs, parsed = _docs_and_parse(spark, base_dir)
    return violations(docs, parsed).select("doc_id", "feed", "rule", "violations")


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid documents with their reasons, set aside so valid ones still load."""
    docs, parsed = _docs_and_parse(spark, base_dir)
    return quarantine_rows(violations(docs, parsed))


def bases_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw base rows from valid base documents."""
    return published("bases", bases_rows(_valid(spark, base_dir)))


def charge_codes_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw charge-code rows, first row per code within each document."""
    return published("charge_codes", charge_code_rows(_valid(spark, base_dir)))


def cases_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw case rows, one per caseInfo element with a base code."""
    return published("cases", case_rows(case_elements(_valid(spark, base_dir))))


def case_charges_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw case-charge rows: children that carry a code attribute."""
    return published("case_charges", case_charge_rows(child_rows(case_elements(_valid(spark, base_dir)))))


def case_personnel_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw court-personnel rows: children without a code attribute."""
    return published("case_personnel", case_personnel_rows(child_rows(case_elements(_valid(spark, base_dir)))))


def xml_attribute_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grandchild of the root of valid case documents with its tag, group and attributes."""
    el = case_elements(_valid(spark, base_dir))
    return el.select("doc_id", "group_position", "group_tag", "position", "tag", "attributes",
                     F.col("n_children").alias("n_children"))


def xml_child_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every child of each grandchild of the root of valid case documents."""
    ch = child_rows(case_elements(_valid(spark, base_dir)))
    return ch.select("doc_id", "group_position", "parent_position", "position", "tag", "attributes")


AUDIT_TABLES = ["bases", "charge_codes", "cases", "case_charges", "case_personnel"]


def audit_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns written per raw table and pull day."""
    parts = []
    for name in (n for n in AUDIT_TABLES if n in tables):
        cols = F.array(*[F.lit(c) for c in RAW_COLUMNS[name]])
        parts.append(tables[name].groupBy(F.to_date("updated_at").alias("pull_date"))
                     .agg(F.count(F.lit(1)).alias("num_rows"))
                     .select(F.lit(name).alias("table_name"), "pull_date", "num_rows", cols.alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the feed loads: rows and columns per raw table and pull day."""
    return audit_rows(raw_tables(stored_valid(spark, base_dir)))


PREVIEW_ROWS = 30


def preview(valid: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` rows, in document order, of the latest valid document of each lookup feed."""
    latest = (valid.filter(F.col("feed").isin("bases", "charges"))
              .groupBy("feed")
              .agg(F.max_by("doc_id", F.struct("pulled_at", -F.col("doc_id"))).alias("doc_id")))
    latest = F.broadcast(latest.select("doc_id"))  # at most one row per lookup feed
    bases = bases_rows(valid).select(F.lit("bases").alias("feed"), "doc_id", "position",
                                     F.col("base").alias("key_text"), "primary_key")
    codes = charge_code_rows(valid).select(F.lit("charges").alias("feed"), "doc_id", "position",
                                           F.col("code").alias("key_text"), "primary_key")
    rows = bases.unionByName(codes).join(latest, "doc_id", "left_semi")
    w = Window.partitionBy("feed").orderBy("position")
    return (rows.withColumn("ordinal", F.row_number().over(w))
            .filter(F.col("ordinal") <= n)
            .select("feed", F.col("ordinal").cast("int"), "doc_id", "key_text", "primary_key"))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 30 rows of the latest valid pull of each lookup feed."""
    return preview(stored_valid(spark, base_dir))
