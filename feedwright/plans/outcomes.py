"""How cases ended: sentences as amounts, their range per article, judges, and comparable cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.functions import sentences
from feedwright.operators.history import at_time, latest_pull
from feedwright.plans import warehouse as W
from feedwright.plans.model import concluded_examples
from feedwright.plans.reports import listed_people, with_case_key
from feedwright.session import store
from feedwright.sources.tables import read_load


def sentence_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months confined, days of labor and restriction, dollars, discharge and new grade per sentence."""
    cases = read_load(spark, base_dir, "case_loads").filter(F.col("sentence").isNotNull())
    return cases.select("fk_id", *sentences.sentence_terms("sentence"))


def concluded_cases(cases: DataFrame) -> DataFrame:
    """One row per case with a result: ``case_key, fk_id, case_type, verdict, sentence`` of its newest such row."""
    newest = F.struct((at_time("9999-12-31") - F.col("updated_at")).alias("age"), "fk_id")
    return (with_case_key(cases.filter(F.col("trial_completion_date").isNotNull())).groupBy("case_key")
            .agg(F.min_by(F.struct("fk_id", "case_type", "verdict", "sentence"), newest).alias("row"))
            .select("case_key", "row.*"))


def sentence_ranges_by_article(spark: SparkSession, base_dir: str) -> DataFrame:
    """What convictions under each article have brought, per case type.

    A case counts once under every article among its charges (NULL when a code has no current definition).
    """
    convicted = (concluded_cases(read_load(spark, base_dir, "case_loads"))
                 .filter(F.col("sentence").isNotNull() & ~F.col("verdict").isin("", "Not Guilty"))
                 .select("fk_id", "case_type", *sentences.sentence_terms("sentence")))
    articles = W.stg_charge_codes(spark, base_dir).select("code", "article").distinct()
    charged = (read_load(spark, base_dir, "case_charge_loads").select(F.col("case_id").alias("fk_id"), "code")
               .join(convicted.select("fk_id"), "fk_id", "left_semi")
               .join(articles, "code", "left").select("fk_id", "article").distinct())
    months = F.percentile("confinement_months", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (charged.join(convicted, "fk_id").groupBy("article", "case_type")
            .agg(F.count(F.lit(1)).alias("n_cases"), F.count("confinement_months").alias("n_confined"),
                 F.count("discharge").alias("n_discharged"), months.alias("months"))
            .select("article", "case_type", "n_cases", "n_confined", "n_discharged",
                    *(F.col("months")[i].alias(f"{name}_months") for i, name in enumerate(["p25", "median", "p75"]))))


def acquittals_by_judge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acquittals before each judge against those that the charges of the same cases suggest.

    A case is expected to end in acquittal as often as cases with its charge codes do on average.
    """
    examples = concluded_examples(read_load(spark, base_dir, "case_loads"), read_load(spark, base_dir, "case_charge_loads"))
    acquitted = F.col("label").cast("int")
    cases = store(examples.select("fk_id", F.array_remove("codes", "").alias("codes"), acquitted.alias("acquitted")), "concluded-cases")
    overall = cases.agg(F.avg("acquitted")).first()[0]
    codes = cases.select("fk_id", "acquitted", F.explode("codes").alias("code"))
    rates = codes.groupBy("code").agg(F.avg("acquitted").alias("rate"))
    expected = codes.join(rates, "code").groupBy("fk_id").agg(F.avg("rate").alias("expected"))

    judges = read_load(spark, base_dir, "case_personnel_loads").filter(F.lower("title").contains("judge"))
    named = listed_people(judges).select(F.col("case_id").alias("fk_id"), F.col("person").alias("judge"))
    heard = (named.join(cases.select("fk_id", "acquitted"), "fk_id").distinct().join(expected, "fk_id", "left")
             .withColumn("expected", F.coalesce("expected", F.lit(overall))))
    return (heard.groupBy("judge")
            .agg(F.count(F.lit(1)).alias("n_cases"), F.sum("acquitted").alias("n_acquitted"),
                 F.sum("expected").alias("expected_acquitted"))
            .withColumn("ratio", F.try_divide("n_acquitted", "expected_acquitted")))


# ----------------------------------------------------------------------------- comparable cases

PLACES = 5
MANY_CHARGES = 8  # up to so many charges, a case is found by each combination of them


def _combinations(codes: str) -> Column:
    """Every choice of one or more of the sorted ``codes``."""
    none = F.array(F.array().cast("array<string>"))
    every = F.aggregate(codes, none, lambda found, code: F.concat(found, F.transform(found, lambda some: F.concat(some, F.array(code)))))
    return F.filter(every, lambda some: F.size(some) > 0)


def _first(rows: DataFrame, n: int, groups: list[str], *order) -> DataFrame:
    """The first ``n`` rows of each group; Spark drops the others before it shuffles."""
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("place", place).filter(F.col("place") <= n)


def most_similar(wanted: DataFrame, cases: DataFrame, n: int) -> DataFrame:
    """The ``n`` cases most similar to each of the distinct ``wanted`` rows (``codes, case_type``).

    Similar cases share charges, so ``cases`` (``case_key, codes, case_type``) are filed under every
    combination of their charges.  Of those filed under one combination that also agree in type and
    number of charges, only the ``n`` smallest keys can matter: all are at least as similar.  So no
    charge, however common, brings all its cases together.  Cases with very many charges have too
    many combinations; they are compared one by one with those that share a charge.

    Neither side is ever broadcast: the combinations take many times the room that the size of the
    stored cases suggests.
    """
    few = F.size("codes") <= MANY_CHARGES
    filed = cases.filter(few).select("case_key", F.col("case_type").alias("other_type"), F.size("codes").alias("n_codes"),
                                     F.explode(_combinations("codes")).alias("shared"))
    filed = _first(filed, n, ["shared", "other_type", "n_codes"], "case_key").drop("place")
    n_shared = F.size("shared")
    found = (wanted.filter(few).withColumn("shared", F.explode(_combinations("codes"))).hint("merge").join(filed, "shared")
             .select("codes", "case_type", "case_key", "other_type",
                     (n_shared / (F.size("codes") + F.col("n_codes") - n_shared)).alias("similarity")))

    def one_by_one(some: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select("case_key", F.col("case_type").alias("other_type"), F.col("codes").alias("other_codes"))
        pairs = (some.withColumn("code", F.explode("codes")).hint("merge").join(others.withColumn("code", F.explode("other_codes")), "code")
                 .filter(F.col("code") == F.array_min(F.array_intersect("codes", "other_codes"))))
        alike = F.size(F.array_intersect("codes", "other_codes")) / F.size(F.array_union("codes", "other_codes"))
        return pairs.select("codes", "case_type", "case_key", "other_type", alike.alias("similarity"))

    found = (found.unionByName(one_by_one(wanted.filter(~few), cases))
             .unionByName(one_by_one(wanted.filter(few), cases.filter(~few)))
             .groupBy("codes", "case_type", "case_key", "other_type").agg(F.max("similarity").alias("similarity"))
             .withColumn("other_kind", ~F.col("case_type").eqNullSafe(F.col("other_type"))))
    return _first(found, n, ["codes", "case_type"], F.desc("similarity"), "other_kind", "case_key").drop("place", "other_type")


def comparable(open_cases: DataFrame, concluded: DataFrame) -> DataFrame:
    """The five concluded cases with the most similar charges for each open case.

    ``open_cases`` holds ``fk_id, case_key, case_type, codes`` and ``concluded`` ``case_key, case_type,
    codes, verdict, sentence``, with sorted distinct codes.  Open cases with equal charges and type
    are looked up once, with one case to spare, as a case isn't compared with itself.
    """
    found = most_similar(open_cases.select("codes", "case_type").distinct(), concluded.select("case_key", "case_type", "codes"), PLACES + 1)
    o, f = open_cases.alias("o"), found.alias("f")
    pairs = o.hint("merge").join(f, (F.col("o.codes") == F.col("f.codes")) & F.col("o.case_type").eqNullSafe(F.col("f.case_type"))
                   & (F.col("o.case_key") != F.col("f.case_key"))).select("o.fk_id", "f.case_key", "f.similarity", "f.other_kind")
    return (_first(pairs, PLACES, ["fk_id"], F.desc("similarity"), "other_kind", "case_key")
            .hint("merge").join(concluded.select("case_key", "verdict", "sentence"), "case_key")
            .select("fk_id", "place", F.col("case_key").alias("similar_case"), "similarity", "verdict", "sentence"))


def comparable_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every open case at the latest pull, the concluded cases with the most similar charges."""
    cases = read_load(spark, base_dir, "case_loads")
    codes = (read_load(spark, base_dir, "case_charge_loads").filter(F.col("code") != "")
             .groupBy(F.col("case_id").alias("fk_id")).agg(F.array_sort(F.collect_set("code")).alias("codes")))
    still_open = with_case_key(latest_pull(cases).filter(F.col("trial_completion_date").isNull())).select("fk_id", "case_key", "case_type")
    return comparable(still_open.join(codes, "fk_id"), store(concluded_cases(cases).join(codes, "fk_id"), "concluded-cases"))
