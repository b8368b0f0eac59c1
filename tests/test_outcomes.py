"""Reports on how cases ended equal their reference SQL, and sentence texts give the right amounts."""

import pytest

from feedwright.functions import sentences
from feedwright.plans import outcomes as O

QUERIES = {
    "sentence_terms": O.sentence_terms,
    "sentence_ranges_by_article": O.sentence_ranges_by_article,
    "acquittals_by_judge": O.acquittals_by_judge,
    "comparable_cases": O.comparable_cases,
}


# Made-up sentences: months, labor, restriction, forfeited, fined, discharge, grade.
SENTENCES = {
    "Confinement for 2 years, confinement  for 1 month": (25, None, None, None, None, None, None),
    "hard labor without confinement for 3 months": (None, None, None, None, None, None, None),
    "Hard labor for 5 days; hard labor without confinement for 1 day": (None, 6, None, None, None, None, None),
    "hard labor, restriction to base for 1,000 days": (None, None, 1000, None, None, None, None),
    "Forfeiture of $1,200 pay per month for 3 months, fine of $1,000,000": (None, None, None, 3600, 1000000, None, None),
    "Fine of $700, 30 days": (None, None, None, None, 700, None, None),
    "BCD, DD, RED TO E‑3": (None, None, None, None, None, "bad-conduct", "E-3"),
    "Bad–Conduct Discharge": (None, None, None, None, None, "bad-conduct", None),
    "Charges dismissed, added": (None, None, None, None, None, None, None),
    "Dismissal (DIS), preconfinement for 3 months": (None, None, None, None, None, "dismissal", None),
    "fine of $99999999999999999999": (None, None, None, None, None, None, None),
    "": (None, None, None, None, None, None, None),
}


def test_amounts_in_sentences(spark):
    rows = spark.createDataFrame([(text,) for text in SENTENCES], "sentence string")
    got = rows.select("sentence", *sentences.sentence_terms("sentence")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == SENTENCES


def test_comparable_cases_with_many_charges(spark):
    few, many = ["a", "b"], [f"c{i:02}" for i in range(12)]
    open_cases = spark.createDataFrame([("f1", "k1", None, sorted(few + many)), ("f2", "k2", "x", few)],
                                       "fk_id string, case_key string, case_type string, codes array<string>")
    concluded = spark.createDataFrame(
        [("k1", None, few, "v", "s"), ("k3", "x", many, "v", None), ("k4", None, ["a"], None, "s"),
         ("k5", "x", sorted(["a", *many]), "v", "s"), ("k6", "x", ["a"], "v", "s")],
        "case_key string, case_type string, codes array<string>, verdict string, sentence string")
    got = [tuple(r)[:4] for r in O.comparable(open_cases, concluded).orderBy("fk_id", "place").collect()]
    assert got == [("f1", 1, "k5", 13 / 14), ("f1", 2, "k3", 12 / 14), ("f1", 3, "k4", 1 / 14), ("f1", 4, "k6", 1 / 14),
                   ("f2", 1, "k1", 1.0), ("f2", 2, "k6", 0.5), ("f2", 3, "k4", 0.5), ("f2", 4, "k5", 1 / 14)]


def test_cases_filed_by_charges_are_not_broadcast(spark, capsys):
    cases = spark.createDataFrame([("k1", "x", ["a", "b"])], "case_key string, case_type string, codes array<string>")
    O.most_similar(cases.select("codes", "case_type"), cases, 5).explain()
    assert "Broadcast" not in capsys.readouterr().out
