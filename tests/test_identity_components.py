"""Case-row linking by connected components, against a brute-force union-find over all pairs."""

import hashlib
import os
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import types as T

from feedwright.operators.components import connected_components
from feedwright.plans.identity import case_identity_components, link_case_rows, linked_keys
from feedwright.sources.tables import read_load


def _n(value):
    return "" if value is None else unicodedata.normalize("NFC", value).strip().lower()


def brute_force(cases, charges):
    """Every pair tested against both rules, then union-find; the smallest fk_id names a set."""
    days = sorted({r["updated_at"].date() for r in cases})
    index = {d: i for i, d in enumerate(days)}
    sets = {}
    for c in charges:
        if c["code"] is not None:
            sets.setdefault(c["case_id"], set()).add(c["code"])
    info = []
    for r in cases:
        key = hashlib.md5("|".join([_n(r["name_last"]), _n(r["name_first"]), _n(r["base_code"])])
                          .encode()).hexdigest()
        info.append((r["fk_id"], key, _n(r["name_last"]), _n(r["base_code"]),
                     index[r["updated_at"].date()], frozenset(sets.get(r["fk_id"], ()))))
    parent = {i[0]: i[0] for i in info}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(info):
        for b in info[i + 1:]:
            same_key = a[1] == b[1]
            rule_b = (a[2] == b[2] and a[3] == b[3] and abs(a[4] - b[4]) <= 1 and a[5] and a[5] == b[5])
            if same_key or rule_b:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for fk, *_ in info:
        groups.setdefault(find(fk), []).append(fk)
    return {fk: min(members) for members in groups.values() for fk in members}


CASE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                            ["fk_id", "name_last", "name_first", "base_code"]]
                           + [T.StructField("updated_at", T.TimestampNTZType())])
CHARGE_SCHEMA = T.StructType([T.StructField("case_id", T.StringType()), T.StructField("code", T.StringType())])


def d(day):
    return datetime(2026, 4, day, 6, 0)


# Made-up names and bases, including a corrected first name, a gap of two pull days,
# a different charge set, a row with no charges, spacing and case variants, and NULLs.
CASES = [
    ("f01", "Smith", "Jon", "AAA", d(1)),
    ("f02", "Smith", "John", "AAA", d(2)),    # first name corrected, same charges, next day
    ("f03", " smith ", "John", "aaa", d(3)),  # same key as f02 after normalising
    ("f04", "Smith", "Jo", "AAA", d(6)),      # same charges but two pull days after f03
    ("f05", "Smith", "Jane", "AAA", d(2)),    # different charges
    ("f06", "Smith", "Jim", "AAA", d(1)),     # no charges at all
    ("f07", "Smith", "Jem", "AAA", d(2)),     # no charges either: empty sets never link
    ("f08", None, None, "BBB", d(1)),
    ("f09", None, "", "BBB", d(3)),           # same key as f08 (NULL and '' both give '')
    ("f10", "Doe", "Ann", "BBB", d(3)),
    ("f11", "Doe", "Anne", "BBB", d(6)),      # pull day 6 is adjacent to day 3: no day between
    ("f12", "Roe", "Al", "CCC", d(1)),
]
CHARGES = [
    ("f01", "A"), ("f01", "B"), ("f02", "B"), ("f02", "A"), ("f02", "A"), ("f03", "A"), ("f03", "B"),
    ("f04", "A"), ("f04", "B"), ("f05", "A"), ("f06", None), ("f10", "X"), ("f11", "X"), ("f12", "Z"),
]


def test_components_of_small_graphs(spark):
    edges = spark.createDataFrame([("e", "d"), ("d", "c"), ("x", "y"), ("b", "c"), ("q", "q")], "a string, b string")
    nodes = spark.createDataFrame([(n,) for n in "bcdexyqz"], "node string")
    got = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert got == {"b": "b", "c": "b", "d": "b", "e": "b", "x": "x", "y": "x", "q": "q", "z": "z"}


def test_long_chain_converges(spark):
    n = 300
    edges = spark.createDataFrame([(f"{i:04d}", f"{i + 1:04d}") for i in range(n - 1)], "a string, b string")
    nodes = spark.createDataFrame([(f"{i:04d}",) for i in range(n)], "node string")
    labels = {r.component for r in connected_components(edges, nodes).collect()}
    assert labels == {"0000"}


def test_hand_made_rows(spark):
    cases = spark.createDataFrame(CASES, CASE_SCHEMA)
    charges = spark.createDataFrame(CHARGES, CHARGE_SCHEMA)
    got = {r.fk_id: r.component_id for r in link_case_rows(cases, charges).collect()}
    want = brute_force([r.asDict() for r in cases.collect()], [r.asDict() for r in charges.collect()])
    assert got == want
    assert got["f04"] == "f01" and got["f03"] == "f01"
    assert got["f05"] == "f05" and got["f06"] == "f06" and got["f07"] == "f07"
    assert got["f09"] == "f08" and got["f11"] == "f10" and got["f12"] == "f12"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_against_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {r.fk_id: r.component_id for r in case_identity_components(spark, base).collect()}
    cases = [r.asDict() for r in read_load(spark, base, "case_loads").collect()]
    charges = [r.asDict() for r in read_load(spark, base, "case_charge_loads").select("case_id", "code").collect()]
    assert got == brute_force(cases, charges)


def test_only_keys_that_share_a_run_are_linked(spark):
    cases = spark.createDataFrame(CASES, CASE_SCHEMA)
    links = linked_keys(cases, spark.createDataFrame(CHARGES, CHARGE_SCHEMA)).collect()
    assert len(links) == 3  # Jon, John and Jo Smith, Ann and Anne Doe; however often their rows repeat
