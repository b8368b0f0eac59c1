"""Reports on cases over time equal their reference SQL; raw tables hold whole pulls only."""

import hashlib
import os
import unicodedata

import pytest

from feedwright.plans import case_reports as C
from feedwright.plans import feeds as FD
from feedwright.plans.sql import statement
from feedwright.sources.tables import read_documents, read_load
from tests.oracle import assert_same, duck

QUERIES = {
    "case_versions": C.case_versions,
    "caseload_by_personnel_pull": C.caseload_by_personnel_pull,
    "personnel_double_bookings": C.personnel_double_bookings,
    "time_to_outcome": C.time_to_outcome,
    "trial_length_accuracy": C.trial_length_accuracy,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf0001, name):
    assert_same(QUERIES[name](spark, sf0001), duck(sf0001), statement(name))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_register_lists_every_case_once(spark, data_root, tables):
    base_dir = os.path.join(data_root, tables)

    def rows(load, landed):
        return [*read_load(spark, base_dir, load).collect(), *landed(spark, base_dir).collect()]

    codes, names, cases = {}, {}, {}
    for r in rows("case_charge_loads", FD.case_charges_feed_load):
        codes.setdefault(r.case_id, set()).add(r.code)
    for r in rows("base_loads", FD.bases_feed_load):
        names.setdefault(r.updated_at.date(), {}).setdefault(r.base, set()).add(r.base_name)
    for r in rows("case_loads", FD.cases_feed_load):
        parts = [unicodedata.normalize("NFC", v or "").strip().lower() for v in (r.name_last, r.name_first, r.base_code)]
        cases.setdefault(hashlib.md5("|".join(parts).encode()).hexdigest(), []).append(r)
    last_day = max(r.updated_at for some in cases.values() for r in some).date()
    want = {}
    for key, some in cases.items():
        days = [r.updated_at.date() for r in some]
        done = [r for r in some if r.trial_completion_date is not None]
        newest = max(r.updated_at for r in done or some)
        values = [[r.base_code, r.case_type, r.trial_completion_date, r.verdict, r.forum, r.sentence,
                   sorted(codes.get(r.fk_id, set()) - {None})] for r in done or some if r.updated_at == newest]
        first = min(values, key=lambda v: [(x is not None, x or "") for x in v[:-1]] + [(True, v[-1])])
        base_day = max((d for d in names if d <= newest.date()), default=None)
        want[key] = ("concluded" if done else "open" if max(days) == last_day else "removed", min(days), max(days),
                     first[0], sorted(names.get(base_day, {}).get(first[0], set()) - {None}), *first[1:])
    register = C.case_register(spark, base_dir)
    got = [tuple(r) for r in register.collect()]
    assert len(got) == len(want) and {r[0]: r[1:] for r in got} == want
    assert {r[1] for r in got} >= {"concluded", "open"}
    assert spark.table("case_register").count() == len(got)
