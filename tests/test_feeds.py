"""Feed validation and shredding against a brute-force ElementTree reading of the same documents."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedwright.plans import feeds as FD
from tests import feed_reference as ref
from tests.oracle import _norm, rows_of


def _docs(base_dir):
    return pq.read_table(os.path.join(base_dir, "docket_documents.parquet")).to_pylist()


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _spark(df):
    return rows_of(df.toPandas())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, data_root):
    base_dir = os.path.join(data_root, request.param)
    return base_dir, _docs(base_dir)


def test_rules(spark, landed):
    base_dir, docs = landed
    assert _spark(FD.feed_contract_check(spark, base_dir)) == _sorted(ref.violations(docs))


def test_quarantine_lists_each_invalid_document_once(spark, landed):
    base_dir, docs = landed
    rows = FD.feed_quarantine(spark, base_dir).collect()
    expected = {}
    for doc_id, _, rule, _ in ref.violations(docs):
        expected.setdefault(doc_id, set()).add(rule)
    assert {r.doc_id: r.reasons for r in rows} == {k: sorted(v) for k, v in expected.items()}


def test_bases(spark, landed):
    base_dir, docs = landed
    assert _spark(FD.bases_feed_load(spark, base_dir)) == _sorted(ref.bases(docs))


def test_charge_codes(spark, landed):
    base_dir, docs = landed
    out = FD.charge_codes_feed_load(spark, base_dir)
    assert _spark(out) == _sorted(ref.charge_codes(docs))
    assert out.groupBy("code", "updated_at").count().filter("count > 1").count() == 0


def test_case_tables(spark, landed):
    base_dir, docs = landed
    expected = ref.case_tables(docs)
    assert _spark(FD.cases_feed_load(spark, base_dir)) == _sorted(expected["cases"])
    assert _spark(FD.case_charges_feed_load(spark, base_dir)) == _sorted(expected["case_charges"])
    assert _spark(FD.case_personnel_feed_load(spark, base_dir)) == _sorted(expected["case_personnel"])


def test_xml_records(spark, landed):
    base_dir, docs = landed
    expected = ref.case_tables(docs)
    assert _spark(FD.xml_attribute_records(spark, base_dir)) == _sorted(expected["parents"])
    assert _spark(FD.xml_child_records(spark, base_dir)) == _sorted(expected["children"])


def test_every_child_routed_once(spark, landed):
    base_dir, docs = landed
    n_children = FD.xml_child_records(spark, base_dir).count()
    n_routed = FD.case_charges_feed_load(spark, base_dir).count() + FD.case_personnel_feed_load(spark, base_dir).count()
    assert n_children == n_routed


def test_load_audit_counts(spark, landed):
    base_dir, docs = landed
    audit = {(r.table_name, r.pull_date): r.num_rows for r in FD.load_audit(spark, base_dir).collect()}
    expected = {}
    for d in ref.bases(docs):
        k = ("bases", d[-1].date())
        expected[k] = expected.get(k, 0) + 1
    assert {k: v for k, v in audit.items() if k[0] == "bases"} == expected


def test_preview_takes_latest_valid_document(spark, landed):
    base_dir, docs = landed
    rows = FD.preview_rows(spark, base_dir).collect()
    good = ref.valid(docs)
    for feed, key_fn in (("bases", ref.bases), ("charges", ref.charge_codes)):
        mine = sorted((r for r in rows if r.feed == feed), key=lambda r: r.ordinal)
        latest = max((d for d in good if d["feed"] == feed), key=lambda d: (d["pulled_at"], -d["doc_id"]))
        expected = key_fn([latest])[:30]
        assert [r.ordinal for r in mine] == list(range(1, len(expected) + 1))
        assert [(r.key_text, r.primary_key) for r in mine] == [(e[0], e[-2]) for e in expected]
        assert {r.doc_id for r in mine} == {latest["doc_id"]}


# --------------------------------------------------------------------------- hand-made documents
# Every document below is made up for the test.

BASES = """<?xml version="1.0"?>
<bases>
  <row><base>007</base><baseName>Alpha Field</baseName><stateAbbrev>CO</stateAbbrev><stateLongName>Colorado</stateLongName><basePhone>555-0100</basePhone></row>
  <row><base>B2</base><baseName>Bravo Field</baseName><stateAbbrev/><stateLongName/><basePhone/></row>
  <row><base>B2</base><baseName>Bravo Annex</baseName><baseName>Second Name</baseName><stateAbbrev>TX</stateAbbrev><stateLongName>Texas &amp; Co</stateLongName><basePhone> 555-0102 </basePhone></row>
</bases>"""

CHARGES = """<charges>
  <row><specCode>C1</specCode><specArticle>120b</specArticle><specDefinition>First offence</specDefinition></row>
  <row><specCode>C1</specCode><specArticle>999</specArticle><specDefinition>Later duplicate</specDefinition></row>
  <row><specCode>C2</specCode><specArticle>112a(2)</specArticle><specDefinition>Second &quot;offence&quot;</specDefinition></row>
</charges>"""

CASES = """<docket>
  <pending>
    <caseInfo nameLast="One" baseCode="007" rankAbbrv="SrA" estimatedTrialDays=" 3 ">
      <charge code="C1"/><charge code="C1" prefix="Attempt"/><person order="1" title="Judge:"/>
    </caseInfo>
    <caseInfo nameLast="Two" baseCode="" rankAbbrv="Capt"/>
    <notice text="not a case"><charge code="C9"/></notice>
  </pending>
  <results>
    <caseInfo nameLast="Six" rankAbbrv="AB"><charge code=""/><other/></caseInfo>
  </results>
</docket>"""

ENTITY = """<?xml version="1.0"?>
<!DOCTYPE charges [<!ENTITY org "Office">]>
<charges><row><specCode>&org;</specCode><specArticle>1</specArticle><specDefinition>x</specDefinition></row></charges>"""

MISSING = """<bases><row><base>1</base><baseName>n</baseName></row><row><base>2</base></row></bases>"""


def _write_docs(path, rows):
    t = dt.datetime(2026, 5, 1, 6, 0, 0)
    cols = {k: [] for k in ["doc_id", "feed", "url", "pulled_at", "landed_at", "status", "elapsed_s", "n_bytes", "body"]}
    for i, (feed, status, body, pulled_minutes, landed_minutes) in enumerate(rows):
        cols["doc_id"].append(i + 1)
        cols["feed"].append(feed)
        cols["url"].append(f"https://feed.example.invalid/{feed}.xml")
        cols["pulled_at"].append(t + dt.timedelta(minutes=pulled_minutes))
        cols["landed_at"].append(t + dt.timedelta(minutes=landed_minutes))
        cols["status"].append(status)
        cols["elapsed_s"].append(1.0)
        cols["n_bytes"].append(len(body.encode()))
        cols["body"].append(body)
    schema = pa.schema([("doc_id", pa.int64()), ("feed", pa.string()), ("url", pa.string()),
                        ("pulled_at", pa.timestamp("us")), ("landed_at", pa.timestamp("us")),
                        ("status", pa.string()), ("elapsed_s", pa.float64()), ("n_bytes", pa.int64()),
                        ("body", pa.string())])
    os.makedirs(path, exist_ok=True)
    pq.write_table(pa.table(cols, schema=schema), os.path.join(path, "docket_documents.parquet"))


@pytest.fixture(scope="module")
def handmade(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("handmade"))
    _write_docs(path, [
        ("bases", "200", BASES, 0, 1),
        ("charges", "200", CHARGES, 0, 1),
        ("cases", "200", CASES, 0, 1),
        ("charges", "503", "<html>busy</html>", 10, 11),
        ("charges", "200", ENTITY, 20, 21),
        ("bases", "200", MISSING, 30, 31),
        ("bases", "200", "<bases/>", 40, 41),
        ("cases", "200", CASES[:-20], 50, 51),
        ("cases", "200", CASES, 0, 90),
    ])
    return path


def test_handmade_rules(spark, handmade):
    got = sorted((r.doc_id, r.rule, r.violations) for r in FD.feed_contract_check(spark, handmade).collect())
    assert got == [(4, "status", 1), (5, "entity", 1), (6, "missing_element", 2), (7, "empty", 1),
                   (8, "malformed", 1), (9, "repeat", 1)]


def test_handmade_bases(spark, handmade):
    rows = sorted(tuple(r[:5]) for r in FD.bases_feed_load(spark, handmade).collect())
    assert rows == sorted([("007", "Alpha Field", "CO", "Colorado", "555-0100"),
                           ("B2", "Bravo Field", "None", "None", "None"),
                           ("B2", "Bravo Annex", "TX", "Texas & Co", " 555-0102 ")])
    keys = {r.base_name: r.primary_key for r in FD.bases_feed_load(spark, handmade).collect()}
    assert keys["Alpha Field"] == "e9dd9ea0d215ac23004457e034eb3734"
    assert keys["Bravo Annex"] == "f47f6de7696ab034da663344947ddebd"


def test_handmade_charge_codes_keep_first(spark, handmade):
    rows = {r.code: (r.article, r.definition, r.primary_key) for r in FD.charge_codes_feed_load(spark, handmade).collect()}
    assert rows == {"C1": ("120b", "First offence", "bdbda6ce72108add4055035929e3c7d6"),
                    "C2": ("112a(2)", 'Second "offence"', ref.key("C2", "112a(2)", 'Second "offence"'))}


def test_handmade_cases_and_children(spark, handmade):
    cases = FD.cases_feed_load(spark, handmade).collect()
    assert sorted(r.name_last for r in cases) == ["One", "Two"]
    one = next(r for r in cases if r.name_last == "One")
    assert one.estimated_trial_days == " 3 " and one.rank_title is None
    two = next(r for r in cases if r.name_last == "Two")
    assert two.base_code == ""
    charges = FD.case_charges_feed_load(spark, handmade).collect()
    # Children of dropped parents (a notice, a case without a base code) are kept.
    assert sorted(((r.code, r.prefix) for r in charges), key=repr) == \
        [("", None), ("C1", "Attempt"), ("C1", None), ("C9", None)]
    assert len({r.primary_key for r in charges if r.code == "C1"}) == 1
    assert {r.case_id for r in charges if r.code == "C1"} == {one.fk_id}
    personnel = FD.case_personnel_feed_load(spark, handmade).collect()
    assert sorted(((r.list_order, r.title, r.name) for r in personnel), key=repr) == \
        [("1", "Judge:", None), (None, None, None)]
    judge = next(r for r in personnel if r.title == "Judge:")
    assert judge.primary_key == ref.key(one.fk_id, "1", "Judge:", None)


def test_fk_id_stable_across_runs(spark, handmade):
    a = sorted(r.fk_id for r in FD.cases_feed_load(spark, handmade).collect())
    b = sorted(r.fk_id for r in FD.cases_feed_load(spark, handmade).collect())
    assert a == b and len(set(a)) == len(a)


def test_valid_documents_are_found_without_shuffling_them(spark, sf0001):
    docs = FD.read_documents(spark, sf0001)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4096")  # less than the documents' size, more than that of the few repeated ids
    try:
        plan = FD.valid_documents(docs, FD.shred_documents(docs))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
