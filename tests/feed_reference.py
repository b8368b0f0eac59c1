"""A plain-Python reading of the feed rules with ElementTree, used as the brute-force reference."""

from __future__ import annotations

import hashlib
import re
import xml.etree.ElementTree as ET

BASE_FIELDS = [("base", "base"), ("baseName", "base_name"), ("stateAbbrev", "state_abv"),
               ("stateLongName", "state"), ("basePhone", "phone_number")]
CHARGE_FIELDS = [("specCode", "code"), ("specArticle", "article"), ("specDefinition", "definition")]
CASE_ATTRS = ["rankAbbrv", "rank", "rankOrder", "baseCode", "nameFirst", "nameLast", "caseType",
              "scheduledTrialStartDate", "scheduledTrialEndDate", "estimatedTrialDays", "tr140aUrl",
              "trialCompletionDate", "verdict", "forum", "sentence"]


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def key(*values) -> str:
    return md5("".join("None" if v is None else str(v) for v in reversed(values)))


def fk(doc_id, group, pos) -> str:
    h = md5(f"{doc_id}:{group}:{pos}")
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


def parse(body):
    try:
        return ET.fromstring(body)
    except ET.ParseError:
        return None


def rules(doc: dict) -> list[tuple[str, int]]:
    """Content rules of one document (repeat excluded)."""
    if doc["status"] != "200":
        return [("status", 1)]
    root = parse(doc["body"])
    if root is None:
        return [("malformed", 1)]
    if re.search(r"<!DOCTYPE", doc["body"].split("<" + root.tag, 1)[0]):
        return [("entity", 1)]
    feed = doc["feed"]
    children = list(root)
    if feed in ("bases", "charges"):
        if not children:
            return [("empty", 1)]
        fields = BASE_FIELDS if feed == "bases" else CHARGE_FIELDS
        missing = sum(1 for row in children if any(row.find(tag) is None for tag, _ in fields))
        return [("missing_element", missing)] if missing else []
    if not any(len(list(g)) for g in children):
        return [("empty", 1)]
    return []


def violations(docs: list[dict]) -> list[tuple]:
    out = []
    for d in docs:
        for rule, n in rules(d):
            out.append((d["doc_id"], d["feed"], rule, n))
    seen = {}
    for d in sorted(docs, key=lambda d: (d["landed_at"], d["doc_id"])):
        k = (d["feed"], d["url"], d["pulled_at"])
        if k in seen:
            out.append((d["doc_id"], d["feed"], "repeat", 1))
        seen.setdefault(k, d["doc_id"])
    return out


def valid(docs: list[dict]) -> list[dict]:
    bad = {v[0] for v in violations(docs)}
    return [d for d in docs if d["doc_id"] not in bad]


def _text(row, tag):
    el = row.find(tag)
    return "None" if el.text is None else el.text


def bases(docs):
    out = []
    for d in valid(docs):
        if d["feed"] != "bases":
            continue
        for row in parse(d["body"]):
            vals = [_text(row, tag) for tag, _ in BASE_FIELDS]
            out.append(tuple(vals) + (key(vals[0], vals[1]), d["pulled_at"]))
    return out


def charge_codes(docs):
    out = []
    for d in valid(docs):
        if d["feed"] != "charges":
            continue
        seen = set()
        for row in parse(d["body"]):
            vals = [_text(row, tag) for tag, _ in CHARGE_FIELDS]
            if vals[0] in seen:
                continue
            seen.add(vals[0])
            out.append(tuple(vals) + (key(*vals), d["pulled_at"]))
    return out


def case_tables(docs):
    cases, charges, personnel, parents, children = [], [], [], [], []
    for d in valid(docs):
        if d["feed"] != "cases":
            continue
        for g, group in enumerate(parse(d["body"])):
            for p, el in enumerate(group):
                cid = fk(d["doc_id"], g, p)
                parents.append((d["doc_id"], g, group.tag, p, el.tag, tuple(sorted(el.attrib.items())), len(el)))
                if el.tag == "caseInfo" and "baseCode" in el.attrib:
                    cases.append((cid,) + tuple(el.attrib.get(a) for a in CASE_ATTRS) + (md5(cid), d["pulled_at"]))
                for c, child in enumerate(el):
                    children.append((d["doc_id"], g, p, c, child.tag, tuple(sorted(child.attrib.items()))))
                    a = child.attrib
                    if "code" in a:
                        charges.append((cid, a["code"], a.get("prefix"), key(cid, a["code"]), d["pulled_at"]))
                    else:
                        personnel.append((cid, a.get("order"), a.get("title"), a.get("name"),
                                          key(cid, a.get("order"), a.get("title"), a.get("name")), d["pulled_at"]))
    return {"cases": cases, "case_charges": charges, "case_personnel": personnel,
            "parents": parents, "children": children}
