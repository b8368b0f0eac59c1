"""Corpus operators against brute force and exact round trips, on small tables with odd rows.

All texts are made up for these tests.
"""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwright.llm import (chat, contamination, exact_copies, licenses, main_text, near_copies, packing, pseudonyms,
                            quality, sharding)

SCHEMA = "doc_id long, text string, source string, size string, matches string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["river", "stone", "Zug", "été", "a", "of", "42", "niño", "x-ray", "THE"]
    rows = [" ".join(draw.choices(words, k=draw.choice([1, 4, 30, 400]))) for _ in range(60)]
    return [*rows, *rows[:8], rows[0], None, "", " \n ", "a b c d e " * 9000, "The <|ENDOFTEXT|> End<|endoftext|>THE"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "hot" if i % 3 else None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_matches(text, items, window):
    found, hit = set(), set()
    words = contamination.words_of(text)
    for item, other in items:
        own = contamination.words_of(other)
        size = min(window, len(own))
        grams = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(item)
    return hit, found


def test_automaton_finds_what_brute_force_finds():
    draw = random.Random(3)
    for _ in range(300):
        def text(n):
            return " ".join(draw.choices("abc", k=draw.randrange(n)))

        items, doc = [(str(i), text(12)) for i in range(6)], text(40)
        spans, found = contamination.ItemAutomaton(items, 4).matches(contamination.words_of(doc))
        hit, expected = brute_matches(doc, items, 4)
        assert {i for a, b in spans for i in range(a, b)} == hit and found == expected


def test_leaks_are_cut_out_whatever_the_blocks(spark, documents, nothing):
    items = [("1", "one two three four five"), ("2", "Six!"), (None, "seven eight"), ("3", None), ("3", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame([(1, "Oh, ONE two-three four five; no six."), (2, None), (3, "clean")], "doc_id long, text string")
    for block in (1, 1000):
        found = contamination.with_matches(docs, benchmark, block_words=block)
        rows = found.select("doc_id", contamination.n_hit().alias("hit"), "matches.items",
                            contamination.without_leaks().alias("text")).orderBy("doc_id").collect()
        assert [tuple(r) for r in rows] == [(1, 6, ["1", "2"], "Oh, ; no ."), (2, 0, [], None), (3, 0, [], "clean")]
    assert contamination.with_matches(nothing, benchmark).count() == 0
    assert contamination.with_matches(documents, benchmark.limit(0)).filter(contamination.contaminated()).count() == 0


@pytest.mark.parametrize("block", [7, 32_768])
def test_exact_copies(documents, texts, block):
    rows = exact_copies.with_keepers(documents, block_bytes=block).collect()
    same = {}
    for i, t in enumerate(texts):
        same.setdefault(t or "", []).append(i)
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows} == {
        (i, max(g), len(g), i == max(g)) for g in same.values() for i in g}


def test_names_survive_colliding_tags(documents):
    def weak(block, seed):
        return exact_copies._block_tag(block if seed else F.length(block), seed)

    names = exact_copies.text_names(documents, tag=weak).groupBy("text_sha256").agg(F.count_distinct("level", "name").alias("n"))
    assert names.filter("n > 1").count() == 0


def test_repeated_rows_leave_one(documents, nothing, texts):
    kept = exact_copies.drop_copies(documents.unionByName(documents))
    assert kept.columns == documents.columns and kept.count() == len({t or "" for t in texts})
    assert exact_copies.drop_copies(nothing).count() == 0


def test_documents_without_id_stay(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(None, "a text of its own"), (None, long), (None, long), (None, f"{long} more"), (None, "named twice"), (7, "named twice"), (8, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = exact_copies.drop_copies(docs)
    assert sorted(map(tuple, exact.collect()), key=str) == sorted(
        [(None, "a text of its own"), (None, long), (None, f"{long} more"), (7, "named twice"), (8, "x y z")], key=str)
    for given in (docs, exact):
        near = [tuple(r) for r in near_copies.drop_near_copies(given).collect()]
        assert len(near) == 4 and {(None, "a text of its own"), (7, "named twice"), (8, "x y z")} < set(near)


def test_gray_index_connects_like_brute_force():
    draw = np.random.default_rng(7)
    flips = np.uint64(1) << draw.integers(0, 64, (3, 900)).astype(np.uint64)
    prints = np.unique(draw.integers(0, 1 << 63, 40).astype(np.uint64)[draw.integers(0, 40, 900)] ^ flips[0] ^ flips[1] ^ flips[2])
    prints = prints[np.argsort(near_copies.gray_rank(prints))]
    root = near_copies.GrayIndex(prints, np.zeros(len(prints), int), 3).connect()
    near, label = np.bitwise_count(prints[:, None] ^ prints) <= 3, np.arange(len(prints))
    while (lower := np.array([label[m].min() for m in near])).tolist() != label.tolist():
        label = lower
    assert len(set(zip(label, root, strict=True))) == len(set(label)) == len(set(root))


def test_near_groups(documents, nothing, texts):
    rows = {r["doc_id"]: r for r in near_copies.near_groups(documents).collect()}
    prints = np.array([near_copies.fingerprint(t) for t in texts], np.uint64)
    label = np.arange(len(texts))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    while (lower := np.array([label[m].min() for m in near])).tolist() != label.tolist():
        label = lower
    assert [rows[i]["component_id"] for i in range(len(texts))] == label.tolist()
    assert [int(rows[i]["fingerprint"], 16) for i in range(len(texts))] == prints.tolist()
    assert near_copies.near_groups(nothing).count() == 0


@pytest.mark.parametrize("size", [1, 7, 50, 1000])
def test_buckets_are_never_divided(size):
    rows = pd.DataFrame({"print": range(300), "mask": [i // 90 for i in range(300)], "value": [i // 13 for i in range(300)]})
    parts = list(near_copies.whole_buckets((rows.iloc[i:i + 20] for i in range(0, 300, 20)), size))
    assert pd.concat(parts).equals(rows)
    buckets = [set(zip(part["mask"], part["value"], strict=True)) for part in parts]
    assert sum(map(len, buckets)) == len(set.union(*buckets)) and all(len(part) < size + 40 for part in parts)


def test_pseudonyms_need_a_key(spark, sf0001):
    with pytest.raises(ValueError, match="pseudonymKey"):
        pseudonyms.pseudonymised_documents(spark, sf0001)


def test_packing_keeps_every_token_once(documents, nothing, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(documents, path, length=256, piece_tokens=64, shares={"hot": 3.0}).cache()
    rows = sorted(packed.collect(), key=lambda r: (r["doc_id"], r["start"]))
    own = {}
    for r in rows:
        ids = own.setdefault(r["doc_id"], [])
        assert r["start"] == len(ids)
        ids += np.frombuffer(r["ids"], "<u2").tolist()
    assert own == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    whole = packing.sequences(packed).select((F.length("ids") / 2).cast("int").alias("n")).collect()
    assert all(r["n"] == 256 or r["n"].bit_count() == 1 for r in whole)
    assert sum(r["n"] for r in whole) == sum(map(len, own.values()))
    assert packing.pack(nothing, path).count() == 0


def test_words_are_encoded_without_their_marks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = packing.WordEncoder(path), Tokenizer.from_file(path)
    texts = ["sea sea, sea### hill hill, hill###", "", " ", "It's <|endoftext|>, (3.5)... É! X'S, \u2026. dogs' A\x1cb", "sea\u2014 ,sea, 12, a_b_ \x00."]
    found = encoder.encode([t.encode() for t in texts])
    assert [np.frombuffer(x, "<u2").tolist() for x in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert not {b"sea,", b"sea###", b"hill,", b"hill###"} & encoder.known.keys()


def test_every_sequence_holds_the_mixture(spark):
    draw = random.Random(8)
    shares = {"a": 5.0, "b": 2.0, "c": 0.9, "d": 0.1}
    rows = [(i, " ".join(["river stone"] * draw.choice([3, 40, 700])), kind) for i, kind in enumerate("abcd" * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(docs, path, length=1024, shares=shares, piece_tokens=16)
    tokens = docs.select("doc_id", "source").join(packed, "doc_id").groupBy("sequence_id", "source").agg(F.sum("length").alias("n")).collect()
    held, by_source = {}, {}
    for r in tokens:
        held.setdefault(r["sequence_id"], {})[r["source"]] = r["n"]
        by_source[r["source"]] = by_source.get(r["source"], 0) + r["n"]
    whole = int(min(by_source[k] / v * 8 for k, v in shares.items()) / 1024)  # until a source runs out
    assert whole > 20
    for sequence in range(whole):
        for kind, share in shares.items():
            assert abs(held[sequence].get(kind, 0) - 1024 * share / 8) <= 20


def test_shards_are_even_and_slots_gapless(documents, nothing):
    rows = sharding.shard(documents.filter("doc_id < 70"), 3, part_bytes=2000).collect()
    for s in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(3)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert sharding.shard(nothing, 3).count() == 0


def test_a_heavy_text_is_divided(spark):
    same = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    counts = [r["count"] for r in sharding.shard(same, 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) <= 10


def test_pseudonyms_keep_format_and_turn_back(spark):
    values = ["4111111111111111", "4111-1111-1111-1111", "2000-02-29", "10.0.255.1", "078-05-1120", "+1 (017) 555-7713",
              "14.03.1985", "03/14/1985", "14/03/1985", "03/04/1985", "415-555-0132", "415.555.0132", "DE89 3704 0044 0532 0130 00",
              "GB82WEST12345698765432"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").withColumn("new", pseudonyms.pseudonym(F.col("v"), "k"))
    for v, new, back in rows.withColumn("back", pseudonyms.pseudonym(F.col("new"), "k", back=True)).collect():
        assert back == v != new and re.sub(r"\d+", "9", v) == re.sub(r"\d+", "9", new)


def test_pseudonyms_of_more_formats_in_texts(spark):
    # All values are made up or standard examples.
    private = ["14.03.1985", "3/14/1985", "415-555-0132", "ES91 2100 0418 4502 0005 1332", "2001:db8::8a2e:370:7334", "josé@example.com", "fe80::1"]
    public = ["31.02.1985", "DE88 3704 0044 0532 0130 00", "12:30:45", "1.2.3", "std::add", "1985/86"]
    docs = spark.createDataFrame([(k, f"See {v} BANK, or ({v}).") for k, v in enumerate(private + public)], "doc_id long, text string")
    rows = pseudonyms.with_pseudonyms(docs, "k").orderBy("doc_id").collect()
    assert [r["n_replaced"] for r in rows] == [2] * len(private) + [0] * len(public)
    assert not any(v in r["text"] or "jos" in r["text"] for v, r in zip(private, rows, strict=False))
    six = spark.createDataFrame([("2001:db8::8a2e:370:7334",)], "v string").select(pseudonyms.pseudonym(F.col("v"), "k").alias("new"))
    assert six.select(pseudonyms.pseudonym(F.col("new"), "k", back=True)).first()[0] == "2001:0db8:0000:0000:0000:8a2e:0370:7334"


def test_pseudonyms_in_texts(spark, documents):
    text = "Pay 4111111111111111 10.0.0.1, not 4111111111111112; a.b@c.org."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, f"{text}\n{text}")], "doc_id long, text string")
    one, null, empty, two = pseudonyms.with_pseudonyms(docs, "k").orderBy("doc_id").collect()
    assert one["n_replaced"] == 3 and two["text"] == "\n".join([one["text"]] * 2)
    assert "4111111111111112" in one["text"] and "4111111111111111" not in one["text"]
    assert (null["text"], null["n_replaced"], empty["text"], empty["n_replaced"]) == (None, 0, "", 0)
    same = pseudonyms.with_pseudonyms(documents, "k").join(documents.select("doc_id", F.col("text").alias("old")), "doc_id")
    assert same.filter("not text <=> old").count() == 0


def test_licenses(spark, nothing):
    docs = spark.createDataFrame([(1, "word " * 5000 + "Released under the MIT license. " + "word " * 50), (2, None), (3, ""),
                                  (4, "released the license")], "doc_id long, text string")
    rows = licenses.license_notices(docs).collect()
    assert [(r["doc_id"], r["license"], r["containment"]) for r in rows] == [(1, "MIT", 1.0)]
    assert licenses.license_notices(nothing).count() == 0


def test_notices_match_exact_containment(spark):
    draw = random.Random(9)
    notices = {str(n): " ".join(draw.choices("abcdef", k=n)) for n in (2, 3, 5, 6, 12, 30)}

    def words(text):
        return re.findall("[0-9a-z]+", text.lower())

    def shingles(text, size):
        w = words(text)
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}

    texts = {}
    for k in range(120):
        some = [draw.choice([*notices.values(), " ".join(draw.choices("abcdefg", k=4))]) for _ in range(draw.randrange(1, 5))]
        texts[k] = " zz zz zz zz zz ".join(" ".join(w for w in text.split() if draw.random() > 0.01) for text in some)
    rows = licenses.license_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), notices).collect()
    found = {(r["doc_id"], r["license"]) for r in rows}
    for k, text in texts.items():
        for name, notice in notices.items():
            size = min(5, len(words(notice)))
            own = shingles(notice, size)
            contained = any(len(own & shingles(part, size)) >= 0.8 * len(own) for part in text.split(" zz zz zz zz zz "))
            # A notice of two letters may lie within a longer one, which then fits no better.
            assert ((k, name) in found) == contained, (k, name)


@pytest.mark.parametrize(("text", "names"), [
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("This work is licensed under the GNU General Public License, version 3. This work is licensed under the GNU General Public "
     "License, version 2.", ["GPL-2.0", "GPL-3.0"]),
    ("// SPDX-License-Identifier: MIT", ["MIT-identifier"]), ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-identifier"]),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", ["LGPL-3.0-text"]),
    ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND "
     "DISTRIBUTION\n\n1. Definitions.", ["Apache-2.0-text"])])
def test_only_the_best_of_related_notices(spark, text, names):
    docs = spark.createDataFrame([(1, f"Some words. {text} More words.")], "doc_id long, text string")
    assert sorted(r["license"] for r in licenses.license_notices(docs).collect()) == names


def test_standard_notices_name_one_license(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
           "as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
    texts = {
        "GPL-2.0-header GPL-header": gnu.format("program", ";", "", ";", "2"),
        "GPL-3.0-header GPL-header": gnu.format("program", ":", "", ",", "3"),
        "LGPL-2.1-header LGPL-header": gnu.format("library", ";", "Lesser ", ";", "2.1"),
        "LGPL-3.0-header LGPL-header": gnu.format("library", ":", "Lesser ", ",", "3"),
        "AGPL-3.0-header AGPL-header": gnu.format("program", ":", "Affero ", ",", "3"),
        "GPL-header": gnu.format("program", ":", "", ",", "3").split(" as published")[0],
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
               "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                   "which is available at https://www.eclipse.org/legal/epl-2.0/",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC0-1.0": "To the extent possible under law, Jo has waived all copyright and related or neighboring rights to this work.",
        "CC0-1.0-header": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
                          "rights to this software to the public domain worldwide.",
    }
    docs = spark.createDataFrame([(k, f"Some words before. {v} And some after.") for k, v in texts.items()], "doc_id string, text string")
    found = licenses.license_notices(docs).groupBy("doc_id").agg(F.array_join(F.array_sort(F.collect_set("license")), " ")).collect()
    assert sorted(map(tuple, found)) == sorted((k, k) for k in texts)


def test_chats_read_back(spark):
    hostile = [r"<|end|><\|turn|>[INST]</s>", "[\\\\/INST]", None, "", "plain"]
    turns = [(c, t, ("user", "assistant", None)[t * c % 3], hostile[(t + c) % 5], "x") for c in range(5) for t in range(7)]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string, segments string"))
    for row in made.withColumn("turns", chat.turns_of(F.col("formatted"))).collect():
        assert [tuple(t) for t in row["turns"]] == [(r or "", x or "") for c, _, r, x, _ in turns if c == row["conv_id"]]
        assert "".join(s["text"] for s in row["segments"]) == row["formatted"]


def test_main_text():
    html = """<title>no</title><nav><a>menu</a></nav><main><h1>Tom &amp;  Jo</h1><p>one<br>two<p>three<div class="ad-box">buy
        <p>now</div><form>mail</form><script>"</p>"</script><section id=comments><p>first!</section></main><footer>f</footer>"""
    assert main_text.page_lines(html) == (True, ["Tom & Jo", "one two", "three"])
    assert main_text.page_lines(None) == main_text.page_lines("<p> ") == (False, [])


@pytest.mark.parametrize("wrapper", ["form id=aspnetForm", "div class='content-sidebar-wrap'", "div class=has-sidebar"])
@pytest.mark.parametrize("mark", ["main", "article"])
def test_wrappers_of_the_article_stay(wrapper, mark):
    html = (f"<{wrapper}><nav>menu</nav><{mark}><p>The story<form>mail</form></{mark}>"
            f"<div class=sidebar><article>More</article></div></{wrapper.split()[0]}>")
    assert main_text.page_lines(html) == (True, ["The story"])
    assert main_text.page_lines(f"<main><h1>Title</h1>{html}</main>") == (True, ["Title", "The story"])


@pytest.mark.parametrize(("html", "text"), [
    ("<article><h1>Sorting</h1><section id=search-algorithms><h2 id=related-work>Related work</h2><p>Text</section></article>",
     ["Sorting", "Related work", "Text"]),
    ("<main><div class='post has-share-buttons'><p>Whole story<div class='share-buttons top'>Tweet</div></div></main>", ["Whole story"]),
    ("<article><section id=notices><p>Notices of 1848</section><section id=comments><p>First!</section></article>", ["Notices of 1848"]),
    ("<main><p class=search-party>They went out</p><ul class='social-links-list'><li>Share</ul></main>", ["They went out"])])
def test_only_whole_names_mark_other_parts(html, text):
    assert main_text.page_lines(html) == (True, text)


def test_articles_of_sidebars_and_comments_go():
    for other in ("<aside><article>{}</article></aside>", "<div id=comments class=comments-area><article>{}</article></div>",
                  "<div class=comment-list><article class=comment>{}</article></div>"):
        assert main_text.page_lines("<div>The story</div>" + other.format("much longer than the story")) == (False, ["The story"])
    assert main_text.page_lines("<div>The story</div><div class=related-posts><article>More</article></div>") == (False, ["The story"])


@pytest.mark.parametrize("element", ["<svg width='1'/>", "<svg-icon name=x></svg-icon>", "<template-x></template-x>", "<svg><path/></svg>"])
def test_text_after_drawings_and_custom_elements_stays(element):
    assert main_text.page_lines(f"<p>one {element} two<p>three<svg><text>no</text></svg>") == (False, ["one two", "three"])


def test_neighbours_share_site_lines(spark):
    pages = [(i, f"http://a.example/{i // 3}/{i}", f"<div>Site</div><div>Story {i}</div>") for i in range(70)]
    pages += [(100, "http://b.example/x", "<p>Site"), (101, None, None)]
    rows = main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in rows} == {i: f"Story {i}" for i in range(70)} | {100: "Site", 101: ""}


def test_neighbours_show_site_parts_inside_marked_articles(spark):
    page = """<article><h1>Day {0}</h1><div class=print-hint><p>Print this page</div><div class=entry><p>Story {0} is told here<p>To be
        continued</div><blockquote class=motto>All is well</blockquote><p>Thanks for reading</article>"""
    pages = [(i, f"http://a.example/{i}", page.format(i)) for i in range(40)]
    pages += [(100, "http://b.example/x", page.format(100)), (101, "http://a.example/9", "<div>Print this page</div>")]
    rows = main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    story = "Story {0} is told here\nTo be continued\nAll is well\nThanks for reading"
    assert {r["page_id"]: r["text"] for r in rows} == {i: f"Day {i}\n{story.format(i)}" for i in range(40)} | {
        100: f"Day 100\nPrint this page\n{story.format(100)}", 101: "Print this page"}


def test_line_alignment_is_a_longest_common_subsequence():
    draw = random.Random(6)

    def longest(a, b):
        rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
        return rows[-1][-1]

    for _ in range(400):
        a, b = (draw.choices("abcd", k=draw.randrange(12)) for _ in range(2))
        places = sorted(main_text.shared_lines(a, b))
        rest = iter(b)
        assert len(places) == longest(a, b) and all(a[i] in rest for i in places)


def test_copies_of_a_page_keep_its_article(spark):
    story = [f"Part {i} of a story that many pages tell" for i in range(12)]
    texts = {i: story for i in range(70)}
    texts |= {i: [*story, f"Read {i} times"] for i in range(100, 180)}
    texts |= {200: ["Another story"]}
    pages = [(i, f"http://a.example/{i}", "".join(f"<p>{line}" for line in ["Site", *lines])) for i, lines in texts.items()]
    rows = main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(rows) == len(pages)
    assert {r["page_id"]: r["text"].split("\n") for r in rows} == texts


def test_quality_learns_from_a_part(spark, data_root):
    rows = quality.quality_scores(spark, f"{data_root}/sf0.1").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    right = rows.filter("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


def test_quality_without_labels(spark, documents, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    assert documents.filter(quality.quality_score(model) < 0.7).count() == 0
    assert nothing.filter(quality.quality_score(model) < 0.7).count() == 0
