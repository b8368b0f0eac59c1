"""Every stage of the corpus pipeline keeps what a plain reading of its rule keeps."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from feedwright.llm import contamination, near_copies


def one_of_each_group(rows):
    """Smallest doc_id of each group of texts linked by fingerprints that differ in at most three bits."""
    ids = np.array(sorted(rows))
    prints = np.array([near_copies.fingerprint(rows[i]) for i in ids.tolist()], np.uint64)
    near, label = np.bitwise_count(prints[:, None] ^ prints) <= 3, np.arange(len(ids))
    while (lower := np.array([label[m].min() for m in near])).tolist() != label.tolist():
        label = lower
    return set(ids[np.unique(label)].tolist())


def leaked_share(text, windows):
    words, hit = contamination.words_of(text), set()
    for size, known in windows.items():
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in known:
                hit.update(range(i, i + size))
    return len(hit) / max(len(words), 1)


def test_stages(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, given, results = docs.columns, [], {}
    for name, stage in corpus_pipeline.STAGES:
        given.append({r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()})
        docs = stage(spark, docs, sf0001)
        docs.write.parquet(str(tmp_path / name))
        docs = results[name] = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs.columns == columns
    all_, good, single, apart, clean = given

    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect() if r.doc_id in all_}
    assert sum((i in good) == (q == 1) for i, q in quality.items()) >= 0.95 * len(quality)
    assert sorted(single.values()) == sorted(set(good.values()))
    assert all(max(i for i, t in good.items() if t == text) == kept for kept, text in single.items())
    assert set(apart) == one_of_each_group(single)

    windows = {}
    for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        words = contamination.words_of(r.text)
        size = min(13, len(words))
        if size:
            windows.setdefault(size, set()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    assert set(clean) == {i for i, text in apart.items() if leaked_share(text, windows) < 0.05}

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [] for i in clean}
    for r in sorted(results["packing"].collect(), key=lambda r: (r.doc_id, r.start)):
        ids[r.doc_id] += np.frombuffer(r.ids, "<u2").tolist()
    assert ids == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for i, text in clean.items()}


def test_no_documents(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
