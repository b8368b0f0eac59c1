"""Pack documents into training sequences of fixed length with a steady mixture of sources.

Documents become token ids, and every source is a queue of them.  Deficit round-robin serves the
queues: each round credits a queue with its share of one sequence, and the queue is cut where its
credit ends, so that every sequence holds each source's share to within ``PIECE_TOKENS``.  Credit for
less than a token, or for less than a source gives at once, is carried on.  The round in which a
token leaves therefore depends only on its place in the queue, so running totals over sorted pieces
give the whole schedule, with the credit carried across sequences and partitions alike, and no task
has to wait for another.  The schedule works on lengths; token ids are stored once and move once.

The last, partial sequence is cut into sequences whose lengths are powers of two, so nothing needs
padding.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from feedwright.llm.running_total import with_running_total
from feedwright.session import store

LENGTH = 4096
STORED_TOKENS = 1024
PIECE_TOKENS = 256
END_ID = 2
KNOWN_WORDS = 600_000
ENCODED_BYTES = 8 << 20  # of texts at once
_PLAIN = np.isin(np.arange(256), list(f"{string.ascii_letters}{string.digits}".encode()))


class _KnownWords(dict):
    """Ids by word; words it lacks are noted in ``missed``."""

    def __init__(self):
        self.missed: set[bytes] = set()

    def __missing__(self, word: bytes) -> None:
        self.missed.add(word)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins what white space parts.

    Texts are split and their distinct words found column by column.  Each distinct word, without
    the marks it ends in, is encoded once and then looked up, up to ``known_words`` of them; rarer ones
    beyond that are encoded again, once for all texts of a call.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Where the tokenizer ignores case, words that differ in it are one word to look up.
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        # Some vocabularies mark the ids that end a run of letters.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        # Letters in normal form need no more than the vocabulary, which saves half the time.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        sample = "the naïve straße ñandú слово 言葉"
        if self._ids(sample) != self.letters.encode(sample, add_special_tokens=False).ids:
            self.letters = self.tokenizer
        # Marks that are encoded apart from the word before them are looked up by themselves.
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = "".join(x for x in string.punctuation if suffix and x not in special
                             and self._ids(f"ab1{x}{x}") == self._ids("ab1") + self._ids(x + x))
        self.known_words = known_words
        self.known = _KnownWords()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_letters(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Words of letters only, told apart by the ids that end a run of letters; {} if that is not possible."""
        text = b" ".join(words).decode()
        letters, normalizer = text.replace(" ", ""), self.tokenizer.normalizer
        normal = normalizer is None or normalizer.normalize_str(letters) == letters
        ids = np.array((self.letters if normal else self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
        last = ((np.flatnonzero(self.ends[ids]) + 1) * self.dtype.itemsize).tolist()
        return dict(zip(words, map(ids.tobytes().__getitem__, map(slice, [0, *last], last)), strict=True)) if len(last) == len(words) else {}

    def _encode_any(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Words of any kind, told apart by their places in the text."""
        decoded = [w.decode("utf-8", "replace") for w in words]
        found = self.tokenizer.encode(" ".join(decoded), add_special_tokens=False)
        begins = np.cumsum([0, *(len(w) + 1 for w in decoded)])
        at = np.searchsorted([x for x, _ in found.offsets], begins) * self.dtype.itemsize
        raw = np.array(found.ids, self.dtype).tobytes()
        return dict(zip(words, (raw[low:high] for low, high in pairwise(at.tolist())), strict=True))

    def _encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        out: dict[bytes, bytes] = {}
        letters = [w for w in words if w.isalpha() or w.decode("utf-8", "replace").isalpha()] if self.ends.any() else []
        letters.sort(key=lambda w: w.decode().islower())  # one capital keeps its batch from being in normal form
        for some in batched(letters, 1000):
            out |= self._encode_letters(list(some))
        for some in batched(words - out.keys(), 1000):
            out |= self._encode_any(list(some))
        return out

    def _parts(self, words: pa.StringArray) -> pa.BinaryArray:
        """Two parts for each word: all before the marks it ends in, and these; the second may be empty."""
        _, offsets, data = words.buffers()
        starts = np.frombuffer(offsets, np.int32, len(words) + 1)
        ends = starts[:-1] + pc.binary_length(pc.ascii_rtrim(words, self.marks)).to_numpy()
        plain = (ends > starts[:-1]) & _PLAIN[np.frombuffer(data, np.uint8)[ends - 1]]
        bounds = np.empty(2 * len(words) + 1, np.int32)
        bounds[::2], bounds[1::2] = starts, np.where(plain, ends, starts[1:])
        return pa.Array.from_buffers(pa.binary(), 2 * len(words), [None, pa.py_buffer(bounds), data])

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        found = list(map(self.known.__getitem__, words))
        if self.known.missed:
            new = self._encode_words(self.known.missed)
            self.known.missed = set()
            found = [new[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]
            if len(self.known) < self.known_words:
                self.known.update(new)
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as little-endian integers of ``dtype``."""
        column = pa.array(texts, pa.binary()).cast(pa.string(), safe=False)
        if self.ignores_case:
            # Lowers A to Z only.  Special tokens such as <|endoftext|> are found before case is ignored.
            column = pc.if_else(pc.match_substring(column, "<|"), column, pc.ascii_lower(column))
        split = pc.ascii_split_whitespace(column)
        words = split.values.dictionary_encode()
        if not pc.sum(pc.binary_length(words.dictionary)).as_py():
            return [b""] * len(texts)
        parts = self._parts(words.dictionary).dictionary_encode()
        ids = pa.array(self._look_up(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(parts.indices)
        # Both parts of a word lie side by side, and so do the words of a text.
        bounds = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[::2].copy()
        whole = pa.Array.from_buffers(pa.large_binary(), len(words.dictionary), [None, pa.py_buffer(bounds), ids.buffers()[2]])
        joined = whole.take(words.indices)
        bounds = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)[split.offsets.to_numpy()]
        raw = joined.buffers()[2].to_pybytes()
        return [raw[low:high] for low, high in pairwise(bounds.tolist())]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(path)


def token_pieces(documents: DataFrame, tokenizer: str, text: str = "text", source: str = "source",
                 end_id: int = END_ID, piece_tokens: int = STORED_TOKENS) -> DataFrame:
    """Documents as pieces of at most ``piece_tokens`` ids: ``doc_id, queue, start, length, doc_tokens, ids``.

    ``end_id`` closes every document, also an empty or null one.  ``ids`` are unsigned 16-bit
    integers if the vocabulary allows it and 32-bit ones otherwise.  Null sources share a queue.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        end, width = np.array([end_id], encoder.dtype).tobytes(), encoder.dtype.itemsize
        for rows in batches:
            for _, some in rows.groupby(rows["text"].map(len).cumsum() // ENCODED_BYTES):
                out = []
                for doc_id, queue, ids in zip(some["doc_id"], some["queue"], encoder.encode(list(some["text"])), strict=True):
                    ids += end
                    total = len(ids) // width
                    out += [(doc_id, queue, at, min(piece_tokens, total - at), total,
                             ids[at * width:(at + piece_tokens) * width]) for at in range(0, total, piece_tokens)]
                yield pd.DataFrame(out, columns=["doc_id", "queue", "start", "length", "doc_tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce(F.col(source).cast("string"), F.lit("")).alias("queue"),
                            F.coalesce(text, F.lit("")).cast("binary").alias("text")).mapInPandas(
        pieces, f"doc_id {kind}, queue string, start long, length long, doc_tokens long, ids binary")


def pack(documents: DataFrame, tokenizer: str, text: str = "text", source: str = "source", length: int = LENGTH,
         shares: dict[str, float] | None = None, end_id: int = END_ID, piece_tokens: int = PIECE_TOKENS) -> DataFrame:
    """Lay every token of ``documents`` into exactly one place of a sequence.

    ``shares`` sets relative weights of sources, 1 for those it leaves out; by default a source
    weighs what it holds, and all run out together.  A source that runs out leaves its room to the
    rest.  A source gives at least ``piece_tokens`` at once; one whose share is smaller sits out rounds.  Returns ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``: ``ids`` are the
    tokens from ``start`` on in their document, at ``offset`` of the sequence.
    """
    if min((shares or {}).values(), default=1) <= 0:
        raise ValueError("shares must be above 0")
    pieces = store(token_pieces(documents, tokenizer, text, source, end_id)
                   .withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    queued = with_running_total(pieces.select("piece", "queue", "length", F.xxhash64("doc_id").alias("shuffle"), "doc_id", "start"),
                                "length", "before", ["queue", "shuffle", "doc_id", "start", "piece"])
    queues = queued.groupBy("queue").agg(F.sum("length").alias("weight"), F.min("before").alias("first"))
    if shares is not None:
        given = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)) if shares else F.create_map()
        queues = queues.withColumn("weight", F.coalesce(given[F.col("queue")], F.lit(1.0)))
    queues = store(queues, "queues")  # so that Spark knows how few they are
    totals = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("tokens")).first()["tokens"]
    weights = queues.agg(F.sum("weight").alias("all")).first()["all"]
    credit = F.col("weight") * length / F.lit(weights)
    every = F.ceil(F.lit(piece_tokens) / credit)  # a queue is served in one round of so many
    turns = queued.join(queues.withColumn("every", every).withColumn("credit", credit * every), "queue").withColumn(
        "begin", F.col("before") - F.col("first"))
    end = F.col("begin") + F.col("length")
    served = F.transform(
        F.sequence(F.greatest(F.floor(F.col("begin") / F.col("credit")) - 1, F.lit(0)), F.floor(end / F.col("credit")) + 1),
        lambda turn: F.struct((turn * F.col("every") + F.pmod(F.xxhash64("queue"), F.col("every"))).alias("round"),
                              F.greatest("begin", F.ceil(turn * F.col("credit"))).alias("low"),
                              F.least(end, F.ceil((turn + 1) * F.col("credit"))).alias("high")))
    rounds = (turns.select("piece", "queue", "begin", F.explode(F.filter(served, lambda x: x["high"] > x["low"])).alias("part"))
              .select("piece", "queue", "part.round", "part.low", (F.col("part.low") - F.col("begin")).alias("from"),
                      (F.col("part.high") - F.col("part.low")).alias("length")))
    placed = with_running_total(rounds, "length", "at", ["round", "queue", "low"])

    # Where sequences begin: every ``length`` tokens, then at powers of two in what is left.
    full = totals // length * length
    tail = [full]
    while tail[-1] < totals:
        tail.append(tail[-1] + (1 << (totals - tail[-1]).bit_length() - 1))
    tail_starts = F.array(*(F.lit(x).cast("long") for x in tail))
    end = F.col("at") + F.col("length")
    next_start = (F.floor(F.col("at") / length) + 1) * length
    cuts = F.concat(F.array("at"), F.filter(F.array(next_start), lambda x: (x < end) & (x < full)),
                    F.filter(tail_starts, lambda x: (x > F.col("at")) & (x < end)), F.array(end))
    laid = (placed.select("piece", "at", "from", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(cuts) - 1), lambda k: F.struct(
            F.element_at(cuts, k).alias("low"), F.element_at(cuts, k + 1).alias("high")))).alias("part"))
        .select("piece", (F.col("from") + F.col("part.low") - F.col("at")).alias("skip"), "part.low",
                (F.col("part.high") - F.col("part.low")).alias("taken")))
    begun = F.filter(tail_starts, lambda x: x <= F.col("low"))
    in_tail = F.col("low") >= full
    width = F.length("ids") / F.col("length")
    return laid.join(pieces, "piece").select(
        "doc_id", (F.col("start") + F.col("skip")).alias("start"), F.col("taken").alias("length"), "doc_tokens",
        F.substring("ids", (F.col("skip") * width + 1).cast("int"), (F.col("taken") * width).cast("int")).alias("ids"),
        F.when(in_tail, F.lit(full // length) + F.size(begun) - 1).otherwise(F.floor(F.col("low") / length)).cast("long").alias("sequence_id"),
        F.when(in_tail, F.col("low") - F.array_max(begun)).otherwise(F.col("low") % length).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: each sequence's tokens joined in order."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))


def ids_crc32(ids: str = "ids", length: str = "length") -> Column:
    """Checksum of token ids written as unsigned little-endian 32-bit integers."""

    @F.pandas_udf("long")
    def crc(values: pd.Series, lengths: pd.Series) -> pd.Series:
        word_encoder.cache_clear()  # all texts are encoded by now, and this worker may have done it
        width = len(values.iloc[0]) // int(lengths.iloc[0]) if len(values) else 4  # the same for all
        wide = memoryview(np.frombuffer(b"".join(values), f"<u{width}").astype("<u4").tobytes())
        ends = (4 * np.cumsum([0, *lengths])).tolist()
        return pd.Series([zlib.crc32(wide[low:high]) for low, high in pairwise(ends)], dtype="int64")

    return crc(F.col(ids), F.col(length))


def packed_documents(spark, base_dir: str) -> DataFrame:
    """Where every token of the documents lies in sequences of 4096, with a checksum of each piece."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    packed = pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", ids_crc32().alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
