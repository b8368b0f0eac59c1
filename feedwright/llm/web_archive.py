"""Web archives (WARC 1.1) compressed with Zstandard: write pages into them, and read them back.

An archive starts with a skippable frame that holds a dictionary, followed by one frame for each
record, so that any record can be decoded alone.  Pages with the same content as another one become
``revisit`` records, which name that page instead of repeating it.

Spark's text writer lays the frames down, on whatever storage the path names: the line separator it
needs is an empty skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import batched

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwright.session import fresh_work_dir

REVISIT_BYTES = 1000
SAMPLE_BYTES = 2_000_000
DICTIONARY_BYTES = 65_536

# Magic numbers of the Zstandard format, and the one that marks a dictionary in a web archive.
_FRAME, _SKIPPABLE, _DICTIONARY, _DICTIONARY_CONTENT = 0xFD2FB528, 0x184D2A50, 0x184D2A5D, 0xEC30A437
_SEPARATOR = _SKIPPABLE.to_bytes(4, "little") + bytes(4)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"
_RECORD = pa.schema([*((name, pa.string()) for name in ("archive", "record_id", "record_type", "target_uri", "refers_to", "payload_digest")),
                     ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("error", pa.string())])


def with_revisits(pages: DataFrame, record_id: str, payload: str, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``id, url, payload, refers_to``: which earlier record a page repeats, if any.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the largest id is kept whole
    and the others refer to it.  Rows that repeat its id as well are kept whole too.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(record_id).alias("id"), F.col("url").cast("string"), content.alias("payload"))
    keys = rows.filter(F.length("payload") >= min_bytes).select("id", F.sha2("payload", 256).alias("content"))
    groups = keys.groupBy("content").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = (keys.join(groups, "content").filter("not id <=> refers_to")
                .select(F.col("id").alias("_id"), F.col("content").alias("_content"), "refers_to").distinct())
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.sha2("payload", 256) == F.col("_content"))
    return rows.join(revisits, same, "left").select("id", "url", "payload", "refers_to")


def _record(uri: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record; a revisit keeps the page's HTTP header and leaves out its body."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    target = (url or uri).replace("\r", "%0D").replace("\n", "%0A")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{uri}>"), ("WARC-Date", date),
              ("WARC-Target-URI", target), ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
              *([] if refers_to is None else [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", _REVISIT_PROFILE)]),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields)
    return head.encode("utf-8", "replace") + b"\r\n" + block + _END


def _trained(payloads: Iterator[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary fitted to the first payloads, up to ``SAMPLE_BYTES``; None if they are too few to learn from."""
    sample, size = [], 0
    for payload in payloads:
        sample.append(payload[:SAMPLE_BYTES])
        size += len(sample[-1])
        if size >= SAMPLE_BYTES:
            break
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 10), sample)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, path: str, record_id: str = "page_id", payload: str = "html", prefix: str = "urn:page:",
                   date: datetime | None = None, min_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` to new archives under ``path``, one archive per partition.

    A record is named by ``prefix`` and the row's id.  Null payloads are empty, and a page without
    ``url`` has its record's name as target.
    """
    at = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = None
        for rows in batches:
            out = []
            if compressor is None:
                dictionary = _trained(iter(rows["payload"]))
                if dictionary is not None:
                    content = dictionary.as_bytes()
                    out.append(_DICTIONARY.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
                compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
            for uri, url, content, refers_to in rows[["uri", "url", "payload", "refers_to"]].itertuples(index=False):
                out.append(compressor.compress(_record(uri, url, content, refers_to, at)))
                if len(out) == 200:
                    yield pd.DataFrame({"frame": out})
                    out = []
            yield pd.DataFrame({"frame": out})

    def named(column: str):
        return F.concat(F.lit(prefix), F.coalesce(F.col(column).cast("string"), F.lit("")))

    rows = with_revisits(pages, record_id, payload, min_bytes).select(
        named("id").alias("uri"), "url", "payload", F.when(F.col("refers_to").isNotNull(), named("refers_to")).alias("refers_to"))
    (rows.mapInPandas(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", _SEPARATOR.decode("ascii")).option("compression", "none").option("maxRecordsPerFile", 0).text(path))


def frames_of(archive: bytes | pa.Buffer) -> Iterator[tuple[int, memoryview]]:
    """Magic number and bytes of every frame, found by the lengths in its own headers."""
    data, at = memoryview(archive), 0

    def number(start: int, size: int) -> int:
        if start + size > len(data):
            raise ValueError("the archive ends within a frame")
        return int.from_bytes(data[start:start + size], "little")

    while at < len(data):
        magic = number(at, 4)
        if magic & ~0xF == _SKIPPABLE:
            end = at + 8 + number(at + 4, 4)
        elif magic == _FRAME:
            end = at + zstandard.frame_header_size(data[at:at + 18])
            last = False
            while not last:
                block = number(end, 3)
                last, repeated = bool(block & 1), block >> 1 & 3 == 1
                end += 3 + (1 if repeated else block >> 3)
            end += 4 * zstandard.get_frame_parameters(data[at:at + 18]).has_checksum
        else:
            raise ValueError("not a Zstandard frame")
        if end > len(data):
            raise ValueError("the archive ends within a frame")
        yield magic, data[at:end]
        at = end


def _dictionary(frame: memoryview) -> zstandard.ZstdCompressionDict:
    """The dictionary in an archive's first frame, which may itself be compressed."""
    content = bytes(frame[8:])
    if content[:4] == _FRAME.to_bytes(4, "little"):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    if content[:4] != _DICTIONARY_CONTENT.to_bytes(4, "little"):
        raise ValueError("the first frame holds no dictionary")
    return zstandard.ZstdCompressionDict(content)


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    """First line and named fields of a header; names are lower-cased, and the first of equal names counts."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"header line without a colon: {line[:80]}")
        fields.setdefault(name.strip().lower(), value.strip())
    return first, fields


def _sha1(digest: str) -> str:
    """A digest field as lower-case hexadecimal digits; it may be written in base 32."""
    name, _, value = digest.rpartition(":")
    if name.lower() not in ("sha1", ""):
        raise ValueError(f"digest of another kind: {name}")
    return (base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower())


def parse_record(record: bytes) -> dict:
    """The fields of one record, after checking its header, its lengths and its digest."""
    head, found, rest = record.partition(_END)
    version, fields = _fields(head)
    if not found or not version.startswith("WARC/1."):
        raise ValueError("no WARC header")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"missing fields: {', '.join(sorted(missing))}")
    if fields["content-length"] != str(len(rest) - len(_END)) or not rest.endswith(_END):
        raise ValueError("the record is not as long as its header says")
    kind, payload = fields["warc-type"], rest[:-len(_END)]
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(_END)
        declared = _fields(http)[1].get("content-length")
        if declared is not None and kind == "response" and declared != str(len(payload)):
            raise ValueError("the page is not as long as its header says")
        size = len(payload) if declared is None or kind == "response" else int(declared)
    digest = _sha1(fields["warc-payload-digest"]) if "warc-payload-digest" in fields else None
    if digest is not None and kind != "revisit" and digest != hashlib.sha1(payload).hexdigest():
        raise ValueError("the payload does not match its digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": digest, "payload_bytes": size, "payload": payload if kind != "revisit" else None}


def records_of(archive: bytes | pa.Buffer) -> Iterator[dict]:
    """Every record of an archive in order.

    A record that cannot be decoded or fails a check gives its ``error`` and nothing else.  Where
    the frames themselves are broken, the rest of the archive cannot be found, and one error ends it.
    """
    decompressor, first = zstandard.ZstdDecompressor(), True
    try:
        for magic, frame in frames_of(archive):
            if first and magic == _DICTIONARY:
                decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(frame))
            first = False
            if magic == _FRAME:
                try:
                    yield parse_record(decompressor.decompressobj().decompress(frame))
                except (ValueError, zstandard.ZstdError, binascii.Error) as error:
                    yield {"error": str(error)}
    except (ValueError, zstandard.ZstdError) as error:
        yield {"error": str(error)}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, with the archive it is in.

    ``payload`` is the page's content (null for a revisit), ``payload_bytes`` and ``payload_digest``
    describe the full content also for revisits, and ``error`` says what is wrong with a record.
    A task holds one archive at a time.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for name, content in zip(files.column("path"), files.column("content"), strict=True):
                found = ({"archive": name.as_py()} | record for record in records_of(content.as_buffer()))
                for some in batched(found, 200):
                    yield pa.RecordBatch.from_pylist(some, _RECORD)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, from_arrow_schema(_RECORD))


def archived_pages(spark, base_dir: str) -> DataFrame:
    """Write all pages to archives, and list what the archives hold."""
    path, prefix = f"{fresh_work_dir(spark, 'web-archives')}/pages", "urn:page:"
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html"), path, prefix=prefix)

    def page(uri: str):
        return F.substring(uri, len(prefix) + 1, 20).cast("long")

    return read_archives(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                             page("refers_to").alias("refers_to"))
