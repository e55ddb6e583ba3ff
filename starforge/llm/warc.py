"""WARC archives compressed with Zstandard: one frame per record, after a frame with the dictionary.

The dictionary stands in a skippable frame at the start of the file, plain or
compressed itself. A page whose content was stored before is a revisit record,
which names the first record and repeats no content.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.store import stored
from starforge.session import fresh_work_path

# Marks of a skippable frame that holds a dictionary, and of any Zstandard frame.
DICTIONARY_MARK = 0x184D2A5D
FRAME_MARK = b"\x28\xb5\x2f\xfd"
# A new archive begins after about this many bytes of records.
ARCHIVE_BYTES = 256 << 20
DICTIONARY_BYTES = 16 << 10
SAMPLE_BYTES = 512 << 10
SAMPLE_RECORDS = 200
READ_BYTES = 64 << 10
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path).replace("s3a://", "s3://", 1))


def encode_record(record: dict, date: str) -> bytes:
    """One WARC record of an HTTP response, or of a revisit to an earlier one."""
    payload = record["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    first = record["refers_to"]
    block = http + (payload if first is None else b"")
    target = quote(record["url"] or "about:blank", safe=":/?#[]@!$&'()*+,;=%")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{quote(record['id'])}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{record['digest']}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{quote(first)}>", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_record(data: bytes) -> dict:
    """The fields of one record; ``problem`` says what is wrong with it, if anything."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
    plain = lambda name: unquote(re.sub(r"^<(urn:page:)?|>$", "", fields[name])) if name in fields else None
    out = {"id": plain("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields.get("WARC-Type"), "refers_to": plain("WARC-Refers-To"),
           "payload_bytes": None, "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None, "payload": None, "problem": None}
    missing = [name for name in REQUIRED if name not in fields]
    if not found or not re.fullmatch(r"WARC/1\.\d", lines[0]):
        return out | {"problem": "no WARC header"}
    if missing:
        return out | {"problem": f"missing {', '.join(missing)}"}
    if not fields["Content-Length"].isdigit() or len(rest) != int(fields["Content-Length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "length differs from Content-Length"}
    payload = rest[:-4]
    size = len(payload)
    if fields.get("Content-Type", "").startswith("application/http"):
        http, found, payload = payload.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length: *(\d+)", http)
        size = int(told[1]) if told else len(payload)
        if not found or out["record_type"] != "revisit" and size != len(payload):
            return out | {"problem": "length differs from the HTTP header"}
    out |= {"payload_bytes": size}
    if out["record_type"] == "revisit":
        return out
    digest = hashlib.sha256(payload).hexdigest()
    if fields.get("WARC-Payload-Digest", "").startswith("sha256:") and digest != out["payload_digest"]:
        return out | {"problem": "content differs from its digest"}
    return out | {"payload_digest": digest, "payload": payload}


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on some records; none if they are too few or too short."""
    if len(sample) < 16:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_frames(out, records: Iterator[bytes]) -> tuple[int, bool]:
    """Write an archive; return the number of records, and whether more of them wait for another archive."""
    sample: list[bytes] = []
    for record in records:
        sample.append(record)
        if len(sample) >= SAMPLE_RECORDS or sum(map(len, sample[-2:])) > SAMPLE_BYTES or sum(map(len, sample)) > SAMPLE_BYTES:
            break
    words = _dictionary(sample)
    if words:
        out.write(struct.pack("<II", DICTIONARY_MARK, len(words.as_bytes())) + words.as_bytes())
    packer = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True)
    size = count = 0
    for part in (sample, records):
        for record in part:
            out.write(packer.compress(record))
            count, size = count + 1, size + len(record)
            if size >= ARCHIVE_BYTES and part is records:
                return count, True
    return count, False


def read_frames(source) -> Iterator[bytes | None]:
    """Each record of an archive, decoded one frame at a time; None in place of a broken frame, where reading ends."""
    data, words = source.read(READ_BYTES), None
    if data[:4] == struct.pack("<I", DICTIONARY_MARK):
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size and (more := source.read(READ_BYTES)):
            data += more
        own, data = data[8 : 8 + size], data[8 + size :]
        words = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(own) if own[:4] == FRAME_MARK else own)
    reader = zstandard.ZstdDecompressor(dict_data=words)
    while data or (data := source.read(READ_BYTES)):
        frame, parts = reader.decompressobj(), []
        try:
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                data = source.read(READ_BYTES)
                if not data:
                    raise zstandard.ZstdError("the file ends inside a frame")
        except zstandard.ZstdError:
            yield None
            return
        data = frame.unused_data
        yield b"".join(parts)


def _with_first(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add the payload's digest, and for content stored before the id of its first page."""
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages"))
    again = F.when(F.col("first") != F.col("id"), F.col("first"))
    return pages.join(first.where("pages > 1"), "digest", "left").withColumn("refers_to", again)


def write_archives(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", content_column: str = "html",
    least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write every page as a WARC record below the shared work folder; return the archives (path, records).

    Of pages with equal content of at least ``least_bytes``, the one with the
    smallest id is a response and the others revisit it. Null content is empty;
    a null URL becomes ``about:blank``. Each task writes archives of its own.
    Only the archives returned count: a task that is repeated leaves others.
    """
    spark = pages.sparkSession
    folder = fresh_work_path(spark, "archives")
    if "://" not in folder:
        folder = re.sub(r"^(file:)?/+", "file:///", folder)
    content = F.coalesce(F.col(f"`{content_column}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{url_column}`").alias("url"), content.alias("payload"))
    rows = _with_first(rows, least_bytes).selectExpr("cast(id as string) id", "url", "payload", "digest", "cast(refers_to as string) refers_to")

    def write(batches):
        files, top = open_path(folder)
        files.create_dir(top, recursive=True)
        each = (encode_record(dict(zip(batch.schema.names, row)) | {"id": str(row[0])}, date) for batch in batches for row in zip(*(_values(c) for c in batch.columns)))
        more = True
        while more:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{top}/{name}", compression=None) as out:
                count, more = write_frames(out, each)
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["path", "records"])

    return stored(rows.mapInArrow(write, "path string, records long"), "archive-list").where("records > 0")


def _values(column: pa.Array) -> Iterator:
    return (value.as_py() for value in column)


def read_archives(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """Read archives given by ``path``: one row per record, decoded one at a time.

    Headers, lengths and digests are checked, and ``problem`` says what is wrong
    with a record, else it is null. A broken frame gives a row with a problem
    and ends its archive. A revisit has the length and digest of the content
    that it refers to, and no content.
    """
    kinds = {"id": pa.string(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "payload": pa.binary(), "problem": pa.string()}
    if not with_content:
        del kinds["payload"]
    schema = pa.schema(list(kinds.items()))

    def read(batches):
        rows, size = [], 0
        for path in (p for batch in batches for p in _values(batch.column("path"))):
            files, name = open_path(path)
            with files.open_input_stream(name, compression=None) as source:
                for data in read_frames(source):
                    row = decode_record(data) if data is not None else {"problem": "broken frame"}
                    rows.append({k: row.get(k) for k in kinds})
                    size += len(data or b"") if with_content else 100
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    types = {"payload_bytes": "long", "payload": "binary"}
    spread = archives.select("path").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(read, ", ".join(f"{k} {types.get(k, 'string')}" for k in kinds))
