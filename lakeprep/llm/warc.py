"""Web archives (WARC): pages written one gzip member a record, and a reader that splits files.

Each task writes one archive into a shared folder and reports it; only archives reported by tasks
that ended well are read, so a repeated task does no harm.  To read, every file is cut into byte
ranges.  A task looks for gzip magic in its range, accepts a member when it decodes to a WARC
header, and owns the records that start inside the range, reading beyond its end where needed.

Folders are paths or URIs that ``pyarrow.fs`` opens (local and mounted folders, S3, GCS, HDFS).
"""

import base64
import datetime as dt
import hashlib
import re
import sys
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.shipping import ship_with_functions
from lakeprep.llm.common import written
from lakeprep.session import new_work_dir

ship_with_functions(sys.modules[__name__])

MAGIC = b"\x1f\x8b\x08"
GZIP = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 20
SPLIT_BYTES = 16 << 20
BATCH_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "path string, bytes long, records long"
RECORDS = pa.schema(
    [
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("path", pa.string()),
        ("offset", pa.int64()),
    ]
)
RECORDS_DDL = (
    "record_type string, record_id string, target_uri string, refers_to string, payload_digest string,"
    " payload_bytes long, payload binary, path string, offset long"
)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload when ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        head.append(f"WARC-Target-URI: {urllib.parse.quote(uri, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, page_id: str, uri: str, payload: str, folder: str | None = None, revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` and return the archives: path, bytes, records.

    Of the rows with equal payloads of at least ``revisit_bytes`` bytes, the one with the smallest
    id becomes a response and the others revisits of it; rows that share that id are all responses,
    and so are rows without an id if no row of theirs has one.  NULL payloads are empty.  Repeated
    rows give repeated records.  An empty table gives no archive.  Other columns don't matter.
    """
    folder = folder or new_work_dir(pages.sparkSession, "archives")
    rows = pages.select(
        F.col(page_id).cast("string").alias("id"),
        F.col(page_id).alias("rank"),
        F.col(uri).alias("uri"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    groups = (
        rows.where(F.octet_length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min("rank").alias("first"))
        .where((F.col("copies") > 1) & F.col("first").isNotNull())
        .select("digest", "first")
    )
    original = F.when(~F.col("rank").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    marked = rows.join(written(groups, "payload-groups"), "digest", "left").select("id", "uri", "payload", original.alias("refers_to"))
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(folder)
        path, out, size, count = f"{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "uri", "payload", "refers_to")), strict=True):
                name, address, content, refers_to = (x.as_py() for x in row)
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{path}", compression=None)
                original_id = None if refers_to is None else page_urn(refers_to)
                packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                record = record_bytes(page_urn(name), address, content, original_id, date)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                size, count = size + len(member), count + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "bytes": [size], "records": [count]})

    return written(marked.mapInArrow(write, ARCHIVES), "archive-list")


def page_urn(page_id: str | None) -> str:
    return f"urn:page:{urllib.parse.quote(page_id or '', safe='')}"


def page_of_urn(urn: F.Column) -> F.Column:
    """The page id in a record id; NULL for pages without one."""
    return F.nullif(F.regexp_extract(urn, "^urn:page:(.*)$", 1), F.lit(""))


def decodes_to_header(start: bytes) -> bool:
    try:
        return zlib.decompressobj(GZIP).decompress(start, 5) == b"WARC/"
    except zlib.error:
        return False


def find_member(file: pa.NativeFile, offset: int, end: int) -> int | None:
    """Offset of the first WARC member that starts in [offset, end)."""
    while offset < end:
        file.seek(offset)
        data = file.read(READ_BYTES)
        at = data.find(MAGIC)
        while 0 <= at < end - offset:
            start = data[at : at + 1024]
            if len(start) < 1024:
                file.seek(offset + at)
                start = file.read(1024)
            if decodes_to_header(start):
                return offset + at
            at = data.find(MAGIC, at + 1)
        if at >= 0 or len(data) < READ_BYTES:
            return None
        offset += len(data) - len(MAGIC) + 1
    return None


def read_member(file: pa.NativeFile, offset: int) -> tuple[bytes, int]:
    """Content of the member at ``offset`` and the offset behind it."""
    file.seek(offset)
    unpacker, parts = zlib.decompressobj(GZIP), []
    while not unpacker.eof:
        data = file.read(1 << 16)
        if not data:
            raise ValueError(f"archive ends within the member at {offset}")
        parts.append(unpacker.decompress(data))
        offset += len(data)
    return b"".join(parts), offset - len(unpacker.unused_data)


def parse_record(content: bytes) -> dict:
    """Fields of a response or revisit record, checked against its lengths and digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([\w-]+):[ \t]*(.*?)\r?$", head.decode("utf-8", "replace"), re.M))
    fields = {k.lower(): v for k, v in fields.items()}
    size = int(fields["content-length"])
    if len(rest) < size:
        raise ValueError(f"record {fields.get('warc-record-id')} is shorter than its length says")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        declared = re.search(rb"(?i)^content-length:\s*(\d+)", http, re.M)
        payload, length = None, int(declared[1]) if declared else None
    else:
        length = len(payload)
        if digest and digest != digest_of(payload):
            raise ValueError(f"record {fields.get('warc-record-id')} differs from its digest")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest or None,
        "payload_bytes": length,
        "payload": payload,
    }


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Response and revisit records of the archives (columns path and bytes), in any order.

    A revisit has the length and digest of its payload, but no payload.  Other record types are
    passed over.  A damaged record stops the job.  No archives give no rows.
    """
    ranges = archives.select("path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes"), F.lit(split_bytes))).alias("start"))
    ranges = ranges.where("start < bytes")
    # Ranges are tiny rows of much work: deal them out one a task.
    dealt = ranges.repartition(max(1, ranges.count())).select("path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        rows, held = [], 0
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                files, name = fs.FileSystem.from_uri(path)
                with files.open_input_file(name) as file:
                    end = start + split_bytes
                    at = find_member(file, start, end)
                    while at is not None:
                        content, following = read_member(file, at)
                        if re.search(rb"(?i)\r\nwarc-type:\s*(response|revisit)\r\n", content.partition(b"\r\n\r\n")[0] + b"\r\n"):
                            rows.append(parse_record(content) | {"path": path, "offset": at})
                            held += len(content)
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, held = [], 0
                        at = find_member(file, following, end)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return dealt.mapInArrow(read, RECORDS_DDL)
