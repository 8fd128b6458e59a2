"""Write web pages to WARC archives and read archives back.

Each record is its own gzip member, so a reader can start at any record. A page
whose payload another page already holds is written as a revisit record that
names the other page and stores no payload.

The reader goes through an archive once: it inflates one member after the other
from a stream of small blocks, frames the record's block by its content length,
and checks the block's and the payload's SHA-1 digests. A broken archive raises
``ValueError`` with the file's name and the record's number.

Defined results: a null payload is an empty one; a null url gives a record
without a target; of equal payloads the page with the largest id is the response,
and repeated rows of that page are responses too; payloads under
``MIN_REVISIT_BYTES`` are always stored.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.skew import join_spreading_hot_keys
from curbside.llm.storage import attempt_name, open_store
from curbside.session import run_dir

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 256_000_000
READ_BYTES = 1 << 20
EPOCH = "1970-01-01T00:00:00Z"
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")
RECORD_TYPE = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                         ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                         ("payload", pa.binary())])


def plan_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(id, url, payload, digest, refers_to): refers_to names the page that holds an equal payload."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    holders = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
               .agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") > 1).drop("copies"))
    return (join_spreading_hot_keys(rows, holders, "digest")
            .withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder"))).drop("holder"))


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           captured: str = EPOCH) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` is given."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             ).encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{ID}{'' if id is None else id}>", f"WARC-Date: {captured}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <{ID}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    payload_digest = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    head += [f"WARC-Payload-Digest: {payload_digest}", f"WARC-Block-Digest: {_digest(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(rows: DataFrame, folder: str, file_bytes: int = FILE_BYTES, captured: str = EPOCH) -> DataFrame:
    """Write the planned rows below ``folder``; returns (file, records) of each archive, checkpointed."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name, out, count, number = attempt_name(), None, 0, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    file = f"{name}-{number}.warc.gz"
                    out = store.open_output_stream(f"{path}/{file}", compression=None)
                out.write(record(*(v.as_py() for v in row), captured))
                count += 1
                if out.tell() >= file_bytes:
                    out.close()
                    yield pa.RecordBatch.from_pylist([{"file": file, "records": count}])
                    out, count, number = None, 0, number + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": file, "records": count}])

    return rows.mapInArrow(write, "file string, records bigint").checkpoint()


def members(stream, block_bytes: int = READ_BYTES) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one at a time."""
    rest = stream.read(block_bytes)
    while rest:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not rest and not (rest := stream.read(block_bytes)):
                raise ValueError("the last record is cut off")
            parts.append(unpack.decompress(rest))
            rest = unpack.unused_data
        yield b"".join(parts)
        rest = rest or stream.read(block_bytes)


def parse(member: bytes) -> dict:
    """Frame and verify one record."""
    head, found, body = member.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    size = int(fields["content-length"])
    block = body[:size]
    if not found or not lines[0].startswith("WARC/") or len(block) != size or body[size:] != b"\r\n\r\n":
        raise ValueError("the record's length is wrong")
    if _digest(block) != fields["warc-block-digest"]:
        raise ValueError("the block's digest is wrong")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and _digest(payload) != fields["warc-payload-digest"]:
        raise ValueError("the payload's digest is wrong")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))

    def page(name: str) -> int | None:
        value = fields.get(name, "").strip("<>").removeprefix(ID)
        return int(value) if value else None

    return {"id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": page("warc-refers-to"), "payload_bytes": length,
            "payload_digest": base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex(),
            "payload": None if revisit else payload}


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The verified records of the archives listed in column ``file``, one task per archive.

    With ``payloads=False`` the payloads are checked, but not returned.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, size, number = [], 0, 0
                with store.open_input_stream(f"{path}/{file}", compression=None) as stream:
                    try:
                        for number, member in enumerate(members(stream)):
                            rows.append(parse(member) if payloads else parse(member) | {"payload": None})
                            size += len(member) if payloads else 200
                            if size >= 8 * READ_BYTES:
                                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_TYPE)
                                rows, size = [], 0
                    except (ValueError, KeyError, zlib.error) as e:
                        raise ValueError(f"{file}, record {number}: {e}") from e
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_TYPE)

    files = archives.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and report the records as read back from the archives."""
    folder = run_dir(spark, "archives")
    archives = write_archives(plan_revisits(spark.read.parquet(f"{tables_dir}/pages.parquet")), folder)
    return read_archives(archives, folder, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
