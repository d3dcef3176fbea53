"""WARC archives: write pages as records, normalise archives that are one gzip stream, read records back by offset.

A WARC file compressed as a whole can only be read from its start.  ``normalise`` inflates such a stream once, rewrites
every record as a gzip member of its own and puts an index of offsets beside the file, so that records can be read on
their own and a large archive can be split among tasks.

Archives lie in a folder that all executors share.  A task writes files under names of its own, and only those it reports
when it succeeds are used, so a repeated task does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import IO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.shared import corpus_table
from erario.session import materialise, new_run_dir

DATE = "2000-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "path string, offset long, length long"
#: Payloads that a reading task gathers before it hands them on.
BATCH_BYTES = 16 << 20


def shared_file(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it; Spark writes local URIs with a single slash."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One record: a response with its payload or, with ``refers_to``, a revisit that has only the HTTP headers."""
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or f'urn:page:{name}', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    block = http + payload if refers_to is None else http
    return "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_record(stream: IO[bytes]) -> tuple[bytes, dict[str, str], bytes] | None:
    """The next record of an inflated stream as (all its bytes, headers by lower-case name, block); None at the end."""
    lines = [stream.readline()]
    if not lines[0]:
        return None
    if not lines[0].startswith(b"WARC/"):
        raise ValueError(f"not the start of a WARC record: {lines[0][:40]!r}")
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.decode().partition(":") for x in lines[1:-1])}
    size = int(headers["content-length"])
    rest = stream.read(size + 4)
    if rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
    return b"".join(lines) + rest, headers, rest[:size]


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with the same payload of at least ``min_bytes``, NULL for that page.

    Only payloads that occur more than once are joined, so the usual page is not shuffled when those are few.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("key"))
    first = (keyed.where(F.octet_length("html") >= min_bytes).groupBy("key")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return keyed.join(materialise(first, "repeated-payloads"), "key", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` rows to archives, each one gzip stream; returns their ``path``."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        system, at = shared_file(path)
        system.create_dir(at.rpartition("/")[0])
        with system.open_output_stream(at, compression=None) as raw, gzip.GzipFile("", "wb", 1, raw, 0) as out:
            for b in batches:
                for page_id, url, html, first in zip(b["page_id"], b["url"], b["html"], b["refers_to"], strict=True):
                    out.write(record_bytes(None if pd.isna(page_id) else int(page_id), url, html.encode(),
                                           None if pd.isna(first) else int(first)))
        yield pd.DataFrame({"path": [path]})

    # Ids go as text: a column with NULLs would turn them into floating-point numbers.
    rows = pages.select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    return materialise(rows.mapInPandas(write, "path string"), "archives")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite whole-file gzip archives (``path``) record by record into ``folder``.

    Returns the index: ``path, offset, length`` of every record's member.  The same index lies beside each file as JSON
    lines, ``<file>.index``.  An archive is inflated once, as a stream, and only one record is held in memory.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for source in (p for b in batches for p in b["path"]):
            target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            (system, at), (old, old_at) = shared_file(target), shared_file(source)
            system.create_dir(at.rpartition("/")[0])
            rows, offset = [], 0
            with (old.open_input_stream(old_at, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream,
                  system.open_output_stream(at, compression=None) as out):
                while record := read_record(stream):
                    member = gzip.compress(record[0], 4, mtime=0)
                    out.write(member)
                    rows.append((target, offset, len(member)))
                    offset += len(member)
            with system.open_output_stream(f"{at}.index", compression=None) as out:
                out.write("".join(json.dumps({"offset": o, "length": n}) + "\n" for _, o, n in rows).encode())
            yield pd.DataFrame(rows, columns=["path", "offset", "length"])

    # Paths are short, so without a number Spark would merge all archives into one task.
    tasks = max(1, archives.count())
    return materialise(archives.repartitionByRange(tasks, "path").mapInPandas(rewrite, INDEX_SCHEMA), "archive-index")


def read_archives(index: DataFrame, part_bytes: int = 32 << 20) -> DataFrame:
    """Read the records that ``index`` names, each from its own offset, in parts of about ``part_bytes``.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``; a revisit has the size and
    digest of the full payload and no ``payload``.  A response whose payload does not have the size and digest of its
    headers is an error.  A task holds ``BATCH_BYTES`` of payloads, or one that is longer.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, members in batch.groupby("path"):
                system, at = shared_file(path)
                rows, held = [], 0
                with system.open_input_file(at) as f:
                    for offset, length in zip(members["offset"], members["length"], strict=True):
                        f.seek(offset)
                        rows.append(_parsed(zlib.decompress(f.read(length), wbits=31)))
                        held += len(rows[-1][-1] or b"")
                        if held >= BATCH_BYTES:
                            yield frame(rows)
                            rows, held = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                           "payload"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    part = F.floor(F.col("offset") / part_bytes)
    tasks = max(1, index.select("path", part).distinct().count())
    parts = index.repartition(tasks, "path", part).sortWithinPartitions("path", "offset")
    return parts.mapInPandas(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long, payload binary")


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = block[:int(headers["content-length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    ids = [re.search(r"\d*>$", headers.get(k, ">"))[0][:-1] for k in ("warc-record-id", "warc-refers-to")]
    page_id, refers_to = (int(x) if x else None for x in ids)
    kind = headers["warc-type"]
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"the payload of {headers['warc-record-id']} does not match its headers")
    return page_id, headers["warc-target-uri"], size, digest, kind, refers_to, payload if kind == "response" else None


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) under ``folder`` and return the records read back.

    A NULL ``html`` is an empty payload.  Of pages with equal payloads the one with the smallest id is a response, and
    rows that repeat it are responses too; all others are revisits.  A NULL id is written as no id and never referred to.
    """
    archives = write_archives(with_originals(pages, min_bytes), f"{folder}/written")
    return read_archives(normalise(archives, f"{folder}/normalised"))


def run_warc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, digest and record type of every page, read back from normalised archives."""
    return archive_pages(corpus_table(spark, base_dir, "pages"), new_run_dir(spark, "warc")).drop("payload", "url")
