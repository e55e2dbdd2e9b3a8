"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a version block whose second line names the version
and whose third line names the fields of the record headers. Each record is
a header line of blank-separated fields, the last of which declares the
length of the block that follows. The converter reads blocks by these
declared lengths and gives each record what WARC demands and ARC lacks: a
record identifier, an ISO timestamp, a record type and a payload digest.
Records whose payload an earlier record already holds become ``revisit``
records, which carry the HTTP headers and the digest, not the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored

#: Fields of a record's header line by the first digit of the version block.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "code", "checksum", "location", "offset", "file", "length"],
}
ARC_SCHEMA = (
    "archive string, offset bigint, url string, ip string, archived string, content_type string, "
    "http_header string, payload binary, payload_bytes bigint, payload_digest string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, url string, warc_date string, refers_to string, "
    "http_header string, payload binary, payload_bytes bigint, payload_digest string"
)
END_OF_RECORD = "\r\n\r\n"


def plain(content: bytes) -> bytes:
    """The bytes of an archive, unpacked if they are gzip members."""
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(wbits=31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out) if out else content


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[str, bytes]:
    """HTTP header and payload of a block; a block without header is all payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("latin-1"), payload


def parse_arc(content: bytes) -> Iterator[dict]:
    """The records of one ARC file, without its version block.

    Blank lines between records are skipped. A header line that does not
    have the version's fields, or a block cut short, raises an error.
    """
    at, fields = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        start, at = at, end + 1
        if not line:
            continue
        parts = line.split(" ")
        if fields is None and not line.startswith("filedesc://"):
            raise ValueError("an ARC file starts with its version block")
        if fields is not None and len(parts) != len(fields):
            raise ValueError(f"record header at byte {start} has {len(parts)} fields, not {len(fields)}")
        length = int(parts[-1])
        block = content[at : at + length]
        if len(block) != length:
            raise ValueError(f"record at byte {start} declares {length} bytes and has {len(block)}")
        at += length
        if fields is None:
            fields = ARC_FIELDS[block[:1].decode("ascii")]
        else:
            yield dict(zip(fields, parts)) | {"start": start, "block": block}


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files in a folder, one file a row group.

    An archive is held in memory by the task that reads it; ARC files have
    a target size (100 MB by convention) that the writer keeps.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                for record in parse_arc(plain(content)):
                    header, payload = split_http(record["block"])
                    rows.append((name, record["start"], record["url"], record["ip"], record["date"], record["type"], header, payload, len(payload), digest(payload)))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    columns = [c.split()[0] for c in ARC_SCHEMA.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(parse, ARC_SCHEMA)


def default_identifier() -> Column:
    """A UUID URN that depends on the record's place in its archive alone."""
    h = F.md5(F.concat_ws(":", F.element_at(F.split("archive", "/"), -1), "offset"))
    return F.concat(F.lit("urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))


def convert(
    records: DataFrame,
    order_by: Column | None = None,
    identifier: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """WARC records (``record text``) for ARC records as ``read_arc`` gives them.

    Of records with equal payloads of at least ``min_revisit_bytes`` the
    first by ``order_by`` (its values are unique; by default the identifier)
    is the response; the others are revisits that refer to it.
    """
    identifier = default_identifier() if identifier is None else identifier
    rows = records.withColumn("record_id", identifier)
    rows = rows.withColumn("position", F.col("record_id") if order_by is None else order_by)
    large = F.col("payload_bytes") >= min_revisit_bytes
    firsts = stored(
        rows.where(large)
        .groupBy("payload_digest")
        .agg(F.min(F.struct("position", "record_id")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("payload_digest", F.col("first.record_id").alias("first_id")),
        "first-payloads",
    )
    rows = rows.join(firsts, "payload_digest", "left")
    revisit = F.coalesce(large & (F.col("first_id") != F.col("record_id")), F.lit(False))
    date = F.regexp_replace(
        F.rpad("archived", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z"
    )
    http = F.when(F.col("http_header") != "", F.concat("http_header", F.lit(END_OF_RECORD))).otherwise("")
    block = F.concat(http.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), "first_id", F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return rows.select(F.concat(header, F.lit(END_OF_RECORD), block.cast("string")).alias("record"))


def write_warc(warc_records: DataFrame, path: str, records_per_file: int = 2000) -> None:
    """Write WARC records to gzip-compressed archives in a new folder.

    The text writer puts two line ends after each row, which is how WARC
    ends a record; bytes that are not UTF-8 pass unchanged.
    """
    warc_records.write.option("lineSep", END_OF_RECORD).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file
    ).text(path)


def parse_warc(content: bytes) -> Iterator[tuple[dict, bytes]]:
    """Header fields (names in lower case) and block of every record."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(fields["content-length"]) + 4
        yield fields, content[start : at - 4]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder.

    Payload length and digest of a response are those of the bytes read; a
    revisit has no payload, so they come from its headers.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bare = lambda x: x and x.strip("<>")
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_warc(plain(content)):
                    header, payload = split_http(block)
                    size, sha1 = len(payload), None
                    if fields["warc-type"] == "revisit":
                        sha1 = fields["warc-payload-digest"].removeprefix("sha1:")
                        declared = re.search(r"(?im)^content-length:\s*(\d+)", header)
                        size = int(declared[1]) if declared else None
                    rows.append((bare(fields["warc-record-id"]), fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"], bare(fields.get("warc-refers-to")), header, payload, size, sha1 or digest(payload)))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    columns = [c.split()[0] for c in WARC_SCHEMA.split(", ")]
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, WARC_SCHEMA)
