"""Web pages written as WARC archives and read back, one bounded chunk at a time.

A payload is cut into chunks before it is written. Each chunk is a row of its own and becomes
one WARC record: the first segment of a response or a ``continuation`` of it. A payload of any
size thus passes as many small rows, and its digest is carried from chunk to chunk.

Payloads that other pages repeat are written once; the other pages get ``revisit`` records that
refer to the page with the smallest page_id.

Spark's own text source writes and reads the archives, so they can be in any store it reaches.
Records are told apart by their version line. A payload that contains its text is cut inside
it, and a URL has its full stop escaped, so the line never occurs within a record.

Defined cases: a null html is an empty payload; a null page_id or url has no header line and is
read back as null; repeated rows are written as separate records; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridspike.session import new_work_dir

CHUNK_BYTES = 1 << 20
#: Payloads below this size are always written in full.
LEAST_SHARED_BYTES = 100

_FORMAT = "WARC/1.1"
_VERSION = f"{_FORMAT}\r\n"
_SEGMENTS = ("record_id string, page_id bigint, record_type string, refers_to bigint, segment int, "
             "payload binary, payload_bytes bigint, payload_digest string")
_RECORDS = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files below ``path``."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                        F.octet_length(html).alias("size"), F.sha2(html.cast("binary"), 256).alias("digest"))
    owners = (rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("owner"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    revisit = F.col("owner").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("owner"))

    # Cut inside the text of a version line, then by size.
    written = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    parts = F.when(F.contains(written, F.lit(_FORMAT)), F.split(written, r"(?<=WARC/1\.)(?=1)")).otherwise(F.array(written))
    chunks = F.flatten(F.transform(parts, lambda part: F.transform(
        F.sequence(F.lit(0), (F.greatest(F.octet_length(part) - 1, F.lit(0)) / chunk_bytes).cast("int")),
        lambda i: F.substring(part.cast("binary"), i * chunk_bytes + 1, F.lit(chunk_bytes)))))
    records = (rows.join(owners, "digest", "left")
               .select("page_id", "url", "size", "digest", "owner", revisit.alias("revisit"), F.uuid().alias("record"), chunks.alias("chunks"))
               .select("*", F.size("chunks").alias("segments"), F.posexplode("chunks").alias("at", "chunk")).drop("chunks"))

    def line(name: str, value, when=None):
        text = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        return F.coalesce(text if when is None else F.when(when, text), F.lit(""))

    first = F.col("at") == 0
    urn = F.concat(F.lit("<urn:uuid:"), F.col("record"), F.lit(">"))
    header = F.concat(
        F.lit(_VERSION),
        line("WARC-Type", F.when(~first, F.lit("continuation")).when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.when(first, urn).otherwise(F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.replace(F.regexp_replace("url", r"[\x00-\x20]+", "%20"), F.lit(_FORMAT), F.lit("WARC/1%2E1"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")), first),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), first & F.col("revisit")),
        line("WARC-Segment-Number", F.col("at") + 1, F.col("segments") > 1),
        line("WARC-Segment-Origin-ID", urn, ~first),
        line("WARC-Segment-Total-Length", F.col("size"), (F.col("segments") > 1) & (F.col("at") + 1 == F.col("segments"))),
        line("Page-ID", F.col("page_id")),
        line("Refers-To-Page-ID", F.col("owner"), F.col("revisit")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length("chunk")), F.lit("\r\n"))
    block = F.concat(header.cast("binary"), F.col("chunk")).cast("string")
    records.select(block.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _SEGMENTS.split(", ")]
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string())
    for batch in batches:
        out = []
        for value in batch["value"]:
            head, _, rest = value.as_py().partition(b"\r\n\r\n")
            if not head:
                continue  # what stands before the first version line
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
            payload = rest[:int(fields["Content-Length"])]
            number = fields.get("WARC-Segment-Number")
            whole = number is None
            out.append((fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
                        int(fields["Page-ID"]) if "Page-ID" in fields else None, fields["WARC-Type"],
                        int(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None, int(number or 1),
                        None if whole else payload, len(payload) if whole else None,
                        hashlib.sha256(payload).hexdigest() if whole else None))
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments sorted by record and number to one row per record, with a running digest."""
    names = [field.split()[0] for field in _RECORDS.split(", ")]
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
    current, first, digest, size = None, None, None, 0
    for batch in batches:
        out = []
        for record, page_id, kind, refers_to, payload in zip(
                *(batch[c].to_pylist() for c in ("record_id", "page_id", "record_type", "refers_to")), batch["payload"]):
            if record != current:
                if first is not None:
                    out.append((*first, size, digest.hexdigest()))
                current, first, digest, size = record, (page_id, kind, refers_to), hashlib.sha256(), 0
            digest.update(payload.as_py())
            size += len(payload.as_py())
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)
    if first is not None:
        yield pa.record_batch([pa.array([c], t) for c, t in zip((*first, size, digest.hexdigest()), kinds)], names=names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Sizes and digests are measured from the payload; a revisit has those of the response it refers to.
    """
    segments = (spark.read.option("lineSep", _VERSION).text(path)
                .select(F.col("value").cast("binary").alias("value")).mapInArrow(_parsed, _SEGMENTS))
    columns = [field.split()[0] for field in _RECORDS.split(", ")]
    chunked = (segments.where("payload is not null").repartition("record_id").sortWithinPartitions("record_id", "segment")
               .mapInArrow(_joined, _RECORDS))
    records = segments.where("payload is null").select(*columns).unionByName(chunked)
    full = (records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"))
            .agg(F.max(F.struct("payload_bytes", "payload_digest")).alias("full")))
    revisits = (records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(full, "refers_to", "left")
                .select("page_id", "full.payload_bytes", "full.payload_digest", "record_type", "refers_to"))
    return (records.where("record_type = 'response'")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").unionByName(revisits))


def archived(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write ``pages`` to a new folder of archives and return what they hold."""
    path = new_work_dir(pages.sparkSession, "warc")
    write_archives(pages, path, chunk_bytes)
    return read_archives(pages.sparkSession, path)
