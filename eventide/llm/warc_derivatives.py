"""Derive metadata and plain-text records from web responses, as WARC 1.0.

Each response gives two records that refer to it: ``metadata``, with its
title, links, source headers and digest, and ``conversion``, with its text.
Records are text, so Spark's text writer makes valid WARC files of them: it
ends each record with the two line breaks that the format asks for.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_table

# Date of records whose response has none.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORD_SCHEMA = (
    "id string, record_type string, record_id string, refers_to string, target_uri string, "
    "source_digest string, block_digest string, header string, block string"
)
_BREAK = "\r\n"
_HIDDEN = re.compile(r"<(script|style|noscript|template|svg)(?=[\s/>])[^>]*>", re.I)
_CLOSED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "title")}
_PAIRED = re.compile(r"<(/?)(noscript|template|svg)(?=[\s/>])[^>]*>", re.I)
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_ANCHOR = re.compile(r"<a\s[^>]*>", re.I)
_HREF = re.compile(r"\bhref\s*=\s*", re.I)
_VALUE = re.compile(r""""([^"]*)"|'([^']*)'|([^\s"'>]+)""")
_BLOCK = re.compile(
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|head|header|hr|html"
    r"|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!?][^>]*>", re.I)


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _tags_end(page: str) -> int:
    """End of the last tag. A search for tags that stops there never runs on
    from an open tag to the end of a long page."""
    return page.rfind(">") + 1


def visible(page: str) -> str:
    """The page without comments, scripts, styles and hidden elements. A
    comment, script or style that nothing closes runs to the end of the page. Of
    another hidden element that is never closed, or a self-closing svg, only the
    tag goes."""
    ends, opened, last = {}, {"noscript": [], "template": [], "svg": []}, _tags_end(page)
    for tag in _PAIRED.finditer(page, 0, last):
        starts = opened[tag[2].lower()]
        if tag[1]:
            if starts:
                ends[starts.pop()] = tag.end()
        elif not (tag[2].lower() == "svg" and tag[0].endswith("/>")):
            starts.append(tag.start())
    parts, at, comment = [], 0, page.find("<!--")
    found = _HIDDEN.search(page, 0, last)
    while found or comment >= 0:
        if comment >= 0 and (not found or comment < found.start()):
            start, end = comment, page.find("-->", comment + 4) + 3
            end = end if end > 2 else len(page)
        else:
            start, end = found.start(), ends.get(found.start(), found.end())
            if closing := _CLOSED.get(found[1].lower()):
                close = closing.search(page, found.end())
                end = close.end() if close else len(page)
        parts.append(page[at:start])
        at = end
        if 0 <= comment < at:
            comment = page.find("<!--", at)
        if found and found.start() < at:
            found = _HIDDEN.search(page, at, last)
    return " ".join([*parts, page[at:]])


def _titles(page: str) -> list[tuple[int, int, int, int]]:
    """Start, start of the text, end of the text and end of each title."""
    found, at, last = [], 0, _tags_end(page)
    while (tag := _TITLE.search(page, at, last)) and (close := _CLOSED["title"].search(page, tag.end())):
        found.append((tag.start(), tag.end(), close.start(), close.end()))
        at = close.end()
    return found


def _links(page: str) -> Iterator[str]:
    """Targets of the page's anchors, as written."""
    at, last = 0, _tags_end(page)
    while tag := _ANCHOR.search(page, at, last):
        at = tag.end()
        href = _HREF.search(page, tag.start(), tag.end())
        if href and (value := _VALUE.match(page, href.end())):
            yield value[1] or value[2] or value[3] or ""
            at = max(at, value.end())


def plain_text(page: str) -> str:
    """Readable text of a page: scripts and comments go, blocks end lines."""
    seen = visible(page)
    parts, at = [], 0
    for start, _, _, end in _titles(seen):
        parts.append(seen[at:start])
        at = end
    body = " ".join([*parts, seen[at:]]).replace("\n", " ").replace("\r", " ")
    last = _tags_end(body)
    text = html.unescape(_TAG.sub("", _BLOCK.sub("\n", body[:last])) + body[last:])
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def page_facts(page: str, uri: str) -> list[tuple[str, str]]:
    """Title and absolute links of a page, in order, each link once."""
    seen = visible(page)
    facts = [("title", " ".join(html.unescape(seen[a:b]).split())) for _, a, b, _ in _titles(seen)[:1]]
    links = (html.unescape(link).strip() for link in _links(seen))
    return facts + [("outlink", link) for link in dict.fromkeys(_absolute(uri, x) for x in links if x)]


def _absolute(uri: str, link: str) -> str:
    try:
        return _line(urljoin(uri, link))
    except ValueError:
        return _line(link)


def _line(value: str) -> str:
    """A header value must not break the line."""
    return " ".join(value.split())


def record(kind: str, response_id: str, uri: str, date: str, content_type: str, block: str) -> tuple[str, str, str]:
    """Id, block digest and header of one derived record."""
    own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response_id} {kind}')}>"
    data = block.encode("utf-8", "replace")
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", response_id), ("WARC-Target-URI", uri),
        ("WARC-Date", date), ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type), ("Content-Length", str(len(data))),
    ]
    header = "WARC/1.0" + _BREAK + "".join(f"{k}: {_line(v)}{_BREAK}" for k, v in fields if v)
    return own_id, digest(data), header


def derive_records(responses: DataFrame) -> DataFrame:
    """Two linked records for every response.

    ``responses`` has id, record_id (``<urn:uuid:...>``), uri, date, headers
    (the source's HTTP headers as text), digest (of the payload) and payload.
    A null payload counts as empty, a null digest is computed, a null uri and
    null headers are left out, a null date becomes UNKNOWN_DATE, and a null
    record_id is derived from the id, uri and payload. Repeated rows each give
    their records, with equal ids; other columns are ignored.
    """
    columns = ("id", "record_id", "uri", "date", "headers", "digest", "payload")
    rows = responses.select(*[F.col(c).cast("string").alias(c) for c in columns])

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                made = []
                for row in batch.slice(at, 500).to_pylist():
                    page, uri, date = row["payload"] or "", row["uri"] or "", row["date"] or UNKNOWN_DATE
                    source = row["digest"] or digest(page.encode("utf-8", "replace"))
                    response = row["record_id"] or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{row["id"]} {uri} {source}')}>"
                    facts = [("source-payload-digest", source)]
                    facts += [("source-header", _line(h)) for h in (row["headers"] or "").splitlines() if h.strip()]
                    facts += page_facts(page, uri)
                    blocks = (
                        ("metadata", "application/warc-fields", "".join(f"{k}: {v}{_BREAK}" for k, v in facts)),
                        ("conversion", "text/plain; charset=utf-8", plain_text(page)),
                    )
                    for kind, content_type, block in blocks:
                        own, block_digest, header = record(kind, response, uri, date, content_type, block)
                        made.append((row["id"], kind, own, response, row["uri"], source, block_digest, header, block))
                names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*made)], names=names)

    return rows.mapInArrow(derive, RECORD_SCHEMA)


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write derived records as WARC files."""
    lines = records.select(F.concat("header", F.lit(_BREAK), "block").alias("value"))
    lines.write.option("lineSep", _BREAK * 2).option("compression", compression).text(path)


def responses_of_pages(pages: DataFrame) -> DataFrame:
    """Crawled pages as responses; the table keeps no headers or dates."""
    missing = F.lit(None).cast("string")
    return pages.select(
        F.col("page_id").alias("id"), missing.alias("record_id"), F.col("url").alias("uri"), missing.alias("date"),
        missing.alias("headers"), missing.alias("digest"), F.col("html").alias("payload"))


def derive_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and text records of every crawled page."""
    records = derive_records(responses_of_pages(read_table(spark, tables_dir, "pages")))
    return records.withColumn("page_id", F.col("id").cast("long")).select("page_id", *[c for c in records.columns if c != "id"])
