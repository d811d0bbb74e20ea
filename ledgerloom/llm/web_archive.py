"""Derive metadata and plain-text records from the responses of a web archive.

Each response gives two WARC records that refer to it: ``metadata``, with what
its headers and page head say, and ``conversion``, the page as plain text.
Identifiers are hashes of the response's, so a task that runs again makes the
same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, record_date string, "
           "content_type string, source_digest string, block_digest string, block string")

_LINE_END = re.compile(r"\r\n|\r|\n")
#: A header's value may go on in lines that start with a space.
_FOLD = re.compile(r"(?:\r\n|\r|\n)[ \t]+")
_HIDING = re.compile(r"<!--|<(script|style|noscript|template|head)\b", re.I)
_BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|blockquote|pre)|br|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TITLE = re.compile(r"<title[^>]*>", re.I)
_LANG = re.compile(r"<html[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head", "title")}
_ENDS["comment"] = re.compile("-->")


def digest(content: bytes) -> str:
    """A labelled digest as WARC headers carry it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _shown(page: str) -> str:
    """The page without comments, scripts and the like; one without an end hides nothing."""
    kept, at, endless = [], 0, set()
    for begin in _HIDING.finditer(page):
        name = (begin[1] or "comment").lower()
        if begin.start() < at or name in endless:
            continue
        if end := _ENDS[name].search(page, begin.end()):
            kept.append(page[at:begin.start()])
            at = end.end()
        else:
            endless.add(name)
    return " ".join([*kept, page[at:]])


def _tagged(page: str) -> str:
    """The part that can hold tags.  Behind the last ``>`` each search for one would run to the end."""
    return page[:page.rfind(">") + 1]


def plain_text(page: str) -> str:
    """The visible text of a page, a line per block, without empty lines."""
    shown = _shown(page).replace("\n", " ")
    tagged = _tagged(shown)
    text = _TAG.sub("", _BREAK.sub("\n", tagged)) + shown[len(tagged):]
    return "\n".join(line for line in map(_one_line, text.split("\n")) if line)


def _head_fields(page: str) -> Iterator[tuple[str, str]]:
    """The page's title, language and links, as far as it has them."""
    page = _tagged(page)
    if (begin := _TITLE.search(page)) and (end := _ENDS["title"].search(page, begin.end())):
        yield "title", _one_line(page[begin.end():end.start()])
    tags = [tag.start() for tag in _TAG.finditer(page)]
    languages = (_LANG.match(page, at) for at in tags if page[at + 1:at + 5].lower() == "html")
    if found := next(filter(None, languages), None):
        yield "language", _one_line(found[1])
    links = (_LINK.match(page, at) for at in tags if page[at + 1] in "aA")
    for link in dict.fromkeys(_one_line(found[1] or found[2] or found[3]) for found in links if found):
        yield "outlink", link


def metadata_fields(headers: str, page: str, source_digest: str) -> str:
    """The block of a metadata record: one ``name: value`` a line.

    All response headers come first, in their order and as often as they occur.
    """
    status, *lines = _LINE_END.split(_FOLD.sub(" ", headers or ""))
    given = [line.partition(":") for line in lines]
    given = "".join(f"{name.strip().lower()}: {value.strip()}\r\n" for name, colon, value in given if colon)
    fields = [("source-payload-digest", source_digest)]
    fields += _head_fields(page)
    first = f"http-status: {status}\r\n" if status else ""
    return first + given + "".join(f"{k}: {v}\r\n" for k, v in fields if v)


def derive_records(responses: DataFrame) -> DataFrame:
    """The metadata and the conversion record of each response.

    ``responses`` needs ``record_id``, ``target_uri``, ``record_date``,
    ``http_headers``, ``payload`` (the page) and ``payload_digest``; a NULL digest
    is computed.  NULL or empty payloads give an empty conversion record, NULL
    headers none of their fields.  A response without ``record_id`` gives
    records that refer to nothing; repeated rows give repeated records.
    """
    needed = ["record_id", "target_uri", "record_date", "http_headers", "payload", "payload_digest"]
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                rows = []
                for source in whole.slice(at, 500).to_pylist():
                    page = source["payload"] or ""
                    kept = source["payload_digest"] or digest(page.encode())
                    for kind, form, block in (
                            ("metadata", "application/warc-fields", metadata_fields(source["http_headers"], page, kept)),
                            ("conversion", "text/plain; charset=utf-8", plain_text(page))):
                        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {source['record_id']} {source['target_uri']} {kept}")
                        rows.append((f"<urn:uuid:{name}>", kind, source["record_id"], source["target_uri"],
                                     source["record_date"], form, kept, digest(block.encode()), block))
                yield pa.record_batch([pa.array(c, pa.string()) for c in zip(*rows)], names)

    return responses.select(*needed).mapInArrow(run, RECORDS)


def serialized(records: DataFrame) -> DataFrame:
    """``value``: each record as WARC text, without the two line ends that close it."""
    def header(name: str, column: str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.col(column), F.lit("\r\n"))

    optional = [F.coalesce(header(n, c), F.lit("")) for n, c in (
        ("WARC-Refers-To", "refers_to"), ("WARC-Target-URI", "target_uri"), ("WARC-Date", "record_date"))]
    return records.select(F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", "record_type"), header("WARC-Record-ID", "record_id"), *optional,
        header("WARC-Block-Digest", "block_digest"), header("Content-Type", "content_type"),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), F.col("block")).alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed WARC files, one per partition."""
    serialized(records).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
