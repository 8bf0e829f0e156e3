"""Metadata and plain text derived from archived web responses, as WARC records.

Each response record gives up to two linked records, as the WARC format has them:

* ``metadata``: title, character set, links and HTTP headers of the source, with its digests;
* ``conversion``: the visible text of an HTML or plain-text page.

Both name their source in ``WARC-Refers-To`` and keep its target address, date
and IP address. Their own ids follow from the source's id, so a repeated run or
a repeated task gives the same records. Input and output have a record per row,
which keeps memory to single records however large an archive is.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_LINE = "\r\n"
#: Source headers that derived records repeat.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address")
SOURCE_DIGESTS = ("WARC-Payload-Digest", "WARC-Block-Digest")

HIDDEN_TAGS = {"template", "noscript", "svg", "head"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "cite", "code", "em", "font", "i", "img", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "u", "wbr"}


class Message(NamedTuple):
    """A block of header lines after a first line, and what follows it."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes
    named: dict[str, str]  # the first header of each name, in lower case

    def get(self, name: str, default: str = "") -> str:
        return self.named.get(name.lower(), default)


def parse_message(data: bytes) -> Message | None:
    """Split a WARC or HTTP message; None without an end of the headers."""
    head, end, body = data.partition(b"\r\n\r\n")
    if not end:
        return None
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    pairs = [line.partition(":") for line in lines if ":" in line]
    headers = [(name.strip(), value.strip()) for name, _, value in pairs]
    return Message(first, headers, body, {name.lower(): value for name, value in reversed(headers)})


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while found := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        size = int(found[1], 16)
        if not size:
            break
        parts.append(body[found.end() : found.end() + size])
        at = found.end() + size + 2
    return b"".join(parts) if parts else body


def decoded_body(response: Message) -> bytes:
    """The HTTP body without transfer and content encodings; as it is where these are broken or unknown."""
    body = _unchunked(response.body) if "chunked" in response.get("Transfer-Encoding").lower() else response.body
    try:
        match response.get("Content-Encoding").lower():
            case "gzip" | "x-gzip":
                return gzip.decompress(body)
            case "deflate":
                return zlib.decompress(body)
    except (OSError, EOFError, zlib.error):
        pass
    return body


#: A comment, a declaration, or a tag with its slash, name and attributes. Quoted values may hold ">".
#: What is never closed reaches to the end of the page, so each character is looked at once.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z))""", re.I | re.S
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++)))?""")
#: Elements whose content is no markup, each with the pattern of its end.
RAW_TAGS = {tag: re.compile(rf"</{tag}[\s/>]", re.I) for tag in ("script", "style", "textarea", "title")}


#: A path from the root of a site, without parts that need resolving.
SITE_PATH = re.compile(r"(?:/[\w~-][\w.~-]*+)++/?(?:\?[\w=&%.-]++)?", re.A)


class Page(NamedTuple):
    """Title, links and visible text of an HTML page."""

    title: str
    base: str
    links: list[tuple[str, str]]  # tag and attribute, address
    text: str


def linked(attributes: str) -> dict[str, str]:
    """Addresses in the ``href`` and ``src`` attributes of a tag."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("href", "src") and any(values):
            found.setdefault(name, unescape("".join(values)))
    return found


def read_page(html: str) -> Page:
    """Read a page in one pass over its tags. Anything that is no valid markup counts as text."""
    title, base, links, parts, hidden = "", "", [], [], []
    at = 0

    def add(data: str) -> None:
        if data and not hidden:
            parts.append((unescape(data) if "&" in data else data).replace("\n", " "))

    while found := MARKUP.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if tag in hidden:
                del hidden[hidden.index(tag) :]
        else:
            if "=" in attributes and ("href" in (low := attributes.lower()) or "src" in low):
                addresses = linked(attributes)
                if tag == "base":
                    base = base or addresses.get("href", "")
                else:
                    links += [(f"{tag}/@{name}", addresses[name]) for name in ("href", "src") if name in addresses]
            if tag == "body":
                hidden.clear()  # a head that was never closed ends here
            elif tag in RAW_TAGS:
                end = RAW_TAGS[tag].search(html, at)
                content = html[at : end.start() if end else len(html)]
                at += len(content)
                if tag == "title":
                    title = title or " ".join(unescape(content).split())
                elif tag == "textarea":
                    add(content)
            elif tag in HIDDEN_TAGS:
                hidden.append(tag)
        if tag not in INLINE_TAGS and parts and parts[-1] != "\n":
            parts.append("\n")
    add(html[at:])
    lines = (" ".join(line.split()) for line in "".join(parts).split("\n"))
    return Page(title, base, links, "\n".join(line for line in lines if line))


def _decoded(response: Message, body: bytes) -> tuple[str, str]:
    """Text of a body and the name of its character set: the declared one, or UTF-8 where that is none."""
    declared = re.search(r"charset=[\"']?([\w.:-]+)", response.get("Content-Type"), re.I)
    in_page = re.search(rb"<meta[^>]+charset=[\"']?([\w.:-]+)", body[:4096], re.I)
    name = declared[1] if declared else in_page[1].decode() if in_page else "utf-8"
    try:
        return body.decode(name, "replace"), name.lower()
    except (LookupError, ValueError):  # unknown, or no character set that can stand for any bytes
        return body.decode("utf-8", "replace"), "utf-8"


class Derived(NamedTuple):
    refers_to: str
    record_id: str
    record_type: str
    target_uri: str
    date: str
    block_digest: str
    record: str


def _derived(source: Message, kind: str, content_type: str, block: str, extra: list[tuple[str, str]]) -> Derived:
    source_id = source.get("WARC-Record-ID")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
    data = block.encode("utf-8", "replace")
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id),
        ("WARC-Refers-To", source_id),
        *[(name, source.get(name)) for name in KEPT_HEADERS if source.get(name)],
        *extra,
        ("WARC-Block-Digest", digest(data)),
        ("Content-Type", content_type),
        ("Content-Length", str(len(data))),
    ]
    lines = ["WARC/1.1", *[f"{name}: {value}" for name, value in headers], "", ""]
    return Derived(
        source_id, record_id, kind, source.get("WARC-Target-URI"), source.get("WARC-Date"), digest(data), END_OF_LINE.join(lines) + data.decode()
    )


def derive(record: bytes | None) -> list[Derived]:
    """Records derived from one WARC response record; none from anything else."""
    source = parse_message(record or b"")
    if source is None or source.get("WARC-Type") != "response" or not source.get("WARC-Record-ID"):
        return []
    length = source.get("Content-Length")
    block = source.body[: int(length)] if re.fullmatch("[0-9]{1,18}", length) else source.body
    response = parse_message(block)
    if response is None:
        return []
    body = decoded_body(response)
    decoded, charset = _decoded(response, body)
    kind = response.get("Content-Type", "text/html").partition(";")[0].strip().lower()
    fields = [("http-status", response.first_line), ("charset", charset)]
    fields += [(f"source-{name.lower()}", source.get(name)) for name in SOURCE_DIGESTS if source.get(name)]
    if source.get("WARC-Payload-Digest").startswith("sha1:"):
        fields.append(("payload-digest-valid", str(source.get("WARC-Payload-Digest") == digest(response.body)).lower()))
    text = None
    if kind in ("text/html", "application/xhtml+xml"):
        page = read_page(decoded)
        text = page.text
        fields.append(("title", page.title))
        base = urljoin_or_none(source.get("WARC-Target-URI"), page.base) or source.get("WARC-Target-URI")
        origin = re.match(r"https?://[^/?#]+", base)
        for where, to in page.links:
            if origin and SITE_PATH.fullmatch(to):
                link = origin[0] + to  # most links; the rest take the general way
            else:
                link = urljoin_or_none(base, to)
            if link:
                fields.append(("outlink", f"{link} {where}"))
    elif kind == "text/plain":
        text = decoded
    fields += [(f"http-header-{name.lower()}", value) for name, value in response.headers]
    lines = "".join(f"{name}: {' '.join(value.split())}{END_OF_LINE}" for name, value in fields)
    found = [_derived(source, "metadata", "application/warc-fields", lines, [])]
    if text is not None:
        extra = [("WARC-Concurrent-To", found[0].record_id)]
        found.append(_derived(source, "conversion", "text/plain; charset=utf-8", text, extra))
    return found


def urljoin_or_none(base: str, link: str) -> str | None:
    """The absolute address of a link; None if it is malformed."""
    try:
        return urljoin(base, link.strip()).replace(" ", "%20")
    except ValueError:
        return None


def derive_records(responses: DataFrame, record: str = "record", carry: tuple[str, ...] = ()) -> DataFrame:
    """Derived records of every response, one per row, after the columns ``carry`` of their source.

    ``record`` is a column of whole WARC records as binary. Null, damaged and
    other records give no row; repeated ones give repeated rows. A carried column
    named like one of the derived ones is left out.
    """
    carried = F.struct(F.lit(0).alias("_source"), *[name for name in carry if name not in Derived._fields])
    columns = ", ".join(f"{name} string" for name in Derived._fields)

    @F.arrow_udf("array<struct<" + columns.replace(" string", ":string").replace(", ", ",") + ">>")
    def derived(records: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([(name, pa.string()) for name in Derived._fields]))
        return pa.array([[x._asdict() for x in derive(one.as_py())] for one in records], kind)

    found = responses.select(carried.alias("_carried"), derived(F.col(record)).alias("_derived"))
    return found.select("_carried.*", F.inline("_derived")).drop("_source")


def write_records(derived: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write derived records as WARC files, each task its own."""
    derived.select("record").write.option("lineSep", 2 * END_OF_LINE).option("compression", compression).text(path)


def split_records(data: bytes) -> Iterator[bytes]:
    """The records of an uncompressed WARC file, by their declared lengths."""
    at = 0
    while message := parse_message(data[at:]):
        start = len(data) - len(message.body)
        end = start + int(message.get("Content-Length", "0"))
        yield data[at:end]
        at = end + 4
