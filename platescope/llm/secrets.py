"""Secrets in texts: spans that look like credentials, and encoded keys confirmed by their structure.

Besides three textual patterns, long base64 and hex runs are decoded and
reported only if they parse as what they claim to be: a private key whose
nested DER or SSH lengths add up, or a signed token whose header and payload
are JSON and whose header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from platescope.llm.batches import map_texts
from platescope.sources.tables import read_table

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]+")
# Where the base64 text of a key can begin: with a DER sequence or the name of the OpenSSH format, also after a written-out line break.
SSH_MAGIC = b"openssh-key-v1\0"
SSH_OPENING = base64.b64encode(SSH_MAGIC).decode()
OPENING = re.compile(rf"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:M[A-P][A-Za-z0-9+/]{{10}}|{SSH_OPENING})")
DIGITS = re.compile(r"[A-Za-z0-9+/]+")
# Between two lines of a key: a line break, real or written out, and indentation.
FOLD = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*(?![A-Za-z0-9_-])")

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "signed")


def base_spans(text: str) -> Iterator[tuple[int, int, str]]:
    for m in ASSIGNMENT.finditer(text):
        if m.end(1) - m.start(1) >= 12:
            yield m.start(), m.end(), "assign"
    for kind, pattern, least in (("access", ACCESS_KEY, 18), ("hex", HEX_RUN, 16)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least:
                yield m.start(), m.end(), kind


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of successive DER elements; None unless their lengths fill ``data`` exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            octets = size & 0x7F
            if not 1 <= octets <= 4 or at + octets > len(data):
                return None
            size, at = int.from_bytes(data[at : at + octets], "big"), at + octets
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """A private key in PKCS#1, PKCS#8, encrypted PKCS#8 or SEC1 form."""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30 or not (inner := der_items(outer[0][1])):
        return False
    tags = [tag for tag, _ in inner]
    if tags[:1] == [0x02] and len(tags) >= 9 and set(tags[:9]) == {0x02}:  # version, modulus, exponents, primes
        return True
    if tags[:3] == [0x02, 0x30, 0x04] or tags == [0x30, 0x04]:  # algorithm, then the wrapped key
        algorithm = der_items(inner[tags.index(0x30)][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    return tags[:2] == [0x02, 0x04] and inner[0][1] == b"\x01" and len(inner[1][1]) >= 16  # elliptic curve key


def der_size(head: bytes) -> int | None:
    """Bytes of a DER key by its outer header; None if the bytes do not begin one."""
    octets = head[1] & 0x7F if head[1] >= 0x80 else 0
    if head[0] != 0x30 or octets > 4 or head[1] == 0x80 or head[2 + octets] not in (0x02, 0x30):
        return None
    return 2 + octets + (int.from_bytes(head[2 : 2 + octets], "big") if octets else head[1])


class Encoded:
    """The bytes of base64 digits from ``start`` on, decoded only where they are read."""

    def __init__(self, digits: str, start: int):
        self.digits, self.start = digits, start

    def __len__(self) -> int:
        return (len(self.digits) - self.start) * 3 // 4

    def __getitem__(self, part: slice) -> bytes:
        first, stop = part.start or 0, min(part.stop, len(self))
        digits = self.digits[self.start + first // 3 * 4 : self.start - (-stop // 3) * 4]
        return (from_base64(digits) or b"")[first % 3 :][: max(0, stop - first)]


def ssh_size(data: bytes | Encoded) -> int | None:
    """Bytes of an OpenSSH private key: three names, a key count, then length-prefixed keys. None if it is none."""
    if data[: len(SSH_MAGIC)] != SSH_MAGIC:
        return None
    at = len(SSH_MAGIC)
    for field in range(3 + 2):
        if field == 3:
            if data[at : at + 4] != b"\0\0\0\1":
                return None
            at += 4
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        if at > len(data):
            return None
    return at


def is_ssh_key(data: bytes) -> bool:
    return ssh_size(data) == len(data)


def from_base64(run: str) -> bytes | None:
    digits = "".join(run.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(digits + "=" * (-len(digits) % 4), validate=True)
    except binascii.Error:
        return None


def is_signed_token(token: str) -> bool:
    """A signed token: a JSON header that names its algorithm, and a JSON payload."""
    try:
        header, payload = (json.loads(from_base64(part) or b"") for part in token.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


class EncodedLines:
    """Successive lines of base64 digits, read once for all keys that may begin on one of them."""

    def __init__(self, text: str, at: int):
        self.begins: dict[int, int] = {}  # where a line starts in the text, and in the joined digits
        self.ends: list[int] = []
        self.sizes: list[int] = []  # digits up to the end of each line
        parts, size = [], 0
        while line := DIGITS.match(text, at):
            self.begins[at] = size
            size += len(line[0])
            parts.append(line[0])
            self.ends.append(line.end())
            self.sizes.append(size)
            if not (fold := FOLD.match(text, line.end())):
                break
            at = fold.end()
        self.digits = "".join(parts)

    def key_end(self, text: str, start: int) -> int | None:
        """Where the base64 text of a private key from ``start`` ends; None if there is no key.

        The key states its own length, so that text on the next line is not
        taken for a part of it, and a length beyond the last line rules it out.
        """
        begin = self.begins[start]
        data = Encoded(self.digits, begin)
        size = ssh_size(data) if text.startswith(SSH_OPENING, start) else der_size(data[:9])
        if not size or size > len(data):
            return None
        last = begin - (-size * 4 // 3)
        line = bisect_left(self.sizes, last)
        if self.sizes[line] != last or not (is_der_key(whole := data[:size]) or is_ssh_key(whole)):
            return None
        end = self.ends[line]
        return end + len(text[end : end + 2]) - len(text[end : end + 2].lstrip("="))


def confirmed_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans whose decoded bytes have the structure of a private key or signed token."""
    end, lines = 0, None
    for m in OPENING.finditer(text):
        if m.start() < end:
            continue
        if lines is None or m.start() not in lines.begins:
            lines = EncodedLines(text, m.start())
        if found := lines.key_end(text, m.start()):
            end = found
            yield m.start(), end, "key"
    for m in HEX_BYTES.finditer(text):
        if is_der_key(data := bytes.fromhex(m[0])) or is_ssh_key(data):
            yield m.start(), m.end(), "key"
    for m in SIGNED_TOKEN.finditer(text):
        if is_signed_token(m[0]):
            yield m.start(), m.end(), "signed"


# Every text with a span of either group matches its expression; they are linear in the text.
MAY_HOLD_BASE = r"(?i:password|passwd|secret|token|api_?key)[\"' :=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"
MAY_HOLD_ENCODED = r"[A-Za-z0-9+/_-]{32}|eyJ[A-Za-z0-9_-]+\."


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and its secrets as ``spans``: ``kind:start:end`` by start, comma-joined.

    Positions count code points, ends are exclusive. Kinds are assign, access,
    hex, key (decoded private keys) and signed (signed tokens), with a count
    column each. Null and empty texts have none; repeated rows are each
    reported; an empty table gives no rows. ``base_spans`` holds the spans of
    the first three kinds only.
    """

    def joined(spans: list[tuple[int, int, str]]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def find(texts: pa.Array) -> list:
        rows = []
        base = pc.match_substring_regex(texts, MAY_HOLD_BASE).to_pylist()
        encoded = pc.match_substring_regex(texts, MAY_HOLD_ENCODED).to_pylist()
        for value, has_base, has_encoded in zip(texts, base, encoded):
            text = value.as_py() if has_base or has_encoded else ""
            spans = [*(base_spans(text) if has_base else ()), *(confirmed_spans(text) if has_encoded else ())]
            spans.sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
            kinds = [s[2] for s in spans]
            rows.append([*map(kinds.count, KINDS), joined([s for s in spans if s[2] in BASE_KINDS]), joined(spans)])
        return [list(column) for column in zip(*rows)]

    counts = [StructField(f"n_{kind}", LongType()) for kind in KINDS]
    fields = [*counts, StructField("base_spans", StringType()), StructField("spans", StringType())]
    return map_texts(docs, id_col, text_col, lambda: find, fields)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``, with a digest of the spans that patterns alone find."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", *(f"n_{kind}" for kind in BASE_KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_key", "n_signed"
    )
