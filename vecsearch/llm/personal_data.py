"""Find and mask personal data: emails, IP addresses, payment cards and phone numbers.

Rules find the standard formats. A character tagger adds what they miss, such as phone
numbers in national formats. All it can find holds a digit or an @, so it reads the text
around those, in overlapping windows whose labels are decided together. A span it adds must
pass the kind's own check (number of digits, card checksum, address parts), stand apart from
letters and digits, and not overlap a span of the rules.

Null texts count as empty. Spans count code points, end exclusive. Rows are independent.
"""

from __future__ import annotations

import hashlib
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsearch.llm.tagger import KINDS, Tagger
from vecsearch.session import ship_package

SIGN = re.compile(r"[0-9@]+")
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARGIN = 24
Span = tuple[int, str, int]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    doubled = [int(c) for c in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def passes(kind: str, value: str) -> bool:
    """The check of each kind that its format alone does not tell."""
    if kind == "ip":
        parts = value.split(".")
        return len(parts) == 4 and all(p.isdigit() and len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(number := digits(value)) <= 19 and passes_luhn(number)
    if kind == "phone":
        return 10 <= len(digits(value)) <= 15
    return "@" in value and "." in value.partition("@")[2]


def rule_spans(text: str) -> list[Span]:
    """Spans of the rules, by start and then kind; those of one kind never overlap."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        local = at - free - len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            found.append((at - local, "email", domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for kind, pattern in (("ip", ADDRESS), ("card", CARD), ("phone", PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if passes(kind, m.group())]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text within ``MARGIN`` characters of a digit or an @, joined where they meet."""
    out: list[tuple[int, int]] = []
    for m in SIGN.finditer(text):
        lo, hi = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if out and lo <= out[-1][1]:
            out[-1] = out[-1][0], hi
        else:
            out.append((lo, hi))
    return out


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For every text, the spans of the rules and all spans, both in order."""
    rules = [rule_spans(t) if SIGN.search(t) else [] for t in texts]
    parts = [(i, lo, hi) for i, t in enumerate(texts) for lo, hi in stretches(t)]
    added: list[list[Span]] = [[] for _ in texts]
    for (i, lo, _), spans in zip(parts, tagger.spans([texts[i][lo:hi] for i, lo, hi in parts])):
        text = texts[i]
        for a, kind, b in spans:
            a, b = a + lo, b + lo
            apart = not text[a - 1:a].isalnum() and not text[b:b + 1].isalnum()
            if apart and passes(kind, text[a:b]) and not any(x < b and a < y for x, _, y in rules[i]):
                added[i].append((a, kind, b))
    return [(r, sorted(r + x, key=lambda s: (s[0], KINDS.index(s[1])))) for r, x in zip(rules, added)]


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, kind, b in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlaps are masked once."""
    out, at = [], 0
    for a, kind, b in spans:
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def _map_texts(docs: DataFrame, columns: list[str], text: str, schema: str, values) -> DataFrame:
    ship_package(docs.sparkSession)
    payload = docs.sparkSession.sparkContext.broadcast(Tagger.load())
    names = [*columns, *(f.split(" ")[0] for f in schema.split(", "))]

    def kernel(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                texts = [t or "" for t in part.column(len(columns)).to_pylist()]
                rows = values(texts, find_spans(texts, payload.value))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(columns)], *rows], names)

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.select(*columns, F.col(text).alias("searched_text")).mapInArrow(kernel, kinds + schema)


def personal_data(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_email, n_ip, n_card, n_phone, base_sha256, spans)`` for every row: counts and
    digest of the rules' spans, and the list of all spans as ``kind:start:end``."""
    def values(texts, found):
        counts = [pa.array([sum(s[1] == kind for s in rules) for rules, _ in found], pa.int64()) for kind in KINDS]
        return [*counts, pa.array([hashlib.sha256(listed(rules).encode()).hexdigest() for rules, _ in found], pa.string()),
                pa.array([listed(spans) for _, spans in found], pa.string())]

    counts = ", ".join(f"n_{kind} BIGINT" for kind in KINDS)
    return _map_texts(docs, [id_col], text, f"{counts}, base_sha256 STRING, spans STRING", values)


def mask_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text`` masked; null texts stay null."""
    given = docs.toDF(*(f"given_{c}" for c in docs.columns))  # names that the steps below don't use
    whole = f"given_{text}"
    rest = [c for c in given.columns if c != whole]
    out = _map_texts(given.withColumn("was_null", F.col(whole).isNull()), [*rest, "was_null"], whole, "masked_text STRING",
                     lambda texts, found: [pa.array([masked(t, spans) for t, (_, spans) in zip(texts, found)], pa.string())])
    return out.withColumn(whole, F.when(~F.col("was_null"), F.col("masked_text"))).select(given.columns).toDF(*docs.columns)
