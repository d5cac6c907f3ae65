"""Find passwords, keys and tokens in source code and configuration.

Fixed formats find what looks like a secret anywhere. Assignments find the rest:
a text is read as pairs of a name and what it is set to, in the syntax of common
languages and configuration files. A name that speaks of secrets marks the
literals it is set to, also through constants that were set elsewhere in the text.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanpanel.llm.words import text_slices

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# How far a word in a name speaks for a secret, and against one.
NAME_WORDS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "secrets": 1.0,
    "credential": 0.9, "credentials": 0.9, "apikey": 0.9, "token": 0.9, "auth": 0.7, "bearer": 0.9, "key": 0.6, "pin": 0.5,
    "private": 0.3, "access": 0.3, "api": 0.3, "signing": 0.3, "encryption": 0.3,
    "public": -0.6, "length": -0.6, "count": -0.6, "max": -0.6, "min": -0.6, "name": -0.5, "type": -0.6, "url": -0.6, "path": -0.6,
    "file": -0.5, "field": -0.6, "label": -0.6, "hint": -0.6, "expires": -0.6, "expiry": -0.6, "id": -0.3,
}
RUN_ON = re.compile("(?:password|passwd|passphrase|secret|token|apikey)$")  # words that close others without a mark, as in PGPASSWORD
CLUE = re.compile("pass|pwd|secret|credential|token|auth|bearer|key", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# A name with closing quotes or brackets, and a sign that sets it. A name is tried at its first character alone.
TARGET = re.compile(r"""(?<![\w$.-])([\w$.-]++)["'\])]*+[ \t]*+(?::=|=>|[:=])(?![=:])[ \t]*+""")
VALUE = re.compile(r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|\$\{([\w.]++)\}|([^\s"'`,;(){}\[\]<>=]++(?:={1,2}(?![^\s"'`,;(){}\[\]<>]))?)(?!\()""")
JOIN = re.compile(r"[ \t]*+\+\s*+")  # literals added up are set together
STAND_IN = re.compile(r"[x*.]+|.*(?:\$\{|\{\{|%\(|<[a-z_ -]+>|example|changeme|change_me|your[_-]|placeholder|redacted).*", re.IGNORECASE | re.DOTALL)
FULL_BITS = 40  # information of a literal that certainly is no word
FOUND = pa.struct([("name", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
FOUNDS = "array<struct<name:string,start:int,end:int,score:double>>"
SPANS = "array<struct<kind:int,start:int,end:int>>"


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all secrets in fixed formats, by start and kind."""
    spans = [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [(1, *m.span()) for m in ACCESS.finditer(text)]
    spans += [(2, *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def name_score(name: str) -> float:
    """How surely a name means a secret, from 0 to 1, by its words in snake or camel case."""
    words = {w.lower() for w in NAME_PART.findall(name)}
    known = {end[0] if (end := RUN_ON.search(w)) else w for w in words}
    return min(1.0, max(0.0, sum(NAME_WORDS.get(w, 0.0) for w in known)))


def literal_score(literal: str, quoted: bool) -> float:
    """How much a literal looks like a secret's value, from 0 to 1: its information, none for words that only stand in."""
    if not literal or STAND_IN.fullmatch(literal) or not (quoted or re.search(r"\d", literal)):
        return 0.0
    bits = -sum(n * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, bits / FULL_BITS)


def assignments(text: str) -> Iterator[tuple[str, int, list[tuple[int, int, bool]]]]:
    """Each name that is set, where its value begins, and the parts of the value as start, end and whether quoted."""
    target = TARGET.search(text)
    while target:
        parts, at = [], target.end()
        while value := VALUE.match(text, at):
            parts.append((*value.span(value.lastindex), value.lastindex < 3))
            more = JOIN.match(text, value.end())
            if not more:
                break
            at = more.end()
        yield target[1], target.end(), parts
        target = TARGET.search(text, target.end())


def named_literals(text: str, sure: float) -> list[tuple[str, int, int, float]]:
    """Literals set to names that mean secrets: name, start, end and score, by start.

    An unquoted value that is itself set somewhere stands for what it was set to
    there: right here (``a = b = "x"``), else last before, else first after.
    """
    pairs = list(assignments(text))
    places, values = defaultdict(list), {}
    for name, at, parts in pairs:
        places[name].append(at)
        values[name, at] = parts

    found: dict[tuple[int, int], tuple[float, str]] = {}
    for name_sure, name, at in sorted(((-name_score(n), n, at) for n, at, _ in pairs)):
        if -name_sure < sure:
            break
        open_values = [values.pop((name, at), [])]  # surer names came first, so each value is read once
        while open_values:
            for start, end, quoted in open_values.pop():
                known = [] if quoted else places.get(text[start:end].lstrip("$"), [])
                if known:
                    k = bisect_left(known, end)
                    k = k if k < len(known) and TARGET.match(text, start) else max(k - 1, 0)
                    open_values.append(values.pop((text[start:end].lstrip("$"), known[k]), []))
                    continue
                score = -name_sure * literal_score(text[start:end], quoted)
                if score >= sure:
                    found.setdefault((start, end), (score, name))
    return [(name, start, end, score) for (start, end), (score, name) in sorted(found.items())]


def scanner(sure: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                base, named = [], []
                for text in part.column("text"):
                    text = text.as_py() or ""
                    base.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in fixed_spans(text)])
                    found = named_literals(text, sure) if CLUE.search(text) else []
                    named.append([dict(zip(("name", "start", "end", "score"), f, strict=True)) for f in found])
                columns = [part.column("id"), pa.array(base, pa.list_(SPAN)), pa.array(named, pa.list_(FOUND))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "base", "named"])

    return scan


def find_credentials(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sure: float = 0.5) -> DataFrame:
    """Secrets in each document row.

    Returns the id, base and named. base holds what fixed formats find, as an
    array of struct<kind, start, end> with the number of the kind in ``KINDS``,
    by start and kind. named holds literals set to names that mean secrets, as an
    array of struct<name, start, end, score> by start, without quotes; a score of
    at least ``sure`` is the product of how surely the name means a secret and how
    much the literal looks like one. The two may overlap. Places are code points.

    Null and empty texts have none. Texts of any length are read whole. Repeated
    rows each get their row; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = rows.select("id", F.array().cast(SPANS).alias("base"), F.array().cast(FOUNDS).alias("named")).schema
    return rows.mapInArrow(scanner(sure), schema).withColumnRenamed("id", id_column)


def spans_text(base: Column, named: Column) -> Column:
    """All spans as ``kind:start:end`` by start, comma-joined; literals found by name are of kind ``value``."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "value")])
    value = F.transform(named, lambda s: F.struct(s["start"], F.lit(len(KINDS)).alias("kind"), s["end"]))
    spans = F.array_sort(F.concat(F.transform(base, lambda s: F.struct(s["start"], s["kind"], s["end"])), value))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
