"""Find personal data: fixed formats, and further identifiers found by their context.

Entities in fixed formats are the seeds. The word before an entity is its
lexical pattern. Patterns and the tokens they precede make a graph, over which
Spark scores both in turn: a pattern is as sure as the tokens that follow it, a
token as sure as the patterns before it. Sure patterns then mark tokens that no
fixed format covers, such as a phone number without its country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanpanel.llm.links import sized
from scanpanel.plans.common import cut_lineage, materialize, run_folder

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Any match starts at the first digit of a run; saying so keeps long digit runs from being tried digit by digit.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CLUE = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
SPANS = "array<struct<kind:int,start:int,end:int>>"
FINDS = "array<struct<seed:int,pattern:string,token:string,start:int,end:int>>"
SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
FIND = pa.struct([("seed", pa.int32()), ("pattern", pa.string()), ("token", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses; only the surroundings of each ``@`` are matched."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            done = found.end()
            yield found.span()
        at = text.find("@", max(done, at + 1))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all entities in fixed formats, by kind and start."""
    spans = [(0, *s) for s in emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m.groups()]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append((1, *m.span()))
    for kind, pattern, low, high in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= low:
                digits = "".join(filter(str.isdigit, m[0]))
                if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                    spans.append((kind, *m.span()))
    return spans


def context_finds(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """Seeds, and other tokens with a digit or ``@``, each with the word before it."""
    finds, end = [], 0
    places = sorted((s, e, k) for k, s, e in spans)
    free = []
    for start, stop, _ in [*places, (len(text), len(text), -1)]:
        clue = CLUE.search(text, end, start) if end < start else None
        while clue:
            left = max(text.rfind(c, end, clue.start()) for c in " \n\t") + 1
            token = TOKEN.match(text, max(left, end), start)
            if token is None or token.end() <= clue.start():
                token = TOKEN.match(text, clue.start(), start)
            free.append((*token.span(), -1))
            clue = CLUE.search(text, token.end(), start)
        end = max(end, stop)
    for start, stop, kind in sorted([*places, *free]):
        before = text[max(0, start - 64) : start].split()
        finds.append((kind, before[-1].lower() if before else "", text[start:stop].lower(), start, stop))
    return finds


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, finds = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            own = fixed_spans(text) if CLUE.search(text) else []
            spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in own])
            found = context_finds(text, own) if own or CLUE.search(text) else []
            finds.append([dict(zip(("seed", "pattern", "token", "start", "end"), f, strict=True)) for f in found])
        columns = [batch.column("id"), batch.column("row"), pa.array(spans, pa.list_(SPAN)), pa.array(finds, pa.list_(FIND))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "row", "base", "finds"])


def _scores(prefix: str) -> list[str]:
    return [f"{prefix}_{kind}" for kind in KINDS]


def score_graph(edges: DataFrame, rounds: int) -> tuple[DataFrame, DataFrame]:
    """Scores of patterns and of tokens for each kind after ``rounds`` exchanges.

    ``edges`` has pattern, token, seed (kind number or -1) and n. A seed keeps
    score 1 for its kind. Others begin at 0 and take the mean over the patterns
    before them; a pattern takes the mean over its tokens, with one unknown
    token added so that rare patterns stay unsure.
    """
    seed = [F.when(F.col("seed") == k, 1.0).otherwise(0.0) for k in range(len(KINDS))]
    tokens = edges.select("token", *[s.alias(c) for s, c in zip(seed, _scores("t"), strict=True)]).distinct()
    for _ in range(rounds):
        joined = edges.join(tokens, "token")
        means = [(F.sum(F.col("n") * F.col(t)) / (F.sum("n") + 1)).alias(p) for t, p in zip(_scores("t"), _scores("p"), strict=True)]
        seeds = F.count_if(F.col("seed") >= 0).alias("n_seeds")
        patterns = cut_lineage(joined.groupBy("pattern").agg(*means, seeds))
        means = [
            F.when(F.max("seed") >= 0, F.max(s)).otherwise(F.sum(F.col("n") * F.col(p)) / F.sum("n")).alias(t)
            for s, p, t in zip(seed, _scores("p"), _scores("t"), strict=True)
        ]
        tokens = cut_lineage(edges.join(patterns, "pattern").groupBy("token").agg(*means))
    return patterns, tokens


def personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sure: float = 0.7,
    min_seeds: int = 5,
    rounds: int = 3,
) -> DataFrame:
    """Personal data in each document row.

    Returns the id, base (entities in fixed formats) and added (identifiers found
    by context), both arrays of struct<kind, start, end> with the number of the
    kind in ``KINDS`` and code points, in order. A pattern marks tokens of a kind if it and the token score
    at least ``sure`` for it and at least ``min_seeds`` different seeds follow
    the pattern. Added spans never overlap base ones.

    Null and empty texts have none. Repeated rows each get their row; other
    columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), text.alias("text"))
    empty = F.array()
    schema = rows.select("id", "row", empty.cast(SPANS).alias("base"), empty.cast(FINDS).alias("finds")).schema
    scanned = materialize(spark, rows.mapInArrow(_scan, schema), run_folder(spark, "personal_data"))
    found = scanned.select("row", F.inline("finds"))
    edges = cut_lineage(found.groupBy("pattern", "token", "seed").agg(F.count("*").alias("n")))
    patterns, tokens = score_graph(edges, rounds)
    both = [F.least(p, t) for p, t in zip(_scores("p"), _scores("t"), strict=True)]
    best = F.greatest(*both)
    kind = F.array_position(F.array(*both), best).cast("int") - 1
    marked = (
        found.where("seed < 0")
        .join(patterns.where(F.col("n_seeds") >= min_seeds).where(F.greatest(*_scores("p")) >= sure), "pattern")
        .join(tokens, "token")
        .where(best >= sure)
        .select("row", F.struct(kind.alias("kind"), "start", "end").alias("span"))
    )
    added = cut_lineage(marked.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("added")))
    found = scanned.join(sized(added), "row", "left")
    return found.select(F.col("id").alias(id_column), "base", F.coalesce("added", empty.cast(SPANS)).alias("added"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked_text(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        mark = F.when(s["start"] >= acc["at"], F.get(names, s["kind"])).otherwise("")
        return F.struct(F.concat(acc["done"], gap, mark).alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))

    return F.aggregate(order, start, step, lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))))
