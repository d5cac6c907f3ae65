"""What each of several filters removes from a corpus, in every order in which they can be applied.

Files are streamed once. Filters that look at one text are evaluated on the way;
whether a text repeats one of a smaller id can change with every file. Streaming
state therefore holds the smallest id of each text. When a smaller one arrives, the
outcome counted for the former holder is taken back and counted as a repeat.
The counters by part and outcome are all that the orders are worked out from.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from scanpanel.plans.common import run_folder

NO_ID = 2**63 - 1
ROW = "shard long, text string, id long, part string, outcome int, n long"
HELD = "texts array<string>, ids array<long>, parts array<string>, outcomes array<int>"
COUNTER = "part string, outcome int, n long"
WORDS = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Usual reasons to drop a text: few words, repeated words, capitals, and signs of markup or code."""
    words = F.array_remove(F.split(text, WORDS), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def first_holders(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.Series]:
    """Rows by id, and which of them repeat the text of a row before."""
    rows = rows.sort_values(["id", "part", "outcome"], ignore_index=True)
    return rows, rows.duplicated("text")


def counted(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby(["part", "outcome"], as_index=False)["n"].sum()


def settle_repeats(repeat: int):
    """Within each batch, count rows that repeat another one by outcome, so that a text with many copies stays small."""

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows, again = first_holders(rows)
            repeats = counted(rows[again].assign(outcome=lambda r: r["outcome"] | repeat))
            shard = int(rows["shard"].iloc[0]) if len(rows) else 0
            yield pd.concat([rows[~again], repeats.assign(shard=shard, text=None, id=NO_ID)])[rows.columns]

    return settle


def update_holders(repeat: int):
    """Keep the smallest id of each text of a shard and give the changes of the counters."""

    def update(shard: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        names = ["text", "id", "part", "outcome"]
        held = pd.DataFrame(dict(zip(names, state.get if state.exists else [[]] * 4, strict=True))).astype({"id": int, "outcome": int})
        changes = []
        for batch in batches:
            settled = batch["text"].isna()
            changes.append(batch.loc[settled, ["part", "outcome", "n"]])
            rows, again = first_holders(pd.concat([held.assign(n=0), batch.loc[~settled, [*names, "n"]]]))
            taken_back = rows[again & (rows["n"] == 0)]
            changes += [taken_back.assign(n=-1), taken_back.assign(n=1, outcome=taken_back["outcome"] | repeat)]
            new = rows["n"] > 0
            changes.append(rows[new].assign(outcome=rows["outcome"].where(~again, rows["outcome"] | repeat)))
            held = rows.loc[~again, names]
        state.update(tuple(held[c].tolist() for c in names))
        yield counted(pd.concat([c[["part", "outcome", "n"]] for c in changes]))

    return update


def stream_counters(rows: DataFrame, repeat: int, target: str) -> None:
    """Process all rows (``ROW``) that a stream has now; each micro-batch writes its changes of the counters.

    A micro-batch that is run again after a failure writes to its own folder again.
    """
    held = rows.mapInPandas(settle_repeats(repeat), ROW).groupBy("shard")
    changes = held.applyInPandasWithState(update_holders(repeat), COUNTER, HELD, "append", "NoTimeout")

    def write(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "outcome").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{target}/counters/batch={number}")

    writer = changes.writeStream.foreachBatch(write).trigger(availableNow=True)
    writer.option("checkpointLocation", f"{target}/progress").start().awaitTermination()


def every_order(counters: DataFrame, letters: str) -> DataFrame:
    """Removals by each filter at each step of every order, from counters by part and outcome.

    What a filter removes depends only on which filters came before, not on
    their order, so those sets are counted and then looked up for all orders.
    """
    spark, n = counters.sparkSession, len(letters)
    bits = {letter: 1 << k for k, letter in enumerate(letters)}
    orders = []
    for order in permutations(letters):
        before = 0
        for step, letter in enumerate(order):
            orders.append(("".join(order), step + 1, bits[letter], before))
            before |= bits[letter]
    weight = {before: factorial(before.bit_count()) * factorial(n - 1 - before.bit_count()) for *_, before in orders}
    sets = F.array(*[F.struct(F.lit(f).alias("own"), F.lit(b).alias("before"), F.lit(weight[b]).alias("weight")) for f, b in sorted({o[2:] for o in orders})])
    outcome = F.col("outcome")
    fails, gone = outcome.bitwiseAND(F.col("own")) > 0, outcome.bitwiseAND(F.col("before")) > 0
    good, toxic = (outcome.bitwiseAND(F.lit(1 << (n + k))) > 0 for k in (0, 1))

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    cases = counters.select("*", F.inline(sets)).groupBy("part", "own", "before", "weight")
    cases = cases.agg(
        total(~fails & ~gone, "kept"),
        total(fails & ~gone, "removed"),
        total(fails & gone, "redundant"),
        total(outcome.bitwiseAND(F.lit((1 << n) - 1)) == F.col("own"), "unique_fails"),
        total(fails & ~gone & good, "good_lost"),
        total(fails & ~gone & toxic, "toxic_lost"),
    )
    shapley = F.sum(F.col("removed") * F.col("weight")).over(Window.partitionBy("part", "own"))
    steps = spark.createDataFrame(orders, "filter_order string, step int, own int, before int")
    found = cases.withColumn("shapley", shapley).join(F.broadcast(steps), ["own", "before"])
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_audit(
    docs: DataFrame,
    labels: DataFrame,
    n_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "source",
) -> DataFrame:
    """Losses by each filter at each step of all orders, for each part of a streamed corpus.

    ``docs`` is a streaming DataFrame, read until it has no more files. The filters
    are those of ``text_filters`` and E, which fails texts equal to that of a
    smaller id in any part. Texts are told apart by their SHA-256 digest. State is kept in
    ``n_shards`` groups of texts; about a thousand texts in each work well.

    Returns part, filter_order, step and counts of documents: kept after the step,
    removed in it, redundant (fail, but went earlier), unique_fails (fail this
    filter alone), good_lost and toxic_lost (removed, with that label), and
    shapley, what the filter removes summed over all orders.

    Null texts and parts count as empty. Ids are whole numbers; a null id comes
    after all others. Of rows with equal id and text one comes first and the others
    repeat it. Documents without labels are neither good nor toxic; of several
    labels of a document any that holds counts. Without documents there are no
    rows. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    filters = text_filters(F.col("text"))
    letters = "".join(filters) + "E"
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(part_column), F.lit("")).alias("part"), text.alias("text"))
    outcome = sum(F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(filters.values()))
    rows = rows.select("id", "part", F.sha2("text", 256).alias("text"), outcome.alias("outcome")).join(marks, "id", "left")
    marked = sum(F.coalesce(F.col(c), F.lit(0)) * (1 << (len(letters) + k)) for k, c in enumerate(("good", "toxic")))
    shard = F.pmod(F.xxhash64("text"), F.lit(n_shards))
    rows = rows.select(shard.alias("shard"), "text", F.coalesce("id", F.lit(NO_ID)).alias("id"), "part", (F.col("outcome") + marked).alias("outcome"), F.lit(1).cast("long").alias("n"))
    target = run_folder(docs.sparkSession, "filter_audit")
    stream_counters(rows, 1 << letters.index("E"), target)
    counters = docs.sparkSession.read.schema(COUNTER).parquet(f"{target}/counters")
    return every_order(counters.groupBy("part", "outcome").agg(F.sum("n").alias("n")), letters)
