"""Rebuild the variety table of laboratory reports from positioned words.

Input is one row per printed word (document, page, text and its box).  The
steps are Spark expressions over that table: words are grouped into printed
lines (a line holds a bounded number of words), column boundaries come from
the header words of each page, and each line's words are split into brand,
description and the three measure cells.  Any number of reports and pages is
processed in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanpanel.functions.flags import lenient_double, trim_ws
from scanpanel.functions.text import (
    HEADER_LINE,
    MEASURE_TOKEN,
    STOP_TOKENS,
    VALUE_BRANDS,
    lab_flags,
    lab_size_class,
)

PAGE = ["doc_id", "page"]
LINE = ["doc_id", "page", "line"]
LINE_GAP = 4.0  # points
HEADER_LABELS = ("brand", "name", "description", "tar", "nic", "co")


def _joined_by_x(words: Column) -> Column:
    """Texts of an array of ``struct(x0, text)`` in ``x0`` order, joined by single spaces."""
    return F.array_join(F.transform(F.sort_array(words), lambda w: w["text"]), " ")


def table_pages(words: DataFrame, first: int = 10, last: int = 45) -> DataFrame:
    """Pages in ``[first, last]`` with a header line (words grouped by ``round(top/3)``)."""
    in_range = words.filter(F.col("page").between(first, last))
    lines = in_range.groupBy(*PAGE, F.bround(F.col("top") / 3, 0).alias("_band")).agg(
        _joined_by_x(F.collect_list(F.struct("x0", "text"))).alias("_text")
    )
    return lines.filter(F.col("_text").rlike(HEADER_LINE)).select(*PAGE).distinct()


def header_cuts(words: DataFrame, pages: DataFrame) -> DataFrame:
    """Column boundaries of each page from the topmost band of header words.

    Pages whose band lacks any of the six labels are dropped.
    """
    hdr = words.join(pages, PAGE, "left_semi").withColumn("_label", F.lower("text"))
    hdr = hdr.filter(F.col("_label").isin(*HEADER_LABELS)).withColumn("_band", F.bround(F.col("top") / 3, 0))
    top = hdr.groupBy(*PAGE).agg(F.min_by("_band", "top").alias("_band"))
    band = hdr.join(top, [*PAGE, "_band"], "inner")
    x = {lab: F.min(F.when(F.col("_label") == lab, F.col("x0"))) for lab in HEADER_LABELS}
    cuts = band.groupBy(*PAGE).agg(
        *[expr.alias(f"_x_{lab}") for lab, expr in x.items()], F.max("bottom").alias("header_bottom")
    )
    for lab in HEADER_LABELS:
        cuts = cuts.filter(F.col(f"_x_{lab}").isNotNull())
    start = F.least("_x_brand", "_x_name")
    return cuts.select(
        *PAGE,
        start.alias("brand_start"),
        ((F.col("_x_description") + start) / 2).alias("brand_end"),
        ((F.col("_x_tar") + F.col("_x_description")) / 2).alias("desc_end"),
        ((F.col("_x_nic") + F.col("_x_tar")) / 2).alias("tar_end"),
        ((F.col("_x_co") + F.col("_x_nic")) / 2).alias("nic_end"),
        "header_bottom",
    )


def assemble_rows(words: DataFrame, cuts: DataFrame) -> DataFrame:
    """One row per printed line below the header with its five cells ('' when empty).

    Words of one line differ a little in height. Going down a page, a new line
    starts where a word lies more than ``LINE_GAP`` below the one before.
    """
    w = words.join(cuts, PAGE, "inner").withColumn("_y", (F.col("top") + F.col("bottom")) / 2)
    down = Window.partitionBy(*PAGE).orderBy("_y")  # a page holds a bounded number of words
    w = w.filter(F.col("_y") > F.col("header_bottom") + 1).withColumn("_gap", F.col("_y") - F.lag("_y").over(down))
    starts = F.coalesce(F.col("_gap") > LINE_GAP, F.lit(True)).cast("double")
    return line_cells(w.withColumn("line", F.sum(starts).over(down)))


def line_cells(w: DataFrame) -> DataFrame:
    """Words with a line and their page's column boundaries as one row per line with five cells."""
    xm = (F.col("x0") + F.col("x1")) / 2
    cell = (
        F.when(xm < F.col("brand_end"), F.lit("brand"))
        .when(xm < F.col("desc_end"), F.lit("descr"))
        .when(xm < F.col("tar_end"), F.lit("tar"))
        .when(xm < F.col("nic_end"), F.lit("nic"))
        .otherwise(F.lit("co"))
    )
    w = w.withColumn("_cell", cell)
    cells = ["brand", "descr", "tar", "nic", "co"]
    return w.groupBy(*LINE).agg(
        *[
            _joined_by_x(F.collect_list(F.when(F.col("_cell") == c, F.struct("x0", "text")))).alias(c)
            for c in cells
        ]
    )


def _is_measure(c: Column) -> Column:
    return F.coalesce(c.rlike(MEASURE_TOKEN), F.lit(False))


def salvage_measures(rows: DataFrame) -> DataFrame:
    """Recover measures from the line's tokens when a measure cell is not clean.

    The last three measure-like tokens become tar, nicotine and CO; of the
    tokens before them the first is the brand and the rest the description.
    Lines without three valid measures, without brand and description, and
    echoed header lines are dropped.
    """
    clean = _is_measure(F.col("tar")) & _is_measure(F.col("nic")) & _is_measure(F.col("co"))
    tokens = F.filter(
        F.split(F.concat_ws(" ", "brand", "descr", "tar", "nic", "co"), r"\s+"), lambda t: t != ""
    )
    rows = rows.withColumn("_tok", tokens)
    idx = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("_tok"), F.lit(1))),
        lambda i: F.coalesce(F.try_element_at(F.col("_tok"), i).rlike(MEASURE_TOKEN), F.lit(False)),
    )
    rows = rows.withColumn("_idx", idx).withColumn("_n", F.size("_idx"))
    salvage = ~clean & (F.col("_n") >= 3)

    def nth_measure(back: int) -> Column:
        pos = F.greatest(F.col("_n") - back, F.lit(1))
        return F.greatest(F.coalesce(F.try_element_at(F.col("_idx"), pos), F.lit(1)), F.lit(1))

    i1 = nth_measure(2)
    left = F.slice(F.col("_tok"), 1, F.greatest(i1 - 1, F.lit(0)))
    new = {
        "tar": F.try_element_at(F.col("_tok"), i1),
        "nic": F.try_element_at(F.col("_tok"), nth_measure(1)),
        "co": F.try_element_at(F.col("_tok"), nth_measure(0)),
        "brand": F.coalesce(F.try_element_at(left, F.lit(1)), F.lit("")),
        "descr": F.array_join(F.slice(left, 2, F.greatest(F.size(left) - 1, F.lit(1))), " "),
    }
    rows = rows.withColumns({k: F.when(salvage, v).otherwise(F.col(k)) for k, v in new.items()})
    final_ok = _is_measure(F.col("tar")) & _is_measure(F.col("nic")) & _is_measure(F.col("co"))
    has_text = (F.col("brand") != "") | (F.col("descr") != "")
    echo = (F.lower(trim_ws("brand")) == "brand name") | (F.lower(trim_ws("descr")) == "description")
    return rows.filter(final_ok & has_text & ~echo).select(*LINE, "brand", "descr", "tar", "nic", "co")


def repair_brand(rows: DataFrame, stop_tokens=STOP_TOKENS, value_brands=VALUE_BRANDS) -> DataFrame:
    """Move leading description words into the brand until a stop word or a measure.

    A ``*`` in the repaired brand marks a manufacturer-tested brand and is
    removed; listed value brands are flagged.
    """
    stops = F.array(*[F.lit(s) for s in stop_tokens])
    tokens = F.filter(F.split(F.col("descr"), r"\s+"), lambda t: t != "")
    rows = rows.withColumn("_tok", tokens)
    is_stop = F.transform(
        F.col("_tok"),
        lambda t: F.array_contains(stops, F.upper(F.regexp_replace(t, "[^A-Za-z0-9&-]", "")))
        | F.coalesce(t.rlike(MEASURE_TOKEN), F.lit(False)),
    )
    first_stop = F.array_position(is_stop, True)
    n_move = F.when(first_stop == 0, F.size("_tok")).otherwise(first_stop - 1)
    rows = rows.withColumn("_k", n_move)
    moved = F.array_join(F.slice(F.col("_tok"), 1, F.greatest(F.col("_k"), F.lit(1))), " ")
    brand = F.when(F.col("_k") > 0, trim_ws(F.concat_ws(" ", F.col("brand"), moved))).otherwise(F.col("brand"))
    rest = F.array_join(
        F.slice(F.col("_tok"), F.col("_k") + 1, F.greatest(F.size("_tok") - F.col("_k"), F.lit(1))), " "
    )
    descr = F.when(F.col("_k") < F.size("_tok"), rest).otherwise(F.lit(""))
    rows = rows.withColumns({"brand": brand, "descr": descr})
    tested = F.col("brand").contains("*")
    repaired = trim_ws(F.regexp_replace("brand", r"\*", ""))
    return rows.select(
        *LINE,
        repaired.alias("brand"),
        "descr",
        "tar",
        "nic",
        "co",
        F.when(tested, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("manufacturer_tested"),
        F.when(F.upper(repaired).isin(*value_brands), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("value_brand"),
    )


def lab_features(rows: DataFrame) -> DataFrame:
    """Size class and the thirteen description flags of each lab row."""
    d = F.col("descr")
    return rows.withColumns({"size": lab_size_class(d), **lab_flags(d)})


def split_censored(cell: Column) -> tuple[Column, Column]:
    """``<0.5`` gives operator ``<`` and value 0.5; ``NA`` or junk gives a null value."""
    t = trim_ws(cell)
    censored = t.startswith("<")
    op = F.when(censored, F.lit("<")).otherwise(F.lit(""))
    rest = F.when(censored, F.substring(t, 2, 1 << 20)).otherwise(t)
    return op, lenient_double(rest)


def censored_measures(rows: DataFrame) -> DataFrame:
    cols = {}
    for m in ("tar", "nic", "co"):
        op, value = split_censored(F.col(m))
        cols[f"{m}_op"] = op
        cols[f"{m}_value"] = value
    return rows.withColumns(cols)


LAB_FLAG_COLUMNS = [
    "f", "nf", "hp", "sp", "ultra_lt", "lt", "ff", "menthol", "generic", "dlx", "special", "supslim", "slim",
]

LAB_COLUMNS = [
    *LINE,
    "brand",
    "descr",
    "size",
    *LAB_FLAG_COLUMNS,
    "tar",
    "nic",
    "co",
    "tar_op",
    "tar_value",
    "nic_op",
    "nic_value",
    "co_op",
    "co_value",
    "manufacturer_tested",
    "value_brand",
]


def every_page_cuts(words: DataFrame) -> DataFrame:
    """Column boundaries of each page from a report's first header page to its last.

    A page without a header continues the table and takes the boundaries of the
    header page before it.
    """
    pages = words.select(*PAGE).distinct()
    own = header_cuts(words, table_pages(words, 1, 2**31 - 1)).withColumn("_header_page", F.col("page"))
    names = [c for c in own.columns if c not in PAGE]
    # A report has a bounded number of pages.
    before = Window.partitionBy("doc_id").orderBy("page")
    last_header = F.max("_header_page").over(Window.partitionBy("doc_id"))
    filled = pages.join(own, PAGE, "left").withColumn("_last", last_header)
    filled = filled.withColumns({c: F.last(c, ignorenulls=True).over(before) for c in names})
    filled = filled.filter(F.col("_header_page").isNotNull() & (F.col("page") <= F.col("_last")))
    top = F.when(F.col("page") == F.col("_header_page"), F.col("header_bottom")).otherwise(F.lit(float("-inf")))
    return filled.withColumn("header_bottom", top).drop("_header_page", "_last")


def extract_lab_table(words: DataFrame) -> DataFrame:
    """The lab table of tested varieties of every report, one row per printed variety."""
    rows = salvage_measures(assemble_rows(words, every_page_cuts(words)))
    lab = censored_measures(lab_features(repair_brand(rows)))
    return lab.select(*LAB_COLUMNS)
