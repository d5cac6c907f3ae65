"""Hand-worked cases for the column rules and operators, on small frames built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from scanpanel.functions.calendar import retail_month_columns
from scanpanel.functions.flags import to_flag
from scanpanel.functions.upc import pad_upc, upc_digits
from scanpanel.operators import catalog as cat
from scanpanel.operators import layout, policy
from scanpanel.operators.instruments import hausman_by_brand, leave_one_out_mean, rival_sums
from scanpanel.operators.panel import aggregate_panel, weekly_pack_sales, with_market_shares
from scanpanel.operators.shares import logit_inversion, policy_shares


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_upc_codes(spark):
    df = spark.createDataFrame([("123.0",), (" 0042",), ("abc",), (None,), ("123456789012",)], "upc string")
    got = _rows(df.select(pad_upc("upc").alias("p"), upc_digits("upc").alias("d")), "p", "d")
    assert got == [
        ("00000000123", "1230"),
        ("00000000042", "0042"),
        ("00000000000", ""),
        ("00000000000", None),
        ("123456789012", "123456789012"),
    ]


def test_yes_no_flag(spark):
    df = spark.createDataFrame([("yes",), ("2",), ("-1",), ("B",), (None,), (" t ",), ("0",)], "v string")
    assert [r[0] for r in df.select(to_flag("v")).collect()] == [1, 1, 0, 0, 0, 1, 0]


def _lab_rows(spark, rows):
    schema = "doc_id string, page int, line double, brand string, descr string, tar string, nic string, co string"
    return spark.createDataFrame([("d", 10, float(i), *r) for i, r in enumerate(rows)], schema)


def test_salvage_and_brand_repair(spark):
    rows = _lab_rows(
        spark,
        [
            ("Alpha", "Gold King F", "HP 12", "0.9", "13"),
            ("All", "American Value 100", "10", "0.8", "11"),
            ("Best", "Buy* 100 F HP", "9", "0.7", "10"),
            ("Benson &", "& Hedges King F HP", "15", "1.1", "14"),
            ("Alpha", "100s F SP", "NA", "<0.5", "12"),
            ("Brand Name", "", "1", "1", "1"),
            ("Junk", "text", "x", "y", "z"),
        ],
    )
    salvaged = layout.salvage_measures(rows)
    repaired = layout.repair_brand(salvaged).orderBy("line")
    got = _rows(repaired, "brand", "descr", "tar", "nic", "co", "manufacturer_tested", "value_brand")
    assert got[0] == ("Alpha Gold", "King F HP", "12", "0.9", "13", 0, 0)
    assert got[1] == ("All American Value", "100", "10", "0.8", "11", 0, 1)
    assert got[2] == ("Best Buy", "100 F HP", "9", "0.7", "10", 1, 1)
    assert got[3] == ("Benson & & Hedges", "King F HP", "15", "1.1", "14", 0, 0)
    assert got[4][:2] == ("Alpha 100s", "F SP")
    assert len(got) == 5  # echoed header and junk line dropped
    cens = layout.censored_measures(salvaged).orderBy("line").collect()[-1]
    assert (cens["tar_op"], cens["tar_value"]) == ("", None)
    assert (cens["nic_op"], cens["nic_value"]) == ("<", 0.5)
    assert cens["co_value"] == 12.0


def test_split_censored_values(spark):
    df = spark.createDataFrame([("<0.5",), ("NA",), ("1,200",), (" 3.1 ",), ("x",)], "v string")
    op, value = layout.split_censored(F.col("v"))
    got = _rows(df.select(op.alias("op"), value.alias("value")), "op", "value")
    assert got == [("<", 0.5), ("", None), ("", 1200.0), ("", 3.1), ("", None)]


@pytest.mark.parametrize(
    "descr,size,flags",
    [
        ("100 F SP Ultra-Lt Menthol", "100", {"f", "sp", "ultra_lt", "menthol"}),
        ("King NF Ultra-Light", "King", {"nf", "lt"}),
        ("F SP", "Reg", {"f", "sp"}),
        ("Kings Superslim Deluxe", "King", {"supslim", "dlx"}),
    ],
)
def test_lab_features(spark, descr, size, flags):
    df = spark.createDataFrame([(descr,)], "descr string")
    row = layout.lab_features(df).first()
    assert row["size"] == size
    for name in layout.LAB_FLAG_COLUMNS:
        assert row[name] == (1 if name in flags else 0), name


def test_brand_match_longest_whole_words(spark):
    lab = spark.createDataFrame([("Alpha",), ("Alpha Gold",)], "brand string")
    lex = cat.brand_lexicon(lab, aliases=())
    catalog = spark.createDataFrame(
        [(1, "ALPHAGOLD KING"), (2, "ALPHA KING"), (3, "ALPHAS"), (4, None), (5, "alpha  gold 100")],
        "row_no long, descrip string",
    )
    got = dict(_rows(cat.match_brand(catalog, lex), "row_no", "brand"))
    assert got == {1: "Alpha Gold", 2: "Alpha", 3: None, 4: None, 5: "Alpha Gold"}


def test_brand_match_with_ampersands(spark):
    lex = cat.brand_lexicon(spark.createDataFrame([("& Co",), ("B&H",)], "brand string"), aliases=())
    catalog = spark.createDataFrame(
        [(1, "MILL& CO KING"), (2, "MILL & CO"), (3, "b&h 100"), (4, "B & H"), (5, ""), (6, "AB&H")], "row_no long, descrip string"
    )
    got = dict(_rows(cat.match_brand(catalog, lex), "row_no", "brand"))
    assert got == {1: "& Co", 2: None, 3: "B&H", 4: None, 5: None, 6: None}


def test_fallback_levels(spark):
    lab = spark.createDataFrame(
        [("Alpha", "King", 1, 0, 10.0), ("Alpha", "King", 0, 1, 14.0), ("Alpha", "100", 1, 0, 18.0)],
        "brand string, size string, hp int, sp int, tar_value double",
    ).withColumns({"nic_value": F.lit(None).cast("double"), "co_value": F.lit(None).cast("double")})
    means = cat.level_means(lab)
    probe = spark.createDataFrame(
        [(1, "Alpha", "King", "HP"), (2, "Alpha", "King", "UNK"), (3, "Alpha", "Reg", "HP"), (4, "Beta", "King", "HP")],
        "id int, brand string, size string, pack string",
    )
    got = {r["id"]: (r["tnco_key_level"], r["tar_mean"]) for r in cat.fallback_lookup(probe, means).collect()}
    assert got == {
        1: ("brand+size+pack", 10.0),
        2: ("brand+size", 12.0),
        3: ("brand", 14.0),
        4: ("none", None),
    }


def test_retail_months(spark):
    df = spark.createDataFrame([(w,) for w in (5, 8, 9, 56, 57)], "week long")
    cols = retail_month_columns(F.col("week"), F.lit(5))
    got = _rows(df.select(cols["month_idx"].alias("m"), cols["month_label"].alias("l")), "m", "l")
    assert [g[0] for g in got] == [1, 1, 2, 13, 14]
    assert got[-1][1] == "Y2-M1"


def test_pack_sales_and_shares(spark):
    sales = spark.createDataFrame(
        [(1, 1, 1, 1, "p", 20.0, 3.0, 1.0, "10 CT", ""), (1, 1, 1, 1, "p", 5.0, 10.0, 2.0, "1 CT", "")],
        "store long, month_idx long, year52 long, m4 long, prod_id string, price double, move double, qty double, "
        "size_carton_pack string, descrip string",
    )
    weekly = weekly_pack_sales(sales)
    row = aggregate_panel(weekly, ["prod_id"]).first()
    assert row["total_packs"] == 40.0
    assert row["total_rev"] == 85.0
    assert math.isclose(row["avg_pack_price"], 2.125)
    assert math.isclose(row["packs_per_item_wavg"], 7.75)

    panel = spark.createDataFrame([(1, 1, 40.0), (2, 1, 100.0)], "store long, month_idx long, total_packs double")
    shares = {r["store"]: (r["market_size_month"], r["prod_mkt_share"]) for r in with_market_shares(panel).collect()}
    assert shares[1][0] == 150.0 and math.isclose(shares[1][1], 4 / 15) and math.isclose(shares[2][1], 2 / 3)


def test_leave_one_out_and_rival_sums(spark):
    df = spark.createDataFrame(
        [(1, 1, "p", 2.0), (2, 1, "p", 3.0), (3, 1, "p", 7.0)], "store long, month_idx long, prod_id string, price double"
    )
    got = sorted(_rows(leave_one_out_mean(df, ["prod_id", "month_idx"], name="z"), "store", "z"))
    assert [g[1] for g in got] == [5.0, 4.5, 2.5]

    tar = spark.createDataFrame(
        [(1, 1, "a", "A", 10.0), (1, 1, "b", "A", 12.0), (1, 1, "c", "B", 5.0)],
        "store long, month_idx long, prod_id string, brand string, tar double",
    )
    out = rival_sums(tar, ["tar"], "brand").withColumn("rc", F.col("_market_rows") - F.col("_owner_rows"))
    got = {r["prod_id"]: (r["riv_sum_tar"], r["own_sum_tar"], r["rc"]) for r in out.collect()}
    assert got == {"a": (5.0, 12.0, 1), "b": (5.0, 10.0, 1), "c": (22.0, 0.0, 2)}


def test_hausman_brand_level(spark):
    # Product x is sold in store 1 only; other stores sell brand B at 4 and 6 in the same period.
    df = spark.createDataFrame(
        [(1, 1, "x", "B", 9.0), (2, 1, "y", "B", 4.0), (3, 1, "w", "B", 6.0)],
        "store long, month_idx long, prod_id string, brand string, price double",
    )
    row = [r for r in hausman_by_brand(df).collect() if r["prod_id"] == "x"][0]
    assert (row["z_haus"], row["level"]) == (5.0, 3)


def test_one_market_policies_and_elasticities(spark):
    # One market with outside share 0.5, alpha = -2, beta_f = ln 2.
    panel = spark.createDataFrame(
        [(1, 1, "1", "A", 0.1, 2.0, 1.0), (1, 1, "2", "A", 0.2, 3.0, 0.0), (1, 1, "3", "B", 0.2, 5.0, 0.0)],
        "store long, month_idx long, prod_id string, brand string, prod_mkt_share double, price double, f double",
    )
    inv = logit_inversion(panel)
    shares = {r["prod_id"]: r for r in policy_shares(inv, math.log(2.0), "f").collect()}
    assert math.isclose(shares["1"]["share"], 0.1) and math.isclose(shares["3"]["share"], 0.2)
    assert math.isclose(shares["1"]["share_a"], 1 / 19) and math.isclose(shares["2"]["share_a"], 4 / 19)
    assert shares["1"]["share_b"] == 0.0 and math.isclose(shares["2"]["share_b"], 2 / 9)

    el = policy.brand_elasticities(inv, -2.0, math.log(2.0), chunks=3)
    got = {(r["affected_brand"], r["shocked_brand"]): r for r in el.collect()}
    assert math.isclose(got[("A", "A")]["price_elasticity"], -56 / 15)
    assert math.isclose(got[("A", "B")]["price_elasticity"], 2.0)
    assert math.isclose(got[("B", "A")]["price_elasticity"], 1.6)
    assert math.isclose(got[("B", "B")]["price_elasticity"], -8.0)
    assert math.isclose(got[("A", "A")]["flavored_semi_delta"], -0.07 * math.log(2.0))
    assert math.isclose(got[("B", "A")]["flavored_semi_delta"], 0.02 * math.log(2.0))
    assert abs(got[("A", "B")]["flavored_semi_delta"]) < 1e-15


def test_strict_merge_refuses_repeated_keys(spark):
    from scanpanel.operators.merge import merge_sales

    movement = spark.createDataFrame(
        [("123", 1, 1, 2.0, 3.0, 1.0, 0.1, None, 1)],
        "upc string, store long, week long, move double, price double, qty double, profit double, sale string, ok long",
    )
    catalog = spark.createDataFrame([("123", 0), ("0123", 1)], "upc string, row_no long")
    for col in ["com_code", "nitem", "descrip", "size_carton_pack", "case"]:
        catalog = catalog.withColumn(col, F.lit(None).cast("string"))
    for col in ["cigarettes", "generic_hardcoded", "generic_automated", "value", "premium", "flavored", "cigar", "snuff", "loose_tobacco"]:
        catalog = catalog.withColumn(col, F.lit(1).cast("long"))
    catalog = catalog.withColumn("implied_discount", F.lit(None).cast("double"))
    traffic = spark.createDataFrame([(1, 1, 5.0, 0)], "store long, week long, custcoun double, row_no long")
    demo = spark.createDataFrame([(1, 0)], "store long, row_no long")
    for col in ["zone"]:
        demo = demo.withColumn(col, F.lit(None).cast("long"))
    for col in ["income", "educ", "hsizeavg", "age9", "age60", "ethnic", "nocar", "poverty"]:
        demo = demo.withColumn(col, F.lit(None).cast("double"))
    assert merge_sales(movement, catalog, traffic, demo).count() == 1
    with pytest.raises(ValueError):
        merge_sales(movement, catalog, traffic, demo, strict=True)


def test_lab_table_has_a_row_for_every_printed_variety(spark, sf_mid):
    """Varieties are counted independently: lines of table pages that end in three measures."""
    import re

    words = spark.read.parquet(f"{sf_mid}/report_words.parquet").toPandas()
    printed = 0
    for _, page in words[words["page"] >= 10].groupby(["doc_id", "page"]):
        page = page.sort_values("top")
        for _, line in page.groupby((page["top"].diff() > 4).cumsum()):
            ends = line.sort_values("x0")["text"].tolist()[-3:]
            printed += len(line) >= 4 and all(re.fullmatch(r"<?\d*\.?\d+|NA", t) for t in ends)
    lab = layout.extract_lab_table(spark.read.parquet(f"{sf_mid}/report_words.parquet")).toPandas()
    assert len(lab) == printed > 100
    assert (lab["brand"] != "").all() and not (lab["tar_value"] >= 60).any()
