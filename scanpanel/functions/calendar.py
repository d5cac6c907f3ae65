"""Period buckets for weekly data.

Two calendars are supported: retail months of four weeks (13 per 52-week
year) counted from the first week of the data, and calendar months of each
week's start date counted from the earliest month.  The anchor (first week or
month) is a scalar subquery, so the plan stays lazy and no global window or
driver round trip is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def retail_month_columns(week: Column, first_week: Column) -> dict[str, Column]:
    """``year52``, ``m4``, ``month_idx`` and ``month_label`` from weeks since ``first_week``."""
    d = week - first_week
    year52 = F.floor(d / 52).cast("long") + 1
    m4 = F.floor(F.pmod(d, F.lit(52)) / 4).cast("long") + 1
    month_idx = F.floor(d / 4).cast("long") + 1
    label = F.concat(F.lit("Y"), year52.cast("string"), F.lit("-M"), m4.cast("string"))
    return {"year52": year52, "m4": m4, "month_idx": month_idx, "month_label": label}


def calendar_month_columns(date: Column, first_ym: Column) -> dict[str, Column]:
    ym = F.year(date) * 12 + F.month(date) - 1
    return {
        "cal_year": F.year(date),
        "cal_month": F.month(date),
        "month_label": F.date_format(date, "yyyy-MM"),
        "month_idx": (ym - first_ym + 1).cast("long"),
    }
