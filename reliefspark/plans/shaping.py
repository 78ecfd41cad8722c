"""Chart shaping: turn report tables into the exact tables the charts and
captions consume (running totals, completed bins, donuts, captions, map
sizes, publishing sheets). All of it runs on aggregated, chart-sized rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reliefspark.operators.spine import date_spine, fill_spine, int_spine, running_total
from reliefspark.plans.status import STATUS_COLUMNS, VALUE_COLUMNS
from reliefspark.scope import EXCLUDED_WORK_TYPES_CHARTS

MEASURES = {"cases": STATUS_COLUMNS, "value": VALUE_COLUMNS}


def cumulative_status(cohorts: DataFrame, measure: str = "cases", by: Sequence[str] = ()) -> DataFrame:
    """Running totals of one measure's three status columns over every day from
    the first to the last cohort date (missing days count zero)."""
    src = MEASURES[measure]
    by = list(by)
    bounds = cohorts.groupBy(*by).agg(F.min("creation_date").alias("lo"), F.max("creation_date").alias("hi"))
    spine = date_spine(bounds, "lo", "hi")
    facts = cohorts.select(*by, "creation_date", *[F.col(c).alias(d) for c, d in zip(src, STATUS_COLUMNS)])
    filled = fill_spine(spine, facts, [*by, "creation_date"], {c: 0.0 for c in STATUS_COLUMNS})
    return running_total(filled, "creation_date", STATUS_COLUMNS, by).orderBy(*by, "creation_date")


def state_cumulative_status(state_cohorts: DataFrame) -> DataFrame:
    """Per state, running totals of the three case-status columns over the
    state's own cohort dates, without adding missing days."""
    rows = state_cohorts.select("state", "creation_date", *STATUS_COLUMNS)
    return running_total(rows, "creation_date", STATUS_COLUMNS, ["state"]).select(
        "state", "creation_date", *STATUS_COLUMNS).orderBy("state", "creation_date")


def title_case(key: str) -> str:
    """``muck_out`` -> ``Muck Out``."""
    return " ".join(w[:1].upper() + w[1:] for w in key.replace("_", " ").split(" "))


def cumulative_worktypes(closures: DataFrame, work_types: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Running fractional closures per work type over every day, pivoted to
    one title-cased column per work type in key order. Chart-excluded types
    are left out; ``work_types`` lists the pivot columns (the work-type
    lookup), so the pivot needs no extra pass over the data."""
    by = list(by)
    keys = sorted(k for k in work_types if k not in EXCLUDED_WORK_TYPES_CHARTS)
    rows = closures.where(F.col("work_type_key").isin(keys))
    daily = rows.groupBy(*by, "creation_date").pivot("work_type_key", keys).agg(F.sum("closed_cases"))
    bounds = rows.groupBy(*by).agg(F.min("creation_date").alias("lo"), F.max("creation_date").alias("hi"))
    filled = fill_spine(date_spine(bounds, "lo", "hi"), daily, [*by, "creation_date"], {k: 0.0 for k in keys})
    acc = running_total(filled, "creation_date", keys, by)
    return acc.select(*by, "creation_date", *[F.col(k).alias(title_case(k)) for k in keys]).orderBy(*by, "creation_date")


def alternate_date_labels(df: DataFrame, date_col: str = "creation_date", by: Sequence[str] = ()) -> DataFrame:
    """Label rows 1, 3, 5... (by date) as ``Mar 5``; other rows and rows without
    a date get an empty string."""
    w = Window.partitionBy(*by).orderBy(F.col(date_col).asc_nulls_last())
    n = F.row_number().over(w)
    label = F.when((n % 2 == 1) & F.col(date_col).isNotNull(), F.date_format(date_col, "MMM d")).otherwise(F.lit(""))
    return df.withColumn("date_label", label)


SVI_LABELS = [f"{b / 10:.1f} - {(b + 1) / 10:.1f}" for b in range(9, -1, -1)]


def complete_svi_bins(df: DataFrame, defaults: dict[str, object] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Exactly ten deciles ``0.9 - 1.0`` down to ``0.0 - 0.1``; missing ones get
    the defaults (``0%`` for percentages), unknown labels are dropped."""
    by = list(by)
    defaults = defaults or {"percentage": "0%"}
    spark = df.sparkSession
    labels = spark.createDataFrame([(i, lab) for i, lab in enumerate(SVI_LABELS)], "_pos int, svi_bin string")
    spine = labels if not by else df.select(*by).distinct().crossJoin(labels)
    out = spine.join(df, [*by, "svi_bin"], "left").select(
        *by, "_pos", "svi_bin", *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items()])
    return out.orderBy(*by, "_pos").drop("_pos")


def svi_trend(bins: DataFrame, threshold: float = 2.0, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares slope of the percentage on the row position (bins sorted
    ascending, unreadable percentages dropped), rounded to three decimals;
    ``increasing`` above +threshold, ``decreasing`` below -threshold, else
    ``balanced``. Fewer than two usable rows give slope 0."""
    by = list(by)
    num = F.regexp_extract(F.col("percentage").cast("string"), r"^\s*(-?[0-9]+(?:\.[0-9]+)?)\s*%?\s*$", 1)
    lo = F.regexp_extract("svi_bin", r"^\s*(-?[0-9]+(?:\.[0-9]+)?)", 1).try_cast("double")
    usable = bins.select(*by, lo.alias("lo"), "svi_bin", F.when(num != "", num).try_cast("double").alias("y")) \
        .where(F.col("y").isNotNull())
    pos = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("lo").asc_nulls_last(), "svi_bin")) - 1
    pts = usable.withColumn("x", pos.cast("double"))
    if by:
        keys = bins.select(*by).distinct()
        fit = keys.join(pts.groupBy(*by).agg(F.regr_slope("y", "x").alias("s")), by, "left")
    else:
        fit = pts.agg(F.regr_slope("y", "x").alias("s"))
    slope = F.round(F.coalesce(F.col("s"), F.lit(0.0)), 3)
    trend = (F.when(F.col("slope") > threshold, "increasing")
             .when(F.col("slope") < -threshold, "decreasing").otherwise("balanced"))
    return fit.select(*by, slope.alias("slope")).withColumn("trend", trend)


def worktype_measure(summary: DataFrame, measure: str = "cases") -> DataFrame:
    """The work-type summary as counts or as dollar values under the same
    three headers."""
    src = MEASURES[measure]
    return summary.select("work_type_key", *[F.col(c).cast("double").alias(d) for c, d in zip(src, STATUS_COLUMNS)])


def worktype_donuts(summary: DataFrame) -> DataFrame:
    """Three (status, count) rows per charted work type."""
    rows = summary.where(~F.col("work_type_key").isin(list(EXCLUDED_WORK_TYPES_CHARTS)))
    return rows.select("work_type_key", F.explode(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(s).cast("long").alias("count")) for s in STATUS_COLUMNS
    ])).alias("d")).select("work_type_key", "d.status", "d.count")


def donut_captions(summary: DataFrame) -> DataFrame:
    """``<total> Cases <pct>% complete`` per charted work type; the total is
    truncated and the percentage rounded half to even."""
    rows = summary.where(~F.col("work_type_key").isin(list(EXCLUDED_WORK_TYPES_CHARTS)))
    total = (F.col("closed") + F.col("open_claimed") + F.col("open_unclaimed")).cast("double")
    pct = F.when(total != 0, F.bround(F.col("closed").cast("double") * 100 / total, 0)).otherwise(F.lit(0.0))
    caption = F.format_string("%d Cases %d%% complete", total.cast("long"), pct.cast("long"))
    return rows.select("work_type_key", caption.alias("caption"))


# Work-type rows of a county publishing sheet, in sheet order.
COUNTY_SHEET_TYPES = ["trees", "debris", "muck_out", "fence", "tarp", "other"]


def county_sheets(county: DataFrame) -> DataFrame:
    """Six ordered work-type rows per county or city with the three value
    columns (zero-filled) and the asset name used for publishing."""
    spark = county.sparkSession
    values = ["closed_commercial_value", "open_claimed_value", "open_unclaimed_value"]
    facts = county.where(F.col("work_type_key").isin(COUNTY_SHEET_TYPES)).groupBy(
        "location_id", "name", "work_type_key").agg(*[F.sum(c).alias(c) for c in values])
    sheet_rows = spark.createDataFrame([(i + 1, k) for i, k in enumerate(COUNTY_SHEET_TYPES)],
                                       "sort_order int, work_type_key string")
    areas = county.select("location_id", "name").distinct()
    grid = areas.crossJoin(F.broadcast(sheet_rows))
    # Null location ids must still match their own facts.
    joined = grid.alias("g").join(
        facts.alias("f"),
        F.col("g.location_id").eqNullSafe(F.col("f.location_id")) & (F.col("g.name") == F.col("f.name"))
        & (F.col("g.work_type_key") == F.col("f.work_type_key")), "left")
    asset = F.translate(F.concat(F.coalesce(F.col("g.location_id").cast("string"), F.lit("")), F.lit("_"),
                                 F.col("g.name"), F.lit("_value")), "/ ", "__")
    return joined.select(
        asset.alias("asset_name"), F.col("g.location_id").alias("location_id"), F.col("g.name").alias("name"),
        F.col("g.sort_order").alias("sort_order"), F.col("g.work_type_key").alias("work_type_key"),
        *[F.coalesce(F.col(f"f.{c}"), F.lit(0.0)).alias(c) for c in values],
    ).orderBy("location_id", "name", "sort_order")


def waiting_profile(histogram: DataFrame, max_days: int = 60) -> DataFrame:
    """Dense 0..max_days-1 waiting histogram with a display height for day 0
    capped at 1.1 x the second-largest count, and the peak rounded to
    hundreds (half to even)."""
    spark = histogram.sparkSession
    dense = fill_spine(int_spine(spark, 0, max_days - 1, "day"),
                       histogram.select(F.col("day").cast("int").alias("day"), F.col("count").cast("long").alias("count")),
                       ["day"], {"count": 0})
    ranked = Window.orderBy(F.col("count").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    everything = Window.partitionBy()
    out = dense.withColumn("second", F.nth_value("count", 2).over(ranked)) \
        .withColumn("peak", F.bround(F.max("count").over(everything), -2).cast("long"))
    display = F.when((F.col("day") == 0) & (F.col("second") > 0), F.floor(F.col("second") * 1.1)).otherwise(F.col("count"))
    return out.select("day", F.col("count").cast("long").alias("count"), display.cast("long").alias("display_count"),
                      "peak").orderBy("day")


def heatmap_layer(heatmap: DataFrame, smallest: float = 1.0, largest: float = 20.0) -> DataFrame:
    """Area-code map layer: ``geom`` as WKT (rows whose geom does not decode
    are dropped, even when ``poly`` is set) and ``size`` = log10(calls + 1)
    rescaled to [smallest, largest]; all ``smallest`` when constant."""
    from reliefspark.functions.geometry import decode_polygons, polygons_wkt
    rings = decode_polygons(F.col("geom"))
    rows = heatmap.select("area_name", "area_code", rings.alias("rings"), F.col("calls").cast("long").alias("calls")) \
        .where(F.col("rings").isNotNull())
    logged = rows.withColumn("lv", F.log10(F.col("calls") + 1))
    bounds = logged.agg(F.min("lv").alias("lo"), F.max("lv").alias("hi"))
    size = F.when(F.col("hi") == F.col("lo"), F.lit(smallest)).otherwise(
        F.lit(smallest) + (F.col("lv") - F.col("lo")) * (largest - smallest) / (F.col("hi") - F.col("lo")))
    return logged.crossJoin(F.broadcast(bounds)).select(
        "area_name", "area_code", polygons_wkt(F.col("rings")).alias("geom"), "calls", size.alias("size")) \
        .orderBy(F.col("calls").desc(), "area_code")


def volunteer_layer(locations: DataFrame) -> DataFrame:
    """Volunteer map layer: ``point`` as WKT (missing or unreadable points are
    dropped) and ``call_count`` as an integer (unreadable counts become 0)."""
    from reliefspark.functions.geometry import point, point_wkt
    rows = locations.withColumn("p", point("point")).where(F.col("p.x").isNotNull())
    count = F.coalesce(F.col("call_count").cast("string").try_cast("long"), F.lit(0))
    cols = [c for c in locations.columns if c not in ("point", "call_count")]
    return rows.select(*cols, point_wkt(F.col("p")).alias("point"), count.alias("call_count"))


def bubble_labels(bubbles: DataFrame, y_col: str = "incident_order", percentile: float = 50.0) -> DataFrame:
    """Labels for the bubble charts (one panel per incident type and year):
    ``<short name>`` and ``<pct>% of <total>`` (totals from 1,000 as ``1.2k``),
    shown only for bubbles whose total is strictly above the type's
    interpolated percentile of totals; with the type's y range."""
    per_type = Window.partitionBy("incident_type")
    total = F.col("total_cases").cast("double")
    pct = F.when(total > 0, F.bround(F.col("closed_cases") / total * 100, 0)).otherwise(F.lit(0.0)).cast("long")
    size = F.when(total >= 1000, F.concat(F.format_string("%.1f", total / 1000), F.lit("k"))) \
        .otherwise(F.col("total_cases").cast("long").cast("string"))
    caption = F.concat(F.coalesce(F.col("incident_short_name"), F.lit("")), F.lit("\n"), pct.cast("string"),
                       F.lit("% of "), size)
    threshold = F.percentile(total, F.lit(percentile / 100.0)).over(per_type)
    return bubbles.select(
        "incident_type", F.year("start_date").alias("year"), "incident_short_name", "x_axis",
        F.col(y_col).alias("y_axis"), "total_cases", "closed_cases", caption.alias("caption"),
        F.min(y_col).over(per_type).alias("y_min"), F.max(y_col).over(per_type).alias("y_max"),
        threshold.alias("threshold"),
    ).withColumn("show_label", F.col("total_cases") > F.col("threshold")).orderBy("incident_type", "year", "x_axis", "y_axis")
