"""Geographic breakdowns from the snapshot view: cases and closure rate per
county or postal area, and dollar value per county for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reliefspark.operators.filters import drop_work_types, in_states, live_snapshots
from reliefspark.operators.fractional import ratio
from reliefspark.operators.latest import latest_per_key, snapshot_recency
from reliefspark.scope import CITY_LAYER, COUNTY_LAYER, EXCLUDED_WORK_TYPES_WIDE, Scope
from reliefspark.sources import Tables

TOP_AREAS = 20


def top_with_other(areas: DataFrame, unit: F.Column, k: int = TOP_AREAS, by: list[str] | None = None) -> DataFrame:
    """Top ``k`` areas by cases (ties by name), then one ``Other <n> <unit>``
    row for the rest whose rate is the case-weighted mean of the already
    rounded rates. ``areas`` has area_name, total_cases, percentage_closed
    and one row per area, so the ranking runs on aggregated rows."""
    by = by or []
    w = Window.partitionBy(*by).orderBy(F.col("total_cases").desc(), F.col("area_name"))
    ranked = areas.withColumn("_rank", F.row_number().over(w))
    top = ranked.where(F.col("_rank") <= k).select(
        *by, "area_name", "total_cases", "percentage_closed", F.lit(0).alias("_tail"), "_rank")
    rest = ranked.where(F.col("_rank") > k).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("area_name").alias("first_name"),
        F.sum("total_cases").alias("cases"),
        F.sum(F.col("total_cases") * F.col("percentage_closed")).alias("weighted"))
    other = rest.where(F.col("cases") > 0).select(
        *by,
        F.concat(F.lit("Other "), F.col("n").cast("string"), F.lit(" "), unit).alias("area_name"),
        F.col("cases").cast("int").alias("total_cases"),
        F.round(F.col("weighted") / F.col("cases"), 2).cast("decimal(10,2)").alias("percentage_closed"),
        F.lit(1).alias("_tail"), F.lit(k + 1).alias("_rank"))
    return top.unionByName(other)


def cases_by_area(t: Tables, scope: Scope) -> DataFrame:
    """Cases and closure rate per county or city (or postal code, as
    ``scope.area_unit`` says), top 20 plus an ``Other`` row.

    Each case takes the geography of its first live snapshot in the listed
    states; its closure is the value-weighted share of its latest work-type
    versions."""
    live = live_snapshots(t.snapshots, scope.incident_ids)
    listed = in_states(live, scope.states)
    geo = latest_per_key(listed, ["worksite_id"], [F.col("the_date").asc(), F.col("created_at").asc_nulls_last(),
                                                   F.col("snapshot_id").asc()]).select(
        "worksite_id", F.col("home_local_division_name").alias("county_name"), "home_city_name",
        "home_postal_code_name")
    latest = latest_per_key(drop_work_types(live, EXCLUDED_WORK_TYPES_WIDE).join(geo.select("worksite_id"), "worksite_id", "left_semi"),
                            ["worksite_id", "work_type_key"])
    per_case = latest.groupBy("worksite_id").agg(
        F.sum("work_type_value").alias("total_value"),
        F.sum(F.col("work_type_value") * F.col("percent_closed_hash")).alias("closed_value")).join(geo, "worksite_id")
    area = F.coalesce("county_name", "home_city_name")
    cases = per_case.groupBy("county_name", "home_city_name", "home_postal_code_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(ratio(F.col("closed_value"), F.col("total_value"))).alias("closed"))
    county_mode = F.lit(scope.area_unit == "county")
    name = F.when(
        county_mode,
        F.when(F.col("county_name").isNull() & F.col("home_city_name").isNotNull(),
               F.concat(F.regexp_replace("home_city_name", ", [A-Z]{2}$", ""), F.lit(" City")))
        .otherwise(F.regexp_replace(F.regexp_replace("county_name", ", [A-Z]{2}$", ""), " County$", ""))
    ).otherwise(F.concat(F.lit("Zip Code: "), F.col("home_postal_code_name")))
    keep = (county_mode & area.isNotNull()) | (~county_mode & F.col("home_postal_code_name").isNotNull())
    areas = cases.where(keep).groupBy(name.alias("area_name"), county_mode.alias("county_mode")).agg(
        F.sum("n").alias("total_cases"), F.sum("closed").alias("closed_cases"))
    areas = areas.where(F.col("area_name").isNotNull()).select(
        "area_name", "county_mode", F.col("total_cases").cast("int").alias("total_cases"),
        F.round(F.coalesce(F.col("closed_cases"), F.lit(0.0)) / F.col("total_cases"), 2)
        .cast("decimal(10,2)").alias("percentage_closed"))
    unit = F.when(F.col("first_name").like("Zip Code:%"), F.lit("Postal Codes")).otherwise(F.lit("Areas"))
    out = top_with_other(areas.drop("county_mode"), unit)
    return out.orderBy("_tail", F.col("total_cases").desc(), "area_name").drop("_tail", "_rank")


def county_value(t: Tables, scope: Scope) -> DataFrame:
    """Per county (or city where there is none) and work type: exact closed,
    open-claimed and open-unclaimed dollar value of the latest versions, with
    the id of the matching county (else city) polygon for publishing."""
    live = in_states(live_snapshots(t.snapshots, scope.incident_ids), scope.states)
    rows = drop_work_types(live, EXCLUDED_WORK_TYPES_WIDE).withColumn(
        "name", F.coalesce("home_local_division_name", "home_city_name"))
    latest = latest_per_key(rows, ["worksite_id", "work_type_key", "name"], snapshot_recency())
    v, c = F.col("work_type_value"), F.col("percent_closed_hash")
    claimed = F.col("wwwtsp_claimed_by").isNotNull()
    agg = latest.groupBy("state", "name", "work_type_key").agg(
        F.sum(v * c).alias("closed"),
        F.sum(F.when(claimed, v * (F.lit(1) - c))).alias("oc"),
        F.sum(F.when(~claimed, v * (F.lit(1) - c))).alias("ou"))
    ids = t.locations.where(F.col("type_id").isin(COUNTY_LAYER, CITY_LAYER)).groupBy("name").agg(
        F.coalesce(F.min(F.when(F.col("type_id") == COUNTY_LAYER, F.col("id"))),
                   F.min(F.when(F.col("type_id") == CITY_LAYER, F.col("id")))).alias("location_id"))
    out = agg.join(ids, "name", "left")
    return out.select(
        "state", "name", "location_id", "work_type_key",
        F.coalesce(F.col("closed").cast("double"), F.lit(0.0)).alias("closed_commercial_value"),
        F.coalesce(F.col("oc").cast("double"), F.lit(0.0)).alias("open_claimed_value"),
        F.coalesce(F.col("ou").cast("double"), F.lit(0.0)).alias("open_unclaimed_value"),
    ).orderBy("state", "name", "work_type_key")


def tribal_cases(t: Tables, scope: Scope) -> DataFrame:
    """Distinct ids of target cases that lie in an indigenous region (any
    snapshot; no window or invalidation filter)."""
    rows = t.snapshots_all.where(F.col("incident_id").isin(list(scope.incident_ids))
                                 & F.col("home_indigenous_region_name").isNotNull())
    return rows.select("worksite_id").distinct()


def state_cases_by_area(t: Tables, scope: Scope) -> DataFrame:
    """Per listed state: cases and closure rate per containing official
    county of that state, or per containing official postal area for cases
    of that state, as ``scope.area_unit`` says; top 20 plus an ``Other`` row. Closed cases are rounded to whole cases before the rate."""
    from reliefspark.operators.spatial import case_points, smallest_containing
    from reliefspark.plans.common import each_item_once, period_cases, valued_items
    from reliefspark.scope import OFFICIAL_BOUNDARY_CREATOR, POSTAL_LAYER
    county_mode = scope.area_unit == "county"
    in_period = period_cases(t, scope)
    listed = t.spark.createDataFrame([(s,) for s in dict.fromkeys(scope.clean_states)], "listed string")
    official = t.locations.where(F.col("created_by") == OFFICIAL_BOUNDARY_CREATOR)
    if county_mode:
        layer = official.where(F.col("type_id") == COUNTY_LAYER).withColumn("listed", F.right(F.col("name"), F.lit(2))) \
            .join(listed, "listed", "left_semi")
        hits = smallest_containing(case_points(in_period), layer.drop("listed")).withColumn(
            "listed", F.right(F.col("name"), F.lit(2)))
        label = F.regexp_replace("name", " County$", "")
        unit = F.lit("Counties")
    else:
        layer = official.where(F.col("type_id") == POSTAL_LAYER)
        own_state = in_period.select(F.col("id").alias("worksite_id"), F.upper(F.trim("state")).alias("listed"))
        hits = smallest_containing(case_points(in_period), layer).join(own_state, "worksite_id") \
            .join(F.broadcast(listed), "listed", "left_semi")
        label = F.concat(F.lit("Zip Code: "), F.regexp_replace("name", "^Zip Code ", ""))
        unit = F.lit("Postal Codes")
    items = each_item_once(valued_items(t, in_period.select("id", "state"), scope.incident_ids))
    v, c = F.col("value"), F.col("completion")
    per_case = items.groupBy("worksite_id", "state").agg(F.sum(v * c).alias("cl"), F.sum(v).alias("tv"))
    share = F.when(F.col("tv") != 0, F.col("cl").cast("double") / F.col("tv").cast("double"))
    rows = hits.select("worksite_id", "listed", label.alias("area_name")).join(per_case, "worksite_id")
    per_area = rows.groupBy("listed", "area_name", "state").agg(
        F.count(F.lit(1)).cast("int").alias("total_cases"),
        F.round(F.coalesce(F.sum(share), F.lit(0.0))).alias("closed_cases"))
    areas = per_area.select("listed", "area_name", "total_cases", F.round(
        F.col("closed_cases") / F.col("total_cases"), 2).cast("decimal(10,2)").alias("percentage_closed"))
    out = top_with_other(areas, unit, by=["listed"])
    return out.select(F.col("listed").alias("state"), "area_name", "total_cases", "percentage_closed", "_tail") \
        .orderBy("state", "_tail", F.col("total_cases").desc(), "area_name").drop("_tail")


def county_layer_report(t: Tables, scope: Scope) -> DataFrame:
    """Per official county polygon with cases of the period: its cases, the closed value of their items of all
    work types, and the households with any completed work. A case in several polygons counts in each."""
    from reliefspark.operators.spatial import case_points, location_shapes, points_in_shapes
    from reliefspark.plans.common import each_item_once, period_cases, period_items
    from reliefspark.plans.spatial import official_counties
    counties = official_counties(t).where(~F.col("name").contains("Time Zone"))
    hits = points_in_shapes(case_points(period_cases(t, scope)), location_shapes(counties))
    done = each_item_once(period_items(t, scope)).groupBy("worksite_id").agg(
        F.sum(F.col("value") * F.col("completion")).alias("closed"), F.bool_or(F.col("completion") > 0).alias("helped"))
    return hits.join(done, "worksite_id", "left").groupBy("location_id", "name").agg(
        F.count("*").alias("cases"), F.coalesce(F.sum("closed"), F.lit(0)).cast("double").alias("closed_value"),
        F.count_if("helped").alias("households_helped")).orderBy("location_id")
