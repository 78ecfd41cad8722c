"""Historical comparison of the target incidents with the other incidents of
the same group (hurricanes with hurricanes and tropical storms, and so on)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reliefspark.functions.text import ordinal
from reliefspark.operators.filters import incident_group, peer_incidents, target_group
from reliefspark.scope import Scope
from reliefspark.sources import Tables


def _live_case_counts(t: Tables) -> DataFrame:
    return t.worksites.where(F.col("invalidated_at").isNull()).groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("cases"))


def incident_history(t: Tables, scope: Scope) -> DataFrame:
    """Live cases per live incident of the target's group, targets merged into
    one bar, labelled ``<short name> <year>``, smallest first."""
    grp = target_group(t.incidents, scope.incident_ids, scope.incident_type).withColumnRenamed("incident_group", "grp_name")
    entries = merge_targets(t, scope, grp)
    counts = _live_case_counts(t)
    joined = entries.join(counts, entries.id == counts.incident_id)
    per = joined.groupBy("entry_id", "entry_short_name", "entry_start").agg(F.sum("cases").alias("total_cases"))
    label = F.concat_ws("", F.col("entry_short_name"), F.lit(" "), F.year("entry_start").cast("string"))
    return per.select(label.alias("incident_short_name"), F.col("total_cases").cast("long").alias("total_cases"),
                      "entry_id").orderBy("total_cases", "entry_id").drop("entry_id")


def merge_targets(t: Tables, scope: Scope, grp: DataFrame, live_only: bool = True) -> DataFrame:
    """Incidents of the chosen group (live ones only by default), with all
    targets merged into one entry that takes the earliest target's id, name,
    short name, start and group (``grp`` is the one-row target group)."""
    ids = list(scope.incident_ids)
    inc = t.incidents.withColumn("incident_group", incident_group(F.col("incident_type")))
    if live_only:
        inc = inc.where(F.col("invalidated_at").isNull() | F.col("id").isin(ids))
    joined = inc.crossJoin(F.broadcast(grp))
    is_target = F.col("id").isin(ids)
    chosen = joined.where(is_target | (F.col("incident_group") == F.col("grp_name")))
    return chosen.select(
        "id", is_target.alias("is_target"),
        F.when(is_target, F.col("target_id")).otherwise(F.col("id")).alias("entry_id"),
        F.when(is_target, F.col("target_short_name")).otherwise(F.col("short_name")).alias("entry_short_name"),
        F.when(is_target, F.col("target_name")).otherwise(F.col("name")).alias("entry_name"),
        F.when(is_target, F.col("target_start")).otherwise(F.col("start_at")).alias("entry_start"),
        F.when(is_target, F.col("grp_name")).otherwise(F.col("incident_group")).alias("entry_group"),
    )


def case_closure_ratios(t: Tables) -> DataFrame:
    """Per live case: closed value / total value over its live work items
    (lookups for value and completion; missing ones count zero). A case with
    no items keeps a null ratio; one whose items are all invalidated is
    dropped."""
    types = t.work_types.select(F.col("key").alias("work_type_key"), "commercial_value")
    statuses = t.work_statuses.select(F.col("status").alias("status_key"), "completed_by_anybody")
    items = t.work_items.select("id", "worksite_id", "work_type_key", "status_key", "invalidated_at") \
        .dropDuplicates(["id"]) \
        .join(types, "work_type_key", "left").join(statuses, "status_key", "left")
    live = F.col("invalidated_at").isNull()
    per_case = items.groupBy("worksite_id").agg(
        F.count(F.when(live, 1)).alias("n_live"),
        F.sum(F.when(live, F.coalesce(F.col("commercial_value") * F.col("completed_by_anybody"), F.lit(0)))).alias("closed"),
        F.sum(F.when(live, F.coalesce(F.col("commercial_value"), F.lit(0)))).alias("total"))
    cases = t.worksites.where(F.col("invalidated_at").isNull()).select(F.col("id").alias("worksite_id"), "incident_id")
    joined = cases.join(per_case, "worksite_id", "left").where(F.col("n_live").isNull() | (F.col("n_live") > 0))
    # Divided as doubles: a decimal division keeps only six places, and the
    # ratios are summed and averaged over many cases.
    ratio = F.when(F.col("total") != 0, F.col("closed").cast("double") / F.col("total").cast("double"))
    return joined.select("worksite_id", "incident_id", ratio.alias("ratio"))


def incident_bubbles(t: Tables, scope: Scope) -> DataFrame:
    """Per incident of the target's group (targets merged, no date cutoff and
    no incident invalidation filter): cases, summed and mean case closure,
    start year and the order of starts within type and year."""
    grp = target_group(t.incidents, scope.incident_ids, scope.incident_type).withColumnRenamed("incident_group", "grp_name")
    entries = merge_targets(t, scope, grp, live_only=False)
    ratios = case_closure_ratios(t)
    joined = ratios.join(entries, ratios.incident_id == entries.id)
    per = joined.groupBy("entry_id", "entry_name", "entry_short_name", "entry_group", "entry_start").agg(
        F.count("worksite_id").alias("total_cases"),
        F.sum("ratio").cast("double").alias("closed_cases"),
        F.avg("ratio").alias("mean_ratio"))
    pct = F.concat_ws("", F.round(F.col("mean_ratio") * 100, 2).cast("decimal(38,2)").cast("string"), F.lit("%"))
    year = F.year("entry_start").cast("int")
    order = F.rank().over(Window.partitionBy("entry_group", year).orderBy(F.to_date("entry_start")))
    return per.select(
        F.col("entry_name").alias("incident_name"), F.col("entry_short_name").alias("incident_short_name"),
        F.col("entry_group").alias("incident_type"), F.col("total_cases").cast("long"), "closed_cases",
        pct.alias("pct_closed"), F.to_date("entry_start").alias("start_date"), year.alias("x_axis"),
        order.cast("int").alias("incident_order"),
    ).orderBy("x_axis", "incident_order", "incident_name")


def history_insights(t: Tables, scope: Scope) -> DataFrame:
    """Two captions: the earliest target's rank by live cases among the peer
    incidents with any cases, as an ordinal, and the chart note naming the
    incident type. No rows if the target has no rank."""
    ids = list(scope.incident_ids)
    peers = peer_incidents(t.incidents, ids, scope.incident_type).select("id", "name", "short_name", "target_id",
                                                                         "target_type")
    counts = _live_case_counts(t)
    ranked = peers.join(counts, peers.id == counts.incident_id).where(F.col("cases") > 0)
    w = Window.orderBy(F.col("cases").desc())
    ranked = ranked.withColumn("rank_position", F.rank().over(w))
    mine = ranked.where(F.col("id") == F.col("target_id"))
    kind = F.replace(F.lower(F.trim("target_type")), F.lit("_"), F.lit(" "))
    rank_text = F.concat(F.lit("The "), F.coalesce("name", "short_name"), F.lit(" ranks "), ordinal(F.col("rank_position")),
                         F.lit(" among comparable incidents by number of cases created."))
    note = F.concat(F.lit("Bars count organisations engaged in relief per year across incidents of the type "), kind,
                    F.lit("; the shaded area shows inbound hotline calls over the same years."))
    return mine.select(F.explode(F.array(
        F.struct(F.lit(1).alias("sort_order"), F.lit("Bar Graph: Incident Comparison").alias("chart_title"),
                 rank_text.alias("insight")),
        F.struct(F.lit(2).alias("sort_order"), F.lit("Bar & Area Graph: Organizational Engagement & Calls").alias("chart_title"),
                 note.alias("insight")))).alias("c")).select("c.*").orderBy("sort_order")
