"""Model registry state derived from its append-only change log.

The registry is an event log (register / transition). Versions, current
stages and the serving version are queries over that log: versions are a
numbering of registrations; stages are a fold over each model's events in
order, because "archive the latest version already in that stage" depends on
the state left by every earlier event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import json_string_map

EVENT_SCHEMA = ("seq bigint, event_time timestamp, name string, action string, version int, run_id string, "
                "stage string, archive_existing boolean, description string, tags string")
ARCHIVING_STAGES = ("Staging", "Production")


def distinct_events(events: DataFrame) -> DataFrame:
    """Replayed events share a seq and are identical: keep one of each."""
    return events.distinct()


def model_versions(events: DataFrame) -> DataFrame:
    """Registrations numbered 1, 2, ... per model in seq order, with the
    model's description (last non-NULL one) and merged tags (later keys win)."""
    regs = distinct_events(events).where(F.col("action") == "register")
    w = Window.partitionBy("name").orderBy("seq")
    versions = regs.select("name", F.row_number().over(w).cast("int").alias("version"), "run_id",
                           F.col("event_time").alias("registered_at"))
    desc = (regs.where(F.col("description").isNotNull()).groupBy("name")
            .agg(F.max_by("description", "seq").alias("model_description")))
    tag_rows = regs.select("name", "seq", F.explode(json_string_map("tags")).alias("k", "v"))
    tags = (tag_rows.groupBy("name", "k").agg(F.max_by("v", "seq").alias("v"))
            .groupBy("name").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("k", "v"))))
                                 .alias("model_tags")))
    return (versions.join(desc, "name", "left").join(tags, "name", "left")
            .withColumn("model_tags", F.coalesce("model_tags", F.create_map().cast("map<string,string>"))))


_STATE = "array<struct<version:int,stage:string,changed_seq:bigint>>"


def _apply_event(acc, e):
    """One registry event applied to a model's version list."""
    n = F.size(acc)
    register = F.concat(acc, F.array(F.struct((n + 1).cast("int").alias("version"),
                                              F.lit("None").alias("stage"),
                                              e["seq"].alias("changed_seq"))))
    v, stage = e["version"], e["stage"]
    others_in_stage = F.filter(acc, lambda x: (x["stage"] == stage) & (x["version"] != v))
    to_archive = F.when(F.coalesce(e["archive_existing"], F.lit(False)) & stage.isin(*ARCHIVING_STAGES),
                        F.array_max(F.transform(others_in_stage, lambda x: x["version"])))
    transition = F.transform(acc, lambda x: F.when(
        x["version"] == v, F.struct(x["version"].alias("version"), stage.alias("stage"),
                                    e["seq"].alias("changed_seq"))
    ).when(
        F.coalesce(x["version"] == to_archive, F.lit(False)),
        F.struct(x["version"].alias("version"), F.lit("Archived").alias("stage"), e["seq"].alias("changed_seq"))
    ).otherwise(x))
    known = v.isNotNull() & (v >= 1) & (v <= n)
    return (F.when(e["action"] == "register", register)
            .when((e["action"] == "transition") & known, transition)
            .otherwise(acc))


def model_stages(events: DataFrame) -> DataFrame:
    """Current stage of every registered version after replaying the log in
    seq order; a transition of a version not yet registered is ignored, and
    entering Staging or Production with archiving archives only the highest
    other version already there."""
    per_model = (distinct_events(events).groupBy("name")
                 .agg(F.array_sort(F.collect_list(F.struct("seq", "action", "version", "stage",
                                                           "archive_existing"))).alias("ev")))
    folded = per_model.select("name", F.aggregate("ev", F.array().cast(_STATE), _apply_event).alias("state"))
    return folded.select("name", F.inline("state"))


_SERVING = ("struct<versions:" + _STATE + ",version:int,turns:array<struct<from_seq:bigint,version:int,"
            "served_from:timestamp>>>")


def serving_periods(events: DataFrame) -> DataFrame:
    """(name, from_seq, version, served_from, served_to) for every unbroken
    stretch of a model's log in which the same version is the highest one in
    Production. ``served_to`` is null while the stretch lasts."""
    per_model = (distinct_events(events).groupBy("name")
                 .agg(F.array_sort(F.collect_list(F.struct("seq", "action", "version", "stage", "archive_existing",
                                                           "event_time"))).alias("ev")))

    def follow(acc, e):
        versions = _apply_event(acc["versions"], e)
        serving = F.array_max(F.transform(F.filter(versions, lambda x: x["stage"] == "Production"),
                                          lambda x: x["version"]))
        turn = F.array(F.struct(e["seq"].alias("from_seq"), serving.alias("version"),
                                e["event_time"].alias("served_from")))
        turns = F.when(serving.eqNullSafe(acc["version"]), acc["turns"]).otherwise(F.concat(acc["turns"], turn))
        return F.struct(versions.alias("versions"), serving.alias("version"), turns.alias("turns")).cast(_SERVING)

    start = F.struct(F.array().alias("versions"), F.lit(None).alias("version"), F.array().alias("turns")).cast(_SERVING)
    turns = F.aggregate("ev", start, follow)["turns"]
    # The next turn of a model, also one that leaves it without a serving version, ends a period.
    ended = F.transform(turns, lambda t, i: F.struct(t.alias("t"), F.get(turns, i + 1)["served_from"].alias("served_to")))
    return (per_model.select("name", F.inline(ended)).where("t.version is not null")
            .select("name", "t.from_seq", "t.version", "t.served_from", "served_to"))


def resolve_model(stages: DataFrame, versions: DataFrame, stage: str = "Production",
                  version: int | None = None) -> DataFrame:
    """Serving version per model: an explicit version wins; otherwise the
    highest version currently in ``stage``."""
    if version is not None:
        chosen = stages.where(F.col("version") == version).select("name", "version")
    else:
        chosen = (stages.where(F.col("stage") == stage).groupBy("name")
                  .agg(F.max("version").alias("version")))
    return chosen.join(versions.select("name", "version", "run_id"), ["name", "version"], "left")
