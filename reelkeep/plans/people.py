"""The person table over time: its state at a moment, every version of a person,
and merging a new delivery of the feed with edits made in the meantime."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.keys import first_per_key
from reelkeep.operators.sequence import last_before, numbered
from reelkeep.plans.requests import accepted_items, apply_accepted
from reelkeep.specs import PERSON_SCHEMA

COLUMNS = PERSON_SCHEMA.fieldNames()
VALUES = [c for c in COLUMNS if c != "nconst"]


def people_at(snapshots: DataFrame, requests: DataFrame, target: datetime) -> DataFrame:
    """The person table as it stood at ``target`` (an aware datetime): the last
    snapshot taken by then, and the accepted requests received since.

    A snapshot is taken when its last row was.  Without one, all requests up to
    ``target`` apply to an empty table.  Requests count by the time they were
    received and apply in the order of their ids.  Both times are filters on the
    stored columns, so only the base snapshot and the requests after it are read."""
    taken = snapshots.groupBy("snapshot_no").agg(F.max("taken_at").alias("taken_at"))
    moment = F.lit(target)
    base = taken.where(F.col("taken_at") <= moment).agg(F.max(F.struct("taken_at", "snapshot_no"))["snapshot_no"]).first()[0]
    since = requests.where(F.col("received_at") <= moment)
    if base is None:
        return apply_accepted(snapshots.limit(0), since)
    rows = snapshots.where(F.col("snapshot_no") == base)
    # The time stays in Spark: as a Python value it would depend on the local time zone.
    start = rows.agg(F.max("taken_at").alias("_start"))
    later = since.join(F.broadcast(start), F.col("received_at") > F.col("_start"), "left_semi")  # one row
    return apply_accepted(rows.dropDuplicates(["nconst"]), later)


def person_history(people: DataFrame, requests: DataFrame) -> DataFrame:
    """Every version of every person: its values, the request that wrote it and
    the one that ended it.

    A version begins when an item changes what the person's row holds.  An insert
    does so only for a person who is absent; so of all inserts of a key only the
    first can matter.  The rest is a look at the latest earlier state, which stays
    balanced when one person is written most of the time."""
    items = accepted_items(requests, "received_at")
    first_inserts = first_per_key(items.where(~F.col("upsert")), ["nconst"], ["request_id", "item_no"])
    null = F.lit(None)
    stored = people.select("nconst", *VALUES, null.cast("bigint").alias("from_request"), null.cast("timestamp").alias("written_at"),
                           F.lit(None).cast("bigint").alias("request_id"), F.lit(0).alias("item_no"), F.lit(True).alias("sets"))
    written = items.where("upsert").unionByName(first_inserts).select(
        "nconst", *VALUES, F.col("request_id").alias("from_request"), F.col("received_at").cast("timestamp").alias("written_at"),
        "request_id", "item_no", F.col("upsert").alias("sets"))
    # Stored rows come first: their request id is null, which sorts lowest.
    events = stored.unionByName(written).withColumn("state", F.struct(*VALUES))
    order = ["request_id", "item_no"]
    seen = last_before(events, "nconst", order, "state", {"last_set": F.col("sets"), "inserted": ~F.col("sets")})
    before = F.coalesce("last_set", "inserted")
    starts = before.isNull() | (F.col("sets") & ~before.eqNullSafe(F.col("state")))
    versions = numbered(seen.where(starts).select("nconst", *VALUES, "from_request", "written_at", *order),
                        "nconst", order, "from_request")
    return versions.select("nconst", F.col("_number").cast("int").alias("version"), *VALUES, "from_request", "written_at",
                           F.col("_next").alias("to_request"))


def merge_delivery(old: DataFrame, edited: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a new delivery of the person table with edits of the old one.

    ``edited`` is ``old`` after some writes.  A person whom no write changed takes
    the new delivery's state, also if that is absence; any other keeps the edited
    row.  ``edited`` tells the two apart, and ``conflict`` marks edits of people
    whom the new delivery changed in another way.  All three states of a person
    meet in one aggregation."""
    states = {"_old": old, "_edited": edited, "_new": new}
    tagged = [df.select("nconst", *[(F.struct(F.lit(1).alias("here"), *VALUES) if name == own else F.lit(None)).alias(name)
                                    for name in states]) for own, df in states.items()]
    people = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).groupBy("nconst").agg(
        *[F.max(name).alias(name) for name in states])
    is_edited = ~F.col("_edited").eqNullSafe(F.col("_old"))
    conflict = is_edited & ~F.col("_new").eqNullSafe(F.col("_old")) & ~F.col("_new").eqNullSafe(F.col("_edited"))
    merged = people.select("nconst", F.when(is_edited, F.col("_edited")).otherwise(F.col("_new")).alias("row"),
                           is_edited.alias("edited"), conflict.alias("conflict"))
    return merged.where(F.col("row").isNotNull()).select("nconst", *[f"row.{c}" for c in VALUES], "edited", "conflict")
