"""Person write requests: from raw HTTP bodies to an updated person table.

A request is either a single write (route ``/name_basics``, one person in the
body, mode from the ``upsert`` query parameter) or a batch (route
``/name_basics/batch``, ``{"items": [...], "upsert": bool}``).  The steps:

1. read each request's shape and mode (``request_items``);
2. validate every item against the person rules (``item_checks``);
3. accept a request only when it is readable and all of its items are valid -
   a batch is all or nothing;
4. apply accepted items in arrival order, each as an upsert or an
   insert-if-absent (``apply_accepted``).

Steps 1-3 are computed per request row, before any item is exploded, so
deciding a whole batch needs no shuffle.  Step 4 is one ranking per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions import json as J
from reelkeep.functions.text import strip
from reelkeep.operators.keys import apply_ordered, first_per_key, last_per_key
from reelkeep.specs import PERSON_SCHEMA

SINGLE_ROUTE = "/name_basics"
BATCH_ROUTE = "/name_basics/batch"

# Query-parameter spellings of the write mode (compared ignoring case).
TRUE_WORDS = ("1", "true", "t", "yes", "y", "on")
FALSE_WORDS = ("0", "false", "f", "no", "n", "off")

PERSON_FIELDS = ("nconst", "primaryName", "birthYear", "deathYear")


def _year(v: J.Value) -> Column:
    """The year in a JSON integer or a string of ASCII digits, if within 0..9999."""
    digits = v.is_integer | (J.is_string(v.typed) & v.text.rlike(r"^[0-9]+\z"))
    year = F.when(digits, v.text.try_cast("decimal(38,0)"))
    return F.when(year.between(0, 9999), year).cast("int")


def _year_ok(v: J.Value) -> Column:
    return J.is_absent_or_null(v.typed) | _year(v).isNotNull()


def _text_ok(v: J.Value, low: int, high: int) -> Column:
    n = F.length(strip(v.text))
    return J.is_string(v.typed) & F.coalesce(n.between(low, high), F.lit(False))


def _checks(item: J.Value) -> list[tuple[str, Column]]:
    """The person rules: nconst a string of 2-20 characters and primaryName one
    of 1-512 after stripping; years optional integers in 0..9999."""
    return [("nconst", _text_ok(item.get("nconst"), 2, 20)), ("primaryName", _text_ok(item.get("primaryName"), 1, 512)),
            ("birthYear", _year_ok(item.get("birthYear"))), ("deathYear", _year_ok(item.get("deathYear")))]


def item_valid(item: Column) -> Column:
    return reduce(Column.__and__, [ok for _, ok in _checks(J.Value.of(item))])


def _mode(text: Column) -> Column:
    """The write mode that a text names, ignoring case; null if it names none."""
    return F.when(F.lower(text).isin(*TRUE_WORDS), F.lit(True)).when(F.lower(text).isin(*FALSE_WORDS), F.lit(False))


def request_items(requests: DataFrame, *keep: str) -> DataFrame:
    """Per request: ``shape_ok``, the resolved mode ``upsert``, the ``items``
    array (packed JSON values), ``accepted`` and the columns to ``keep``.

    Unreadable requests (bad JSON, wrong shape, missing items, a non-object
    item, an unknown mode or route) have ``shape_ok`` false and null mode.  A
    batch names its mode like the query text does, or by JSON true, false, 1 or 0."""
    read = J.with_documents(requests.select("request_id", "route", "upsert", "body", *keep), "body")
    body, route = J.document(), F.col("route")
    flag = body.get("upsert")
    scalar = J.is_string(flag.typed) | J.is_boolean(flag.typed) | flag.is_integer
    read = read.select(
        "request_id", "route", *keep, body.packed().alias("_json"), J.is_object(body.typed).alias("_object"), body.items("items").alias("_items"),
        F.when(F.col("upsert").isNull(), F.lit(True)).otherwise(_mode(F.col("upsert"))).alias("_single"),
        F.when(flag.typed.isNull(), F.lit(True)).when(scalar, _mode(flag.text)).alias("_batch"))
    single_ok = (route == SINGLE_ROUTE) & F.col("_object") & F.col("_single").isNotNull()
    all_objects = F.coalesce(F.forall("_items", lambda item: J.is_object(item["typed"])), F.lit(False))
    batch_ok = (route == BATCH_ROUTE) & F.col("_object") & all_objects & F.col("_batch").isNotNull()
    out = read.select(
        "request_id", "route", *keep,
        F.coalesce(single_ok | batch_ok, F.lit(False)).alias("shape_ok"),
        F.when(single_ok, F.col("_single")).when(batch_ok, F.col("_batch")).alias("upsert"),
        F.when(single_ok, F.array("_json")).when(batch_ok, F.col("_items")).alias("items"))
    all_valid = F.coalesce(F.forall("items", item_valid), F.lit(True))
    return out.withColumn("accepted", F.col("shape_ok") & all_valid)


def _exploded(req: DataFrame, *keep: str) -> DataFrame:
    return (req.select("request_id", "route", *keep, "upsert", "shape_ok", "accepted",
                       F.posexplode_outer("items").alias("_pos", "item"))
            .withColumn("item_no", (F.col("_pos") + 1).cast("int")).drop("_pos"))


def scan_requests(requests: DataFrame) -> DataFrame:
    """One row per person item (item_no from 1) with its request's mode and
    the item's fields as text; an empty or unreadable request gives one row
    with item_no null."""
    item = J.Value.of(F.col("item"))
    return _exploded(request_items(requests)).select(
        "request_id", "route", "item_no", "upsert", "shape_ok",
        *[item.get(name).text.alias(name.lower()) for name in PERSON_FIELDS])


def _checked_items(requests: DataFrame, *keep: str) -> DataFrame:
    items = _exploded(request_items(requests, *keep), *keep).where(F.col("item_no").isNotNull())
    item = J.Value.of(F.col("item"))
    nconst, name = item.get("nconst"), item.get("primaryName")
    reasons = F.array_compact(F.array(*[F.when(~ok, F.lit(n)) for n, ok in _checks(item)]))
    return items.select(
        "request_id", "item_no", *keep, "upsert", "accepted",
        F.when(J.is_string(nconst.typed), strip(nconst.text)).alias("nconst"),
        F.when(J.is_string(name.typed), strip(name.text)).alias("primaryname"),
        _year(item.get("birthYear")).alias("birthyear"),
        _year(item.get("deathYear")).alias("deathyear"),
        (F.size(reasons) == 0).alias("valid"),
        reasons.cast("array<string>").alias("reasons"))


def validate_records(requests: DataFrame) -> DataFrame:
    """Each requested person's stored form, verdict and failing fields."""
    return _checked_items(requests).select("request_id", "item_no", "nconst", "primaryname", "birthyear",
                                           "deathyear", "valid", "reasons")


def validate_batches(requests: DataFrame) -> DataFrame:
    """Per item: its own verdict and whether its whole request is applied."""
    return _checked_items(requests).select("request_id", "item_no", "valid", F.col("accepted").alias("applied"))


def write_receipts(requests: DataFrame) -> DataFrame:
    """The answer to each request: status, mode, item count and, for an
    accepted single write, the stripped id."""
    req = request_items(requests)
    accepted = F.col("accepted")
    first_id = J.Value.of(F.try_element_at("items", F.lit(1))).get("nconst")
    return req.select(
        "request_id",
        F.when(accepted, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(accepted, F.col("upsert")).alias("upsert"),
        F.when(accepted, F.size("items")).cast("int").alias("item_count"),
        F.when(accepted & (F.col("route") == SINGLE_ROUTE), strip(first_id.text)).alias("nconst"))


def accepted_items(requests: DataFrame, *keep: str) -> DataFrame:
    """The person rows of accepted requests, with their order and mode, and the
    request columns to ``keep``."""
    return _checked_items(requests, *keep).where("accepted").select(
        "request_id", "item_no", *keep, "upsert", "nconst", "primaryname",
        F.col("birthyear").cast("smallint").alias("birthyear"),
        F.col("deathyear").cast("smallint").alias("deathyear"))


def apply_accepted(people: DataFrame, requests: DataFrame) -> DataFrame:
    """``people`` after applying every accepted item in (request, item) order."""
    return apply_ordered(people.select(*PERSON_SCHEMA.fieldNames()), accepted_items(requests),
                         ["nconst"], ["request_id", "item_no"], "upsert")


def insert_all(people: DataFrame, requests: DataFrame) -> DataFrame:
    """Every accepted item as an insert-if-absent: stored keys keep their row;
    a new key takes its first item."""
    cols = PERSON_SCHEMA.fieldNames()
    firsts = first_per_key(accepted_items(requests), ["nconst"], ["request_id", "item_no"]).select(*cols)
    new = firsts.join(people.select("nconst"), "nconst", "left_anti")
    return people.select(*cols).unionByName(new.select(*cols))


def upsert_all(people: DataFrame, requests: DataFrame) -> DataFrame:
    """Every accepted item as an upsert: a key takes its last item's values."""
    cols = PERSON_SCHEMA.fieldNames()
    lasts = last_per_key(accepted_items(requests), ["nconst"], ["request_id", "item_no"]).select(*cols)
    kept = people.select(*cols).join(lasts.select("nconst"), "nconst", "left_anti")
    return kept.unionByName(lasts)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The person table as of the highest snapshot_no (copies removed)."""
    top = snapshots.agg(F.max("snapshot_no").alias("snapshot_no"))
    # ``top`` is one row by construction, so broadcasting it is bounded.
    rows = snapshots.join(F.broadcast(top), "snapshot_no")
    return rows.select(*PERSON_SCHEMA.fieldNames()).dropDuplicates(["nconst"])
