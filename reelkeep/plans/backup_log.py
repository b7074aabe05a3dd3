"""The backup audit log: posted entries and backup-tool manifests become log
entries; the log keeps the newest arrivals up to a cap and lists the newest
readable ones.

The log is append-only and ordered by arrival (``seq``), never by an entry's
own ``when``.  Stored entries are JSON payloads with ``when`` written as
``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00`` and an ``id`` of
``<epoch seconds>:<label or type>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkeep.functions import json as J
from reelkeep.functions.sizes import size_bytes
from reelkeep.functions.text import utc_format
from reelkeep.operators.sequence import last_before, look_back

BACKUP_TYPES = ("full", "diff", "incr")
DEFAULT_CAP = 500
DEFAULT_LIMIT = 50

# An ISO 8601 date-time: date, T or space, time with optional seconds and
# fraction, then an optional Z or numeric offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?\z"
_ZONED = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)\z"

ENTRY_COLUMNS = ("seq", "id", "when", "node", "stanza", "dbname", "type", "label", "repo_size_bytes",
                 "db_backup_bytes", "duration_sec", "wal_start", "wal_stop", "notes")
PUBLIC_COLUMNS = tuple(c for c in ENTRY_COLUMNS if c not in ("wal_start", "wal_stop"))


def iso_instant(text: Column) -> Column:
    """Read ISO 8601 date-time text as a UTC instant; zone-less text is UTC.
    Null when the text is not such a date-time."""
    text = F.upper(text)
    zoned = F.when(text.rlike(_ZONED), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def entry_id(when: Column, label: Column, type_: Column) -> Column:
    """``<whole seconds since the epoch, truncated toward zero>:<label or type>``;
    an empty label counts as missing."""
    micros = F.unix_micros(when)
    # Subtracting the remainder (which keeps the sign) truncates toward zero.
    seconds = ((micros - micros % F.lit(1000000)) / F.lit(1000000)).cast("bigint").cast("string")
    name = F.when(F.coalesce(label, F.lit("")) != F.lit(""), label).otherwise(type_)
    return F.concat(seconds, F.lit(":"), name)


def _getter(v: Column):
    def get(name: str) -> Column:
        return J.field(v, f"$.{name}")
    return get


def parse_posts(posts: DataFrame) -> DataFrame:
    """Every post with its decoded entry fields and ``accepted`` / ``reasons``."""
    read = J.with_documents(posts.select("post_id", "received_at", "body"), "body")
    v = J.document()
    when_v = v.get("when")
    when = F.when(when_v.typed.isNull(), F.col("received_at")).otherwise(
        iso_instant(F.when(J.is_string(when_v.typed), when_v.text)))

    def optional(name: str, ok: Column) -> tuple[str, Column]:
        return name, J.is_absent_or_null(v.get(name).typed) | ok

    checks = [("body", J.is_object(v.typed))]
    checks += [(n, J.is_string(v.get(n).typed)) for n in ("node", "stanza", "dbname", "type")]
    checks += [("when", when_v.typed.isNull() | when.isNotNull())]
    checks += [optional(n, J.is_string(v.get(n).typed)) for n in ("label", "wal_start", "wal_stop", "notes")]
    checks += [optional(n, v.get(n).is_integer) for n in ("repo_size_bytes", "db_backup_bytes")]
    checks += [optional("duration_sec", J.is_number(v.get("duration_sec").typed))]
    reasons = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(n)) for n, ok in checks]))
    label = v.get("label").text
    return read.select(
        F.col("post_id").alias("seq"),
        entry_id(when, label, v.get("type").text).alias("id"),
        when.alias("when"),
        *[v.get(n).text.alias(n) for n in ("node", "stanza", "dbname", "type")],
        label.alias("label"),
        *[J.as_type(v.get(n).typed, "bigint").alias(n) for n in ("repo_size_bytes", "db_backup_bytes")],
        J.as_type(v.get("duration_sec").typed, "double").alias("duration_sec"),
        *[v.get(n).text.alias(n) for n in ("wal_start", "wal_stop", "notes")],
        (F.size(reasons) == 0).alias("accepted"),
        reasons.cast("array<string>").alias("reasons"))


def log_append(posts: DataFrame) -> DataFrame:
    """The log entries of accepted posts, one per post (repeats kept)."""
    return parse_posts(posts).where("accepted").select(*ENTRY_COLUMNS)


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Posts that fail validation, with the fields at fault."""
    return parse_posts(posts).where(~F.col("accepted")).select("seq", "reasons")


def public_view(entries: DataFrame) -> DataFrame:
    """Entries as answered to clients: everything but the WAL range."""
    return entries.drop("wal_start", "wal_stop")


def entry_payload(entries: DataFrame) -> Column:
    """The stored JSON payload of entries (all fields, nulls kept, plus ``id``)."""
    when_text = F.concat(utc_format("when", "yyyy-MM-dd HH:mm:ss"),
                         F.when(F.date_format("when", "SSSSSS") != "000000",
                                F.concat(F.lit("."), F.date_format("when", "SSSSSS"))).otherwise(F.lit("")),
                         F.lit("+00:00"))
    fields = [when_text.alias("when")] + [F.col(c) for c in ENTRY_COLUMNS[3:]] + [F.col("id")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def retain(log: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The ``cap`` entries that arrived last (highest seq), unchanged."""
    return log.orderBy(F.col("seq").desc()).limit(max(cap, 0))


def tail(log: DataFrame, limit: int = DEFAULT_LIMIT, cap: int = DEFAULT_CAP) -> DataFrame:
    """The newest ``max(limit, 1)`` retained entries that still decode and
    validate; the limit applies first, so fewer rows may come back."""
    newest = retain(log, cap).orderBy(F.col("seq").desc()).limit(max(limit, 1))
    v = J.parse("payload")
    get = _getter(v)
    when_v = get("when")
    when = iso_instant(F.when(J.is_string(when_v), J.text(when_v)))
    ok = J.is_object(v) & when.isNotNull()
    for n in ("id", "node", "stanza", "dbname", "type"):
        ok = ok & J.is_string(get(n))
    return newest.where(ok).select(
        "seq", J.text(get("id")).alias("id"), when.alias("when"),
        *[J.text(get(n)).alias(n) for n in ("node", "stanza", "dbname", "type", "label")],
        J.as_type(get("repo_size_bytes"), "bigint").alias("repo_size_bytes"),
        J.as_type(get("db_backup_bytes"), "bigint").alias("db_backup_bytes"),
        J.as_type(get("duration_sec"), "double").alias("duration_sec"),
        J.text(get("notes")).alias("notes"))


# Manifests -------------------------------------------------------------------


def _backup_list(info: Column) -> Column:
    """The listed backups of a manifest document, oldest first."""
    root = F.when(F.coalesce(J.json_type(info).startswith("ARRAY"), F.lit(False)), J.field(info, "$[0]")) \
        .otherwise(info)
    backup = J.field(root, "$.backup")
    is_array = F.coalesce(J.json_type(backup).startswith("ARRAY"), F.lit(False))
    first = F.when(is_array, F.try_variant_get(backup, "$[0].backup", "array<variant>")) \
        .when(J.is_object(backup), F.try_variant_get(backup, "$.backup", "array<variant>"))
    elements = F.coalesce(F.try_variant_get(backup, "$", "array<variant>"), F.array().cast("array<variant>"))
    joined = F.flatten(F.transform(elements, lambda e: F.coalesce(
        F.try_variant_get(e, "$.backup", "array<variant>"), F.array().cast("array<variant>"))))
    return F.when(F.coalesce(F.size(first) > 0, F.lit(False)), first) \
        .when(is_array, joined).otherwise(F.array().cast("array<variant>"))


def _sizes(item: Column) -> tuple[Column, Column]:
    db = size_bytes(J.text(J.field(item, "$['database-backup-size']")))
    repo = size_bytes(J.text(J.field(item, "$.repo1['backup-set-size']")))
    return db, repo


def parse_sizes(manifests: DataFrame) -> DataFrame:
    """One row per listed backup of each parseable manifest with both sizes in bytes."""
    info = J.parse("info_json")
    listed = manifests.where(info.isNotNull()).select(
        "manifest_id", F.posexplode(_backup_list(info)).alias("pos", "item"))
    db, repo = _sizes(F.col("item"))
    return listed.select("manifest_id", (F.col("pos") + 1).cast("int").alias("item_no"),
                         db.alias("db_backup_bytes"), repo.alias("repo_size_bytes"))


def _manifest_entries(manifests: DataFrame, dbname: str) -> DataFrame:
    info = J.parse("info_json")
    items = _backup_list(info)
    df = manifests.select("*", info.isNotNull().alias("_parsed"), items.alias("_items"))
    last = F.element_at(F.col("_items"), -1)
    stop = J.text(J.field(last, "$.timestamp.stop"))
    epoch = J.as_type(J.field(last, "$.timestamp['stop-epoch']"), "bigint")
    when = (F.when(F.coalesce(stop, F.lit("")) != "", iso_instant(stop))
            .when(F.coalesce(epoch, F.lit(0)) != 0, F.timestamp_seconds(epoch))
            .otherwise(F.col("captured_at")))
    db, repo = _sizes(last)
    accepted = F.col("_parsed") & (F.size("_items") > 0) & F.col("backup_type").isin(*BACKUP_TYPES)
    return df.select(
        "manifest_id", accepted.alias("accepted"),
        F.when(~F.col("_parsed"), F.lit("unparseable")).when(F.size("_items") == 0, F.lit("no backup listed"))
        .when(~F.col("backup_type").isin(*BACKUP_TYPES), F.lit("invalid backup type")).alias("reason"),
        when.alias("when"), "node", "stanza", F.lit(dbname).alias("dbname"), F.col("backup_type").alias("type"),
        J.text(J.field(last, "$.label")).alias("label"),
        repo.alias("repo_size_bytes"), db.alias("db_backup_bytes"),
        F.lit(None).cast("double").alias("duration_sec"),
        J.text(J.field(last, "$.wal.start")).alias("wal_start"),
        J.text(J.field(last, "$.wal.stop")).alias("wal_stop"),
        F.lit("sim").alias("notes"))


MANIFEST_COLUMNS = ("manifest_id", "when", "node", "stanza", "dbname", "type", "label", "repo_size_bytes",
                    "db_backup_bytes", "duration_sec", "wal_start", "wal_stop", "notes")


def manifest_to_log(manifests: DataFrame, dbname: str = "catalog") -> DataFrame:
    """A log entry for the newest backup of each accepted manifest."""
    return _manifest_entries(manifests, dbname).where("accepted").select(*MANIFEST_COLUMNS)


def rejected_manifests(manifests: DataFrame, dbname: str = "catalog") -> DataFrame:
    """Manifests that give no entry, with the reason."""
    return _manifest_entries(manifests, dbname).where(~F.col("accepted")).select("manifest_id", "reason")


def append_manifest_entries(log: DataFrame, manifests: DataFrame, dbname: str = "catalog") -> DataFrame:
    """The stored log (seq, payload) followed by one entry per accepted
    manifest, in manifest_id order, each with a seq after every stored one.
    Adds ``source`` ('stored' or 'manifest'), ``ref`` and ``id`` columns."""
    entries = manifest_to_log(manifests, dbname)
    entries = entries.withColumn("id", entry_id(F.col("when"), F.col("label"), F.col("type")))
    top = log.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    appended = entries.select(
        (F.lit(top).cast("bigint") + F.col("manifest_id")).alias("seq"), entry_payload(entries).alias("payload"),
        F.lit("manifest").alias("source"), F.col("manifest_id").alias("ref"), F.col("id"))
    stored = log.select("seq", "payload", F.lit("stored").alias("source"), F.col("seq").alias("ref"),
                        F.lit(None).cast("string").alias("id"))
    return stored.unionByName(appended)


def backup_run(log: DataFrame, manifests: DataFrame, cap: int = DEFAULT_CAP,
               dbname: str = "catalog") -> DataFrame:
    """Append manifest entries to the log and trim it to ``cap``; the retained
    entries newest first with their position (1 = newest)."""
    kept = retain(append_manifest_entries(log, manifests, dbname), cap)
    # At most ``cap`` rows remain, so numbering them in one window is bounded.
    w = Window.orderBy(F.col("seq").desc())
    return kept.select(F.row_number().over(w).cast("int").alias("position"), "source", "ref", "id", "seq", "payload")


def backup_chain(entries: DataFrame, partitions: int | None = None) -> DataFrame:
    """For each full, diff or incr entry, the entry it restores from.

    Within a stanza, ordered by when then seq: a full needs nothing; a diff
    needs the latest earlier full; an incr needs the entry just before it.
    ``chain_ok`` is false when a diff or incr has no such entry.  The scan is
    range-partitioned, so a stanza with most of the entries is still spread
    over many tasks (see ``reelkeep.operators.sequence``)."""
    counted = entries.where(F.col("type").isin(*BACKUP_TYPES)).select("seq", "stanza", "type", "when")
    scanned = look_back(counted, "stanza", ["when", "seq"], "seq", F.col("type") == "full", partitions)
    base = (F.when(F.col("type") == "diff", F.col("_last_marked"))
            .when(F.col("type") == "incr", F.col("_previous")))
    out = scanned.select("seq", "stanza", "type", "when", base.alias("base_seq"))
    return out.withColumn("chain_ok", (F.col("type") == "full") | F.col("base_seq").isNotNull())


def expire_backups(entries: DataFrame, retain_full: int = 2, retain_diff: int = 3,
                   partitions: int | None = None) -> DataFrame:
    """Which recorded backups stay restorable under the retention settings.

    Per stanza, in order of when and seq: a full is kept if it is among the
    ``retain_full`` newest fulls.  A diff is kept if the full it restores from is,
    and it is among the ``retain_diff`` newest entries of type full or diff.  An
    incr is kept if the entry just before it is, so all incrs after a full or a
    diff share its fate.  What a kept entry restores from is kept too.

    Each limit becomes the place of the oldest entry within it, so no stanza is
    ranked as a whole; the chains are followed by a range-partitioned scan (see
    ``reelkeep.operators.sequence``)."""
    counted = entries.where(F.col("type").isin(*BACKUP_TYPES)).select(
        "seq", "stanza", "type", "when", F.struct("when", "seq").alias("place"))

    def oldest_kept(types: list[str], limit: int, name: str) -> DataFrame:
        # At most ``limit`` rows of a stanza leave a task.
        newest = Window.partitionBy("stanza").orderBy(F.desc("place"))
        kept = counted.where(F.col("type").isin(types)).withColumn("n", F.row_number().over(newest)).where(F.col("n") <= limit)
        return kept.groupBy("stanza").agg(F.min("place").alias(name))

    is_full, is_base = F.col("type") == "full", F.col("type").isin("full", "diff")
    scanned = last_before(counted.withColumn("entry", F.struct("place", "type")), "stanza", ["when", "seq"], "entry",
                          {"last_full": is_full, "last_base": is_base}, partitions)
    limits = (scanned.join(oldest_kept(["full"], retain_full, "full_from"), "stanza", "left")
              .join(oldest_kept(["full", "diff"], retain_diff, "diff_from"), "stanza", "left"))
    base = F.when(is_base, F.col("entry")).otherwise(F.col("last_base"))
    full = F.when(base["type"] == "full", base).otherwise(F.col("last_full"))
    keep = (full["place"] >= F.col("full_from")) & ((base["type"] == "full") | (base["place"] >= F.col("diff_from")))
    return limits.select("seq", "stanza", "type", "when", F.coalesce(keep, F.lit(False)).alias("keep"))
