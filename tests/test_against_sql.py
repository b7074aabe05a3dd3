"""Jobs that need no catalogue load, checked against their DuckDB statements
on the sf0.01 tables."""

import glob
import os

import duckdb
import pytest

from reelkeep.plans import log_jobs, profile_jobs, request_jobs, snapshot_jobs
from reelkeep.plans.sql import sql_text

CASES = [
    (request_jobs.scan_requests, "request_items_scanned"),
    (request_jobs.validate_records, "request_items_checked"),
    (request_jobs.validate_batches, "request_items_applied"),
    (request_jobs.write_receipts, "request_receipts"),
    (request_jobs.apply_requests, "snapshot_after_requests"),
    (request_jobs.insert_ignore, "snapshot_after_inserts"),
    (request_jobs.upsert, "snapshot_after_upserts"),
    (log_jobs.log_append, "log_entries_appended"),
    (log_jobs.log_tail, "log_tail_entries"),
    (log_jobs.manifest_to_log, "manifest_entries"),
    (log_jobs.parse_sizes, "manifest_sizes"),
    (log_jobs.backup_run_log, "backup_run_positions"),
    (log_jobs.backup_chain, "backup_chain_bases"),
    (snapshot_jobs.changeset_diff, "snapshot_changes_differential"),
    (snapshot_jobs.changeset_incr, "snapshot_changes_incremental"),
    (snapshot_jobs.reconcile_copies, "snapshot_copy_differences"),
    (profile_jobs.duplicate_key_report, "feed_repeated_keys"),
    (profile_jobs.feed_quality_profile, "feed_column_quality"),
]


@pytest.fixture(scope="module")
def tables(data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return sf_dir, con


def test_approx_key_counts_within_two_percent(spark, tables):
    sf_dir, con = tables
    exact = dict(con.execute(sql_text("feed_key_counts_exact")).fetchall())
    for r in profile_jobs.approx_feed_key_counts(spark, sf_dir).collect():
        assert abs(r["distinct_keys"] - exact[r["feed"]]) <= 0.02 * exact[r["feed"]]


def test_hot_keys_cover_every_large_share(spark, tables):
    sf_dir, con = tables
    total = con.execute("SELECT count(*) FROM principal_feed").fetchone()[0]
    got = {(r["column_name"], r["key"]): r["share"] for r in profile_jobs.approx_hot_keys(spark, sf_dir).collect()}
    for column in ("tconst", "nconst"):
        for key, n in con.execute(f"SELECT {column}, count(*) FROM principal_feed GROUP BY 1").fetchall():
            share = n / total
            if share >= 0.02:
                assert abs(got[(column, key)] - share) <= 0.05 * share
            if share < 0.002:
                assert (column, key) not in got
