"""Backups, restores, snapshots, key-range scans, upserts and report publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelflow.plans import table_jobs as tj
from reelflow.sources.csv_backup import read_csv_table, write_csv_table
from reelflow.sources.scan import key_range_predicates
from reelflow.tables import TABLE_NAMES, read_table, read_tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows_of


def _same_bag(a, b):
    assert sorted(rows_of(a), key=repr) == sorted(rows_of(b), key=repr)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_backup_restores_every_table_exactly(spark, scratch, which):
    root = data_dir(which)
    tables = read_tables(spark, root, *TABLE_NAMES)
    counts = {r.table_name: r.row_count for r in tj.backup_tables(tables, scratch).collect()}
    for name in TABLE_NAMES:
        restored = tj.restore_table(spark, scratch, name)
        assert counts[name] == tables[name].count()
        _same_bag(restored, tables[name])


def test_backup_rejects_unknown_names_before_writing(spark, scratch, sf001):
    tables = read_tables(spark, sf001, "film")
    with pytest.raises(ValueError):
        tj.backup_tables(tables, scratch, ["film", "films; drop table"])
    assert os.listdir(scratch) == []


def test_csv_keeps_awkward_text(spark, scratch):
    # made-up values chosen to break naive CSV handling
    values = [None, "", "  padded  ", 'a "quote"', "a,comma", "back\\slash", "line\nbreak", "crlf\r\nend",
              "NULL", "Åsa – naïve 東京", '""', "trailing blank "]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    path = os.path.join(scratch, "t")
    assert write_csv_table(df, path) == len(values)
    _same_bag(read_csv_table(spark, path, "i int, v string"), df)
    single = spark.createDataFrame([(None,), ("",), ("x",), (None,)], "v string")
    assert write_csv_table(single, os.path.join(scratch, "one")) == 4
    _same_bag(read_csv_table(spark, os.path.join(scratch, "one"), "v string"), single)
    empty = spark.createDataFrame([], "i int, v string")
    assert write_csv_table(empty, os.path.join(scratch, "e")) == 0
    assert read_csv_table(spark, os.path.join(scratch, "e"), "i int, v string").count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_restore_job_matches_film(spark, which):
    root = data_dir(which)
    assert_same(tj.csv_backup_restore_job(spark, root), duck(root), tj.CSV_BACKUP_RESTORE_SQL)


def test_snapshot_rerun_replaces_only_its_date(spark, scratch, sf001):
    film = read_table(spark, sf001, "film")
    tj.snapshot_tables({"film": film}, scratch, "2025-01-01")
    tj.snapshot_tables({"film": film.limit(5)}, scratch, "2025-02-01")
    tj.snapshot_tables({"film": film.limit(3)}, scratch, "2025-02-01")
    assert tj.read_table_snapshot(spark, scratch, "film", "2025-02-01").count() == 3
    _same_bag(tj.read_table_snapshot(spark, scratch, "film", "2025-01-01"), film)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_snapshot_job_counts(spark, which):
    root = data_dir(which)
    assert_same(tj.rental_table_snapshot_job(spark, root), duck(root), tj.RENTAL_TABLE_SNAPSHOT_SQL)
    assert_same(tj.rental_tables_backup_job(spark, root), duck(root), tj.RENTAL_TABLES_BACKUP_SQL)


def test_key_ranges_cover_everything(spark):
    # keys far outside the bounds, a NULL key and range edges
    rows = [(-50,), (0,), (1,), (5,), (24,), (25,), (26,), (99,), (100,), (10_000,), (None,)]
    df = spark.createDataFrame(rows, "k long")
    preds = key_range_predicates("k", 1, 100, 4)
    got = [r.k for p in preds for r in df.where(p).collect()]
    assert sorted(got, key=lambda v: (v is None, v or 0)) == sorted([r[0] for r in rows], key=lambda v: (v is None, v or 0))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_source_scan_and_merge_equal_rental(spark, which):
    root = data_dir(which)
    assert_same(tj.rental_source_scan_job(spark, root), duck(root), tj.RENTAL_SOURCE_SCAN_SQL)
    assert_same(tj.rental_incremental_merge_job(spark, root), duck(root), tj.RENTAL_INCREMENTAL_MERGE_SQL)


def test_key_range_scan_takes_bounds_from_the_data(spark, monkeypatch):
    for which in ("sf0.01", "sf0.1"):
        path, sizes = f"{data_dir(which)}/rental.parquet", []
        monkeypatch.setattr(tj, "scan_in_key_ranges", lambda read, preds: sizes.extend(read(p).count() for p in preds))
        tj.rental_source_scan(spark, path)
        assert len(sizes) == 8 and max(sizes) < 1.3 * min(sizes)


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_small_sync_rewrites_only_its_key_ranges(spark, scratch, sf001):
    rental = read_table(spark, sf001, "rental")
    path = os.path.join(scratch, "target")
    tj.write_ranged_table(rental, path, "rental_id", 100)
    before = _files(path)
    changes = rental.where("rental_id between 500 and 503").withColumn("staff_id", F.lit(99).cast("long")).withColumn(
        "last_update", F.expr("last_update + interval 1 day"))
    tj.upsert_by_key(changes, path, "rental_id", "last_update", 100)
    after = _files(path)
    assert {f for f in before if after.get(f) != before[f]} == {f for f in before if "_from=500/" in f} != set()
    table = tj.read_ranged_table(spark, path)
    assert table.count() == rental.count() and table.where("staff_id = 99").count() == changes.count() > 0
    tj.upsert_by_key(changes, path, "rental_id", "last_update", 100)
    assert tj.read_ranged_table(spark, path).count() == rental.count()


def test_publishing_counts_rows_and_survives_a_crash(spark, scratch, sf001, monkeypatch):
    tables = read_tables(spark, sf001, *tj.REPORT_TABLES)
    counts = {r.report: r.row_count for r in tj.publish_reports(tables, scratch).collect()}
    assert counts == {name: df.count() for name, df in tj.all_reports(tables).items()}
    before = {name: rows_of(tj.read_published(spark, scratch, name)) for name in counts}
    runs = os.listdir(os.path.join(scratch, "runs"))
    broken = {**tables, "payment": tables["payment"].withColumn("amount", F.raise_error(F.lit("made-up failure")).cast("decimal(5,2)"))}
    with pytest.raises(Exception, match="made-up failure"):
        tj.publish_reports(broken, scratch)

    def crash(*_):
        raise OSError("made-up crash while publishing")

    monkeypatch.setattr(tj, "_make_current", crash)
    with pytest.raises(OSError):
        tj.publish_reports({**tables, "city": tables["city"].limit(0)}, scratch)
    assert {name: rows_of(tj.read_published(spark, scratch, name)) for name in counts} == before
    assert os.listdir(os.path.join(scratch, "runs")) == runs


def test_snapshot_changes_match_sql(spark, sf001):
    assert_same(tj.snapshot_changes_job(spark, sf001), duck(sf001), tj.SNAPSHOT_CHANGES_SQL)


def test_any_table_can_be_backed_up_under_a_safe_name(spark, scratch, sf001):
    counts = {r.table_name: r.row_count for r in tj.shop_tables_backup_job(spark, sf001).collect()}
    assert counts == {name: read_table(spark, sf001, table).count() for name, table in tj.SHOP_TABLES.items()}
    odd = spark.createDataFrame([(1, "a\n\"b"), (None, ""), (None, None)], "x long, y string")
    tj.backup_tables({"own-table": odd}, scratch)
    _same_bag(tj.restore_table(spark, scratch, "own-table", "x long, y string"), odd)
    with pytest.raises(ValueError, match="unsafe"):
        tj.backup_tables({"../up": odd}, scratch)
