"""Listing jobs against reference SQL, and publishing arrivals to a log."""

import json
import os
import time

import pytest

from dropwatch.operators.validate import valid_records
from dropwatch.plans import listing
from dropwatch.schemas import LOG_SCHEMA
from dropwatch.sources.dirlisting import read_listing
from dropwatch.sources.logs import read_log
from dropwatch.sources.tables import read_record_log
from dropwatch.streaming.watch import Watcher, start_watch

from . import oracle

SQL_CHECKS = [
    (listing.file_arrivals, listing.FILE_ARRIVALS_SQL),
    (listing.skipped_entries, listing.SKIPPED_ENTRIES_SQL),
    (listing.listing_change_report, listing.LISTING_CHANGE_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", SQL_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS])
def test_listing_jobs_match_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert oracle.rows_of_df(job(spark, folder)) == oracle.rows_of_sql(folder, sql)


def test_ingest_publishes_every_sized_arrival(spark, data_root):
    folder = f"{data_root}/odd"
    arrived = {
        (r["directory"], r["name"]): r["length"]
        for r in listing.file_arrivals(spark, folder).collect()
        if r["length"] is not None
    }
    published = listing.ingest_file_arrivals(spark, folder).collect()
    assert len(published) == len(arrived)
    for r in published:
        value = json.loads(r["value"])
        assert list(value) == ["directory", "filename", "lastModifiedTime", "creationTime", "size"]
        assert value["directory"] == r["key"]
        assert value["filename"] == r["filename"]
        assert value["size"] == r["size"] == arrived[(r["key"], r["filename"])]


def test_full_listing_reports_what_file_sources_skip(spark, tmp_path):
    from dropwatch.sources import dirlisting
    from dropwatch.sources.listing import arrivals, list_directories

    watched = tmp_path / "drop"
    (watched / "sub").mkdir(parents=True)
    names = {"a.txt": b"abc", "sp ace+%.txt": b"x", "empty.txt": b"", ".hid": b"h", "_us": b"u", "c._COPYING_": b"c"}
    for name, data in names.items():
        (watched / name).write_bytes(data)
    (watched / "sub" / "n.txt").write_bytes(b"nested")
    dirlisting.register(spark)
    entries = spark.read.format("dirlisting").option("paths", json.dumps([str(watched)])).load()
    got = {r["name"]: (r["length"], r["is_dir"]) for r in arrivals(entries, "1970-01-01 00:00:00").collect()}
    expected = {name: (len(data), False) for name, data in names.items()}
    expected["sub"] = (4096, True)
    assert got == expected
    assert {r["directory"] for r in arrivals(entries, "1970-01-01 00:00:00").collect()} == {str(watched)}
    seen_by_file_source = {r["path"].rsplit("/", 1)[-1] for r in list_directories(spark, [str(watched)]).collect()}
    assert seen_by_file_source == {"a.txt", "sp ace+%.txt"}


def _names(watcher, number):
    return sorted(r["name"] for r in watcher.created(number).collect())


def test_watcher_reports_each_creation_once(spark, tmp_path):
    folder, root = tmp_path / "watched", str(tmp_path / "state")
    folder.mkdir()
    (folder / "before").write_bytes(b"old")
    take = lambda watcher, number: watcher.take(read_listing(spark, [str(folder)]), number)
    watcher = Watcher(spark, root)
    assert take(watcher, 0) == 0
    (folder / "new").write_bytes(b"abc")
    (folder / ".hidden").write_bytes(b"")
    moved_in = folder / "moved in"
    moved_in.write_bytes(b"x")
    os.utime(moved_in, (1_000_000_000, 1_000_000_000))
    assert take(watcher, 1) == 3 and _names(watcher, 1) == [".hidden", "moved in", "new"]
    (folder / "new").write_bytes(b"changed")  # no creation
    (folder / "before").unlink()
    # Restarted: what is created while it is down is reported, a listing taken before is not taken again.
    (folder / "while down").write_bytes(b"1")
    watcher = Watcher(spark, root)
    assert take(watcher, 1) == 0
    assert take(watcher, 2) == 1 and _names(watcher, 2) == ["while down"]
    (folder / "before").write_bytes(b"again")
    assert take(watcher, 3) == 1 and _names(watcher, 3) == ["before"]
    log = spark.read.option("recursiveFileLookup", "true").schema(LOG_SCHEMA).parquet(watcher.log_path)
    records = valid_records(log).select("key_text", "file.filename", "partition", "offset").collect()
    assert sorted(r["filename"] for r in records) == [".hidden", "before", "moved in", "new", "while down"]
    assert {r["key_text"] for r in records} == {str(folder)}
    assert len({(r["partition"], r["offset"]) for r in records}) == 5


def test_watch_runs_as_a_stream(spark, tmp_path):
    folder, root = tmp_path / "watched", str(tmp_path / "state")
    folder.mkdir()
    query = start_watch(spark, [str(folder)], root, interval="1 second")
    try:
        end = time.time() + 60
        while not os.path.exists(f"{root}/log/1") and time.time() < end:
            time.sleep(0.3)
        (folder / "late file").write_bytes(b"1")
        read = lambda: valid_records(spark.read.option("recursiveFileLookup", "true").schema(LOG_SCHEMA).parquet(f"{root}/log"))
        while read().count() == 0 and time.time() < end:
            time.sleep(0.3)
        assert [r["file"]["filename"] for r in read().collect()] == ["late file"]
    finally:
        query.stop()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_catching_up_publishes_what_the_log_lacks_once(spark, data_root, tmp_path, scale):
    folder, added = f"{data_root}/{scale}", str(tmp_path / "added")
    arrived, log = listing.file_arrivals(spark, folder), read_record_log(spark, folder)
    reported = {(r["key_text"], r["file"]["filename"]) for r in valid_records(log).collect()}
    want = {(r["directory"], r["name"]) for r in arrived.where("length IS NOT NULL").collect()} - reported
    count = listing.publish_missed(arrived, log, added)
    new = read_log(spark, added)
    got = [(r["key_text"], r["file"]["filename"]) for r in valid_records(new).collect()]
    assert count == len(got) == len(want) and set(got) == want
    positions = new.select("partition", "offset")
    assert positions.distinct().count() == count and positions.join(log, ["partition", "offset"]).isEmpty()
    assert listing.publish_missed(arrived, log.union(new), added) == 0
    assert read_log(spark, added).count() == count


def test_catching_up_an_empty_log_publishes_every_arrival(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    arrived, log = listing.file_arrivals(spark, folder), read_record_log(spark, folder).limit(0)
    assert listing.publish_missed(arrived, log, str(tmp_path / "added")) == listing.ingest_file_arrivals(spark, folder).count()


def test_publishing_counts_paths_and_records(spark, data_root, tmp_path):
    arrived = listing.file_arrivals(spark, f"{data_root}/odd")
    counts = listing.publish_arrivals(arrived, str(tmp_path / "log"))
    assert counts == {"paths_found": arrived.count(), "records_sent": read_log(spark, str(tmp_path / "log")).count()}
