"""Listing and reading a landing folder."""

import pytest
from pyspark.sql import functions as F

from quayside.sources import files
from quayside.sources.locations import Location
from tests.helpers import assert_same_rows, day, write_landing_files

# File names that file sources tend to skip, URL-decode, expand as globs or treat as compressed.
FILE_CONTENTS = {
    "users/plain.json": "line one\r\nline two\n",
    "users/empty": "",
    "users/_underscore.json": "_",
    "users/.dot/k=v/deep.json.gz": "not compressed",
    "Users/a b%20c+d:e.json": "é😀",
    "odd [x]{y}*/?.json": "glob",
    "loose.txt": "outside any folder",
}


@pytest.mark.parametrize("spelling", ["{}", "{}/", "file://{}"])
def test_reads_every_file_with_name_and_content_unchanged(cluster, tmp_path, spelling):
    root = spelling.format(
        write_landing_files(tmp_path / "landing zone", FILE_CONTENTS, day(2, 5))
    )
    assert_same_rows(
        files.read_landing_folder(cluster, root),
        [(name, day(2, 5), text) for name, text in FILE_CONTENTS.items()],
    )


def test_wide_directory_tree_is_listed_in_multiple_passes(spark, tmp_path):
    names = [f"e{a}/m{b}/d{c}/f" for a in range(3) for b in range(3) for c in range(2)]
    listing_df = files.list_files(
        spark,
        write_landing_files(tmp_path, dict.fromkeys(names, "abc")),
        folders_per_start=2,
    )
    assert_same_rows(listing_df.drop("landed_at"), [(name, 3) for name in names])


def test_small_directory_tree_is_listed_in_parallel_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "ENTRIES_PER_BATCH", 3)
    names = [f"entity{folder}/{number}" for folder in range(13) for number in range(7)]
    listing_df = files.list_files(
        spark, write_landing_files(tmp_path, dict.fromkeys(names, ""))
    )
    assert_same_rows(listing_df.select("source_file"), [(name,) for name in names])
    assert (
        max(n for _, n in listing_df.groupBy(F.spark_partition_id()).count().collect())
        <= len(names) / 4
    )


def test_large_files_are_read_in_multiple_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BYTES_PER_BATCH", 25)
    contents = {f"users/{n}": str(n) * 10 for n in range(30)}
    assert_same_rows(
        files.read_landing_folder(spark, write_landing_files(tmp_path, contents)).drop(
            "landed_at"
        ),
        contents.items(),
    )


def test_missing_root_raises_and_empty_root_returns_no_rows(spark, tmp_path):
    assert files.read_landing_folder(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        files.read_landing_folder(spark, str(tmp_path / "missing"))


def test_write_lines_overwrites_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path / "new" / "script.sql"))
    location.write_lines(["a longer first version", "of two lines"])
    location.write_lines(["é"])
    assert location.read_text() == "é\n"
    assert Location(spark, str(tmp_path / "new")).names() == ["script.sql"]
