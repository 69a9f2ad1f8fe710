"""Tests that CSV checkpoint content is the same for bulk and small batches."""

from __future__ import annotations

import gzip
from pathlib import Path

from blotter import settings
from blotter.plans.clean import clean_feed, write_checkpoint
from blotter.schemas import CLEANED_RECORD
from blotter.session import derive_session
from blotter.sources.exports import CSV, Export
from tests.helpers import make_raw_feed, record, collect_sorted_rows


def write_checkpoint_files(spark, records, folder):
    with clean_feed(make_raw_feed(spark, records)) as cleaned:
        return list(Path(write_checkpoint(cleaned.rows, str(folder))).glob("part-*"))


def test_bulk_checkpoint_is_compressed_and_preserves_content(spark, tmp_path):
    records = [record(str(n), subject_id=f'"{n}",\né', beat=None) for n in range(1000)]
    checkpoint = Export(spark, str(tmp_path), CSV)
    uncompressed_files = write_checkpoint_files(spark, records, tmp_path)
    expected = collect_sorted_rows(checkpoint.read(CLEANED_RECORD))
    gzip_files = write_checkpoint_files(
        derive_session(spark, {settings.BULK_ROWS: "200"}), records, tmp_path
    )

    assert (
        sum(file.stat().st_size for file in gzip_files)
        < sum(file.stat().st_size for file in uncompressed_files) / 4
    )
    lines = {
        line
        for file in gzip_files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    }
    assert lines == {
        line for file in uncompressed_files for line in file.read_bytes().splitlines()
    }
    assert len(expected) == len(records)
    assert collect_sorted_rows(checkpoint.read(CLEANED_RECORD)) == expected
