"""Tests for streaming jobs. The query is restarted to process each input batch."""

import json
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from remitmill.plans.streams.backfills import stream_inbox_to_entries
from remitmill.streaming import batch_progress, inbox
from remitmill.streaming.runtime import run_available_now, read_stream
from tests.samples import PIPED_ADVICE
from tests.support import make_arrow_table, collect_sorted_rows

NOON = datetime(2026, 5, 1, 12)


class StreamInputFolder:
    """A streaming source directory that receives one table's rows as Parquet files."""

    def __init__(self, spark, root, table):
        self.table = table
        self.folder = Path(root) / table
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), table)

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )
        return self.stream


def after(seconds):
    return NOON + timedelta(seconds=seconds)


def entry(doc_id, amount, day=1):
    return {
        "doc_id": doc_id,
        "row_no": 1,
        "amount_settled": Decimal(amount),
        "processed_at": datetime(2026, 5, day),
    }


def test_processes_texts_exactly_once_and_quarantines_those_without_entries(
    spark, tmp_path, folder
):
    source = StreamInputFolder(spark, tmp_path, "advice_texts")
    run_available_now(
        spark,
        inbox.settle_texts(
            source.deliver((1, NOON, PIPED_ADVICE), (2, NOON, None)), folder
        ),
    )
    run_available_now(
        spark,
        inbox.settle_texts(
            source.deliver((3, datetime(2020, 1, 1), PIPED_ADVICE)), folder
        ),
    )
    counts_df = inbox.settled_entries(folder).groupBy("doc_id", "received_date").count()
    assert collect_sorted_rows(counts_df) == [
        (1, NOON.date(), 3),
        (3, date(2020, 1, 1), 3),
    ]
    assert collect_sorted_rows(inbox.set_aside(folder)) == [(2, NOON.date())]


def corrupt_data_files(folder):
    """Overwrite every Parquet file under a folder with invalid data and return the paths."""
    paths = sorted(Path(folder).rglob("*.parquet"))
    for path in paths:
        path.write_bytes(b"spoilt by the test")
    return paths


def test_backfill_rejects_folder_with_existing_backfill(spark, sample_tables, folder):
    Path(folder.path("inbox")).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        stream_inbox_to_entries(spark, sample_tables, folder.root)
