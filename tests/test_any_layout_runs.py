"""End-to-end tests for the any-layout jobs: upload parsing and rules with a model fallback. Advices are synthetic."""

import json
from collections import Counter

from remitmill.extractors.cache import ReplyCache
from remitmill.extractors.extractor import Extractor
from remitmill.extractors.models import LiveModel
from remitmill.plans.expected import load_expected_sql
from remitmill.plans.runs import stages
from remitmill.plans.runs.files import extract_by_model
from remitmill.plans.runs.recorded import any_layout_hybrid_run
from remitmill.plans.runs.uploads import any_layout_uploads_to_entries
from tests.support import (
    read_csv_rows,
    read_json_records,
    write_files,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

SPACE_ALIGNED_ADVICE = """Total: 1.198,50
Beleg   Text          Netto
K-1     Order      1.202,50
K-2     Return        4,00-"""


def test_every_upload_has_an_outcome_and_validated_pdfs_balance(
    spark, sample_tables, folder
):
    rows = any_layout_uploads_to_entries(spark, sample_tables, folder.root).collect()
    outcomes = spark.read.parquet(folder.current("outcomes")).collect()
    _, files = run_sql(
        sample_tables,
        "SELECT 'pdf', doc_id FROM pdf_files UNION ALL SELECT 'workbook', doc_id FROM workbook_files",
    )
    assert sorted((row.file_kind, row.doc_id) for row in outcomes) == sorted(files)
    record_counts = {
        (row.file_kind, row.doc_id): row.record_count
        for row in outcomes
        if row.outcome == "read"
    }
    assert record_counts == Counter((row.file_kind, row.doc_id) for row in rows)
    assert len(read_csv_rows(folder.current("entries_csv"))[1]) == len(rows)

    unvalidated_keys = {
        (row["file_kind"], row["doc_id"], row["sheet_no"])
        for row in read_json_records(folder.current("unproven"))
    }
    assert unvalidated_keys == {
        (row.file_kind, row.doc_id, row.sheet_no) for row in rows if not row.is_proven
    }
    balance_cents = Counter()
    for row in rows:
        if row.file_kind == "pdf" and row.is_proven:
            balance_cents[row.doc_id] += round(100 * row.amount_settled) * (
                -1 if row.is_payment else 1
            )
    assert set(balance_cents.values()) == {0} and len(balance_cents) > 0.7 * sum(
        kind == "pdf" for kind, _ in record_counts
    )


def test_skips_model_call_for_table_validated_by_content(spark, tmp_path, folder):
    call_log_dir = tmp_path / "asked"
    call_log_dir.mkdir()

    def extract(request):
        (call_log_dir / request.split("Memo ")[1].split()[0]).touch()
        return json.dumps([{"Doc No": "M/1"}])

    item_extractor = Extractor.from_function(
        "items", lambda _: json.dumps([{"Invoice number": "M/1"}])
    )
    cache = ReplyCache(spark, folder.path("cache"))
    model = LiveModel(
        Extractor.from_function("tables", extract), item_extractor, cache, folder
    )
    texts = {
        "a.txt": f"Memo proven\n{SPACE_ALIGNED_ADVICE}",
        "b.txt": "Memo short\n" + SPACE_ALIGNED_ADVICE.replace("1.198,50", "1.199,50"),
    }
    input_dir = write_files(
        tmp_path / "in", {name: text.encode() for name, text in texts.items()}
    )
    entries_df = extract_by_model(
        input_dir, "text", folder, model, stages.any_layout_hybrid_run
    )
    assert [path.name for path in call_log_dir.iterdir()] == ["short"]
    assert collect_sorted_rows(
        entries_df, "source", "row_no", "invoice_number", "amount_settled"
    ) == [
        ("model", 1, "M/1", None),
        ("rules", 1, "K-1", 1202.5),
        ("rules", 2, None, -4.0),
        ("rules", 3, None, 1198.5),
    ]


def test_layout_inference_validates_more_files_without_changing_other_results(
    spark, sample_tables
):
    columns, before = run_sql(
        sample_tables, load_expected_sql("rules_first_hybrid_run")
    )
    after = collect_sorted_rows(any_layout_hybrid_run(spark, sample_tables), *columns)
    validated_before, validated_after = (
        {row[0] for row in rows if row[2] == "rules"} for rows in (before, after)
    )
    assert validated_before < validated_after
    newly_validated = validated_after - validated_before

    def count_comparable_rows(rows):
        return Counter(
            row
            for row in rows
            if row[2] != "unproven" and row[0] not in newly_validated
        )

    assert count_comparable_rows(after) == count_comparable_rows(before)


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert (
        any_layout_hybrid_run(spark, data_dir).isEmpty()
        and any_layout_uploads_to_entries(spark, data_dir).isEmpty()
    )
