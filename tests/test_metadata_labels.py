"""Tests for learning metadata labels from earlier model replies. The pages and replies built here are synthetic."""

import json

import pyarrow.parquet as pq

from remitmill.functions.metadata import METADATA_FIELDS
from remitmill.plans.learning import learn_metadata_labels
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import read_json_records, collect_sorted_rows, write_tables


def make_german_advice(doc_id):
    """Return a page with German labels that no built-in rule matches, along with its field values."""
    customer_name = f"Händler {'abcdefg'[doc_id % 7] * (doc_id % 3 + 2)} KG"
    fields = {
        "payment_advice_number": f"{7_000 + doc_id}",
        "sendor_mail": f"kasse{doc_id}@laden.example",
        "vendor_name": f"Werk {doc_id} AG",
        "customer_name": customer_name,
        "payment_amount": 1_200.5 + doc_id,
    }
    page = (
        f"{'Avis' if doc_id % 2 else 'AVIS'} Nr. {fields['payment_advice_number']} vom Montag\r\n"
        f"Von: Kasse <{fields['sendor_mail']}>\nEmpfänger:\n{fields['vendor_name']}  \n{customer_name} hat überwiesen.\n"
        f"Posten 1: {fields['payment_amount'] - doc_id % 2:,.2f}\nSumme: {fields['payment_amount']:,.2f}"
    )
    return page, fields


def reply(fields):
    return json.dumps({"global_metadata": fields, "financial_entries": []})


def test_learns_arbitrary_labels_from_training_documents_only(spark, tmp_path, folder):
    advices = {doc_id: make_german_advice(doc_id) for doc_id in range(1, 21)}
    pages = [
        (doc_id, 1, page + f"\nZeichen: Z{doc_id}")
        for doc_id, (page, _) in advices.items()
    ] * 2
    # Only test-split replies include the payment number, and every bank reference is hallucinated by the model.
    extra_fields = {
        doc_id: {
            "payment_utr": "X9",
            "payment_number": None if doc_id % 5 else f"Z{doc_id}",
        }
        for doc_id in advices
    }
    replies = [
        (doc_id, 1, "made up", None, reply(advices[doc_id][1] | extra_fields[doc_id]))
        for doc_id in range(1, 19)
    ]
    replies += [
        (1, 0, "made up", None, "[]"),
        (1, 2, "made up", None, reply({"vendor_name": "Kasse"})),
    ]
    data_dir = write_tables(
        tmp_path, advice_pages=[*pages, (21, 1, None)], extraction_replies=replies
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            learn_metadata_labels(spark, data_dir, folder.root)
        )
    }

    assert len(actual) == 21 * len(METADATA_FIELDS)
    for doc_id, (_, fields) in advices.items():
        expected = fields | {"payment_amount": f"{fields['payment_amount']:,.2f}"}
        assert {
            field: actual[doc_id, field][2]
            for field in METADATA_FIELDS
            if actual[doc_id, field][2]
        } == expected
    assert actual[1, "vendor_name"] == ("Werk 1 AG", "train", "Werk 1 AG")
    assert actual[5, "payment_number"] == ("Z5", "test", None)
    assert actual[19, "vendor_name"] == (None, "unlabelled", "Werk 19 AG")
    assert (
        actual[1, "payment_utr"]
        == actual[21, "vendor_name"]
        == (None, "unlabelled", None)
    )
    labels = {
        (rule["field_name"], rule["side"], rule["label"])
        for rule in read_json_records(folder.current("labels"))
    }
    assert {
        ("payment_amount", "before", "\nSUMME: "),
        ("customer_name", "after", " HAT"),
    } <= labels


def test_held_out_predictions_meet_precision_and_recall_thresholds(
    spark, sample_tables, folder
):
    predictions_df = learn_metadata_labels(spark, sample_tables, folder.root)
    test_rows = collect_sorted_rows(
        predictions_df.filter("data_split = 'test'"), "known_value", "predicted_value"
    )
    num_correct = sum(expected == predicted for expected, predicted in test_rows)
    precision = num_correct / sum(predicted is not None for _, predicted in test_rows)
    recall = num_correct / len(test_rows)
    assert precision >= 0.95 and recall >= 0.9
    metrics = {
        record.pop("field_name"): record
        for record in read_json_records(folder.current("precision_and_recall"))
    }
    assert metrics["all"] == {
        "test_rows": len(test_rows),
        "precision": precision,
        "recall": recall,
    }


def test_edge_case_predictions_are_substrings_of_page_text(spark, tmp_path):
    generator = EdgeCaseTableGenerator(seed=1)
    pages = generator.advice_pages()
    fields_by_doc_id = {
        doc_id: dict.fromkeys(METADATA_FIELDS[:3], text[5:9])
        for doc_id, _, text, _ in pages
        if text
    }
    replies = [
        (doc_id, 0, "made up", None, reply(fields))
        for doc_id, fields in fields_by_doc_id.items()
    ]
    data_dir = write_tables(tmp_path, advice_pages=pages, extraction_replies=replies)
    predictions_df = learn_metadata_labels(spark, data_dir).dropna(
        subset="predicted_value"
    )
    predictions = collect_sorted_rows(predictions_df, "doc_id", "predicted_value")
    stored_pages = pq.read_table(f"{data_dir}/advice_pages.parquet").to_pylist()
    assert predictions
    for doc_id, value in predictions:
        assert value and any(
            value in (page["page_text"] or "")
            for page in stored_pages
            if page["doc_id"] == doc_id
        )
