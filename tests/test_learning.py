"""Tests for the trained models, evaluated on held-out documents."""

import pytest
from pyspark.sql import functions as F

from remitmill.learning.column_roles import KNOWN_HEADINGS
from remitmill.plans.learning import (
    cluster_advice_layouts,
    learn_column_roles,
    learn_entry_type,
)
from remitmill.schemas import ENTRY_TYPES
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import read_json_records, collect_sorted_rows, write_tables


def structures(*documents):
    return [
        (doc_id, None, None, None, entries, labels)
        for doc_id, entries, labels in documents
    ]


def test_entry_type_model_meets_accuracy_threshold(spark, sample_tables, folder):
    predictions_df = learn_entry_type(spark, sample_tables, folder.root)
    test_rows = collect_sorted_rows(
        predictions_df.filter("data_split = 'test'"), "reviewed_type", "predicted_type"
    )
    accuracy = sum(label == predicted for label, predicted in test_rows) / len(
        test_rows
    )
    assert accuracy >= 0.93
    reported_accuracy = {
        row["reviewed_type"]: row["accuracy"]
        for row in read_json_records(folder.current("accuracy"))
    }
    assert reported_accuracy["all"] == pytest.approx(accuracy)
    assert set(reported_accuracy) == {"all", *(label for label, _ in test_rows)}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    fee = {"Text": "Shelf fee"}
    order = {"Text": "Order"}
    documents = structures(
        (1, [fee, order], ["BDPO", "Invoice"]),
        (5, [fee] * 20, ["TDS"] * 20),
        (6, [fee], None),
    )
    predictions_df = learn_entry_type(
        spark, write_tables(tmp_path, saved_structures=documents)
    )
    assert set(
        collect_sorted_rows(
            predictions_df.filter("doc_id > 1"), "data_split", "predicted_type"
        )
    ) == {
        ("test", "BDPO"),
        ("unlabelled", "BDPO"),
    }


@pytest.mark.parametrize("label", ["Invoice", "Debit note"])
def test_single_training_class_is_predicted_for_all_rows(spark, tmp_path, label):
    data_dir = write_tables(
        tmp_path, saved_structures=structures((1, [None, {"Balance": "x"}], [label]))
    )
    assert (
        collect_sorted_rows(learn_entry_type(spark, data_dir), "predicted_type")
        == [(label,)] * 2
    )
    assert collect_sorted_rows(
        learn_column_roles(spark, data_dir), "predicted_role"
    ) == [("other",)]


def test_predicts_defaults_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        saved_structures=structures((5, [{"Amount": "1"}, None], ["TDS", "tds"])),
    )
    assert collect_sorted_rows(learn_entry_type(spark, data_dir)) == [
        (5, 1, "TDS", "test", "Invoice", 0),
        (5, 2, None, "unlabelled", "Invoice", 0),
    ]
    assert collect_sorted_rows(learn_column_roles(spark, data_dir)) == [
        (5, "Amount", "amount", "test", "other")
    ]


def test_column_role_model_is_accurate_and_generalizes_to_unknown_headings(
    spark, sample_tables, folder
):
    predictions_df = learn_column_roles(spark, sample_tables, folder.root)
    test_rows = collect_sorted_rows(
        predictions_df.filter("data_split = 'test'"), "known_role", "predicted_role"
    )
    assert (
        sum(role == predicted for role, predicted in test_rows) / len(test_rows) >= 0.92
    )
    roles = {
        row["heading"]: row["predicted_role"]
        for row in read_json_records(folder.current("unfamiliar_headings"))
    }
    expected = {
        "Voucher": "number",
        "Narration": "description",
        "Value": "amount",
        "Posted": "other",
        "Row": "other",
    }
    assert roles == expected


def test_clusters_match_rule_based_layouts(spark, sample_tables):
    clustered_df = cluster_advice_layouts(spark, sample_tables)
    purity = clustered_df.agg(
        F.avg((F.col("rule_layout") == F.col("main_layout")).cast("int"))
    ).first()[0]
    assert purity >= 0.97
    assert set(collect_sorted_rows(clustered_df, "main_layout")) == {
        ("wrapped",),
        ("piped",),
        ("blocks",),
        ("none",),
    }


@pytest.mark.parametrize("texts", [[], [None], ["a", "a"]])
def test_clustering_handles_empty_and_small_inputs(spark, tmp_path, texts):
    data_dir = write_tables(
        tmp_path,
        advice_texts=[(doc_id, None, text) for doc_id, text in enumerate(texts)],
    )
    assert collect_sorted_rows(
        cluster_advice_layouts(spark, data_dir), "cluster_size"
    ) == [(len(texts),)] * len(texts)


def test_every_edge_case_row_gets_a_prediction(spark, tmp_path):
    tables = EdgeCaseTableGenerator(seed=5).all()
    data_dir = write_tables(tmp_path, **tables)
    entries = [
        (row[0], entry) for row in tables["saved_structures"] for entry in row[4] or []
    ]

    type_predictions = collect_sorted_rows(
        learn_entry_type(spark, data_dir), "predicted_type", "confidence"
    )
    assert len(type_predictions) == len(entries)
    assert all(
        predicted in ENTRY_TYPES and 0 <= confidence <= 1
        for predicted, confidence in type_predictions
    )

    role_predictions = collect_sorted_rows(
        learn_column_roles(spark, data_dir), "doc_id", "heading", "predicted_role"
    )
    assert [row[:2] for row in role_predictions] == sorted(
        {(doc_id, heading) for doc_id, entry in entries for heading in entry or {}}
    )
    assert {row[2] for row in role_predictions} <= set(KNOWN_HEADINGS)

    assert cluster_advice_layouts(spark, data_dir).count() == len(
        tables["advice_texts"]
    )
