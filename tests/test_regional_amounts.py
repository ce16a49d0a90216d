"""Tests for parsing amounts in regional formats. All documents built here are synthetic."""

from decimal import Decimal
from remitmill.plans.normalization.structures import (
    classify_entries,
    classify_regional_entries,
)
from tests.support import collect_sorted_rows, write_tables

# Each case: raw amounts, raw total, then the expected parsed amounts, decimal separator and is_balanced flag.
CASES = [
    (["1.202,50", "(2,5)"], "EUR 1.200", ["1202.5", "-2.5"], ",", True),
    (["Rs. 12,34,567.89", "7-"], "₹12,34,560.89", ["1234567.89", "-7"], ".", True),
    (
        ["1\u202f234\u00a0567,8 €", "−0,8"],
        "1 234 568",
        ["1234567.8", "-0.8"],
        ",",
        False,
    ),
    (["CHF 1’234.50", "1'000.–"], None, ["1234.5", "1000"], ".", None),
    (["1.202", "7,5"], None, ["1202", "7.5"], ",", None),
    (["1.202", "7.5"], None, ["1.20", "7.5"], ".", None),
    (["1.202"], "1.2", ["1.20"], ".", True),
    (["1.202", "5"], "1.207", ["1202", "5"], None, True),
    (["1,202", "5"], "1,207", ["1202", "5"], None, True),
    (["0,125"], None, ["0.13"], ",", None),
    (["1234.567", ".5", "Rs.50"], None, ["1234.57", "0.5", "50"], ".", None),
    ([None, "n/a", ""], "0", [None, None, None], None, True),
    (["9" * 17, "1"], "not stated", [None, "1"], None, None),
    (["1.000", *["1,000"] * 2], "1.002", ["1000", "1", "1"], ",", True),
    (["1.202", "1,202"], None, [None, None], None, None),
    (["1,202.50", "7,5"], "5", [None, None], None, None),
    (["1,234,567", "12,34,567"], None, [None, None], None, None),
    (["1.500", "1.500"], "3", ["1500", "1500"], None, False),
]


def test_european_advice_is_classified_with_correct_amounts(spark, tmp_path):
    entries = [
        {"Doc No": "A/1", "Amount": "1.202,50"},
        {"Doc No": "A/1-TDS-1", "Amount": "2,50-"},
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        saved_structures=[(1, None, None, {"payment_amount": "1.200"}, entries), (2,)],
    )
    classified_df = classify_regional_entries(spark, data_dir)
    assert collect_sorted_rows(
        classified_df, "entry_no", "entry_type", "amount_settled", "is_balanced"
    ) == [
        (1, "Invoice", Decimal("1202.50"), True),
        (2, "TDS", Decimal("-2.50"), True),
        (3, "Invoice", None, True),
    ]


def test_regional_classification_matches_baseline_for_default_format(
    spark, sample_tables
):
    baseline_df = classify_entries(spark, sample_tables)
    assert collect_sorted_rows(
        classify_regional_entries(spark, sample_tables), *baseline_df.columns
    ) == collect_sorted_rows(baseline_df)
