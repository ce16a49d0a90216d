"""Schemas and keys for the final table and all stored input tables."""

from __future__ import annotations

from dataclasses import dataclass

# The nine fields of the final table, mapped to their export column names.
# Downstream consumers depend on the order and spelling, including "Sendor".
HEADINGS = {
    "payment_advice_number": "Payment Advice number",
    "sendor_mail": "Sendor mail",
    "original_sendor_mail": "Original sendor mail",
    "vendor_name": "Vendor name (Payee name)",
    "customer_name": "Customer Name as per Payment advice",
    "entry_type": "Entry type",
    "amount_settled": "Amount settled",
    "other_document_number": "Other document number",
    "invoice_number": "Invoice number",
}
FINAL_FIELDS = tuple(HEADINGS)
ADVICE_FIELDS = FINAL_FIELDS[:5]
ENTRY_FIELDS = FINAL_FIELDS[5:]
FINAL_SCHEMA = ", ".join(
    f"{field} {'double' if field == 'amount_settled' else 'string'}"
    for field in FINAL_FIELDS
)

# Entry types. TDS is tax deducted at source; BDPO is a marketing claim.
INVOICE = "Invoice"
TDS = "TDS"
BDPO = "BDPO"
DEBIT_NOTE = "Debit note"
BANK_RECEIPT = "Bank receipt"
ENTRY_TYPES = (INVOICE, TDS, BDPO, DEBIT_NOTE, BANK_RECEIPT)

# The model normalizes five entries per call, with up to three attempts per batch and three tries per document.
BATCH_SIZE = 5
MAX_ATTEMPTS = 3
MAX_TRIES = 3

ROW_KEY = ("doc_id", "row_no")
ITEM_KEY = ("doc_id", "item_no")
TRY_KEY = ("doc_id", "try_no")
BATCH_KEY = (*TRY_KEY, "batch_no")
ATTEMPT_KEY = (*BATCH_KEY, "attempt")

HEADER_TYPE = "struct<payment_advice_no string, payment_date string, customer_name string, currency string>"
GLOBAL_METADATA_TYPE = (
    "struct<payment_advice_number string, sendor_mail string, original_sendor_mail string, vendor_name string,"
    " customer_name string, payment_date string, payment_amount string, payment_utr string,"
    " payment_number string, total_row_count bigint>"
)
FINANCIAL_ENTRIES_TYPE = "array<map<string, string>>"
UPLOAD_SCHEMA = "doc_id bigint, path string, content binary, received_at timestamp_ntz"


@dataclass(frozen=True)
class TableSpec:
    """The key and schema of a stored table. Rows with the same ``key`` are duplicates and count once."""

    key: tuple[str, ...]
    schema: str


TABLES = {
    "advice_files": TableSpec(
        ("doc_id",),
        "doc_id bigint, path string, received_at timestamp_ntz, size_bytes bigint, page_count int, read_error string",
    ),
    "advice_pages": TableSpec(
        ("doc_id", "page_no"),
        "doc_id bigint, page_no int, page_text string, read_at timestamp_ntz",
    ),
    "advice_texts": TableSpec(
        ("doc_id",), "doc_id bigint, received_at timestamp_ntz, text string"
    ),
    "sheet_rows": TableSpec(ROW_KEY, "doc_id bigint, row_no int, cells array<string>"),
    "extraction_replies": TableSpec(
        TRY_KEY,
        "doc_id bigint, try_no int, provider string, replied_at timestamp_ntz, content string",
    ),
    "batch_replies": TableSpec(
        ATTEMPT_KEY,
        "doc_id bigint, try_no int, batch_no int, attempt int, entries_sent int, replied_at timestamp_ntz,"
        " content string",
    ),
    "direct_replies": TableSpec(
        ("call_id",),
        "call_id bigint, doc_id bigint, called_at timestamp_ntz, status_code int, body string",
    ),
    "saved_structures": TableSpec(
        ("doc_id",),
        f"doc_id bigint, saved_at timestamp_ntz, header {HEADER_TYPE}, global_metadata {GLOBAL_METADATA_TYPE},"
        f" financial_entries {FINANCIAL_ENTRIES_TYPE}, reviewed_types array<string>",
    ),
    "saved_items": TableSpec(
        ITEM_KEY, "doc_id bigint, item_no int, item map<string, string>"
    ),
    "settled_entries": TableSpec(
        ROW_KEY,
        "doc_id bigint, row_no int, payment_advice_number string, sendor_mail string, original_sendor_mail string,"
        " vendor_name string, customer_name string, entry_type string, amount_settled decimal(18,2),"
        " other_document_number string, invoice_number string, payment_date string, currency string,"
        " processed_at timestamp_ntz",
    ),
    "stage_timings": TableSpec(
        ("run_id", "stage"),
        "run_id bigint, doc_id bigint, provider string, stage string, started_at timestamp_ntz, duration_s double,"
        " record_count int",
    ),
    "customer_accounts": TableSpec(
        ("customer_id",), "customer_id bigint, customer_name string"
    ),
    "pdf_files": TableSpec(("doc_id",), UPLOAD_SCHEMA),
    "workbook_files": TableSpec(("doc_id",), UPLOAD_SCHEMA),
}
