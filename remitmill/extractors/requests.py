"""Prompt templates and request builders. Callers can override every template."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmill.functions.amounts import parse_unsigned_amount
from remitmill.functions.arrays import sequence_up_to
from remitmill.functions.entries import BDPO_KEYWORDS, DEBIT_KEYWORDS, TDS_MARKER
from remitmill.functions.metadata import METADATA_FIELDS
from remitmill.functions.sections import extract_focus_window, extract_invoice_section
from remitmill.functions.strings import fill_template, non_empty, null_to_empty
from remitmill.operators.batch_replies import batch_count
from remitmill.operators.normalization import with_payment_info
from remitmill.operators.relational import explode_numbered
from remitmill.schemas import (
    ADVICE_FIELDS,
    BATCH_SIZE,
    BDPO,
    GLOBAL_METADATA_TYPE,
    HEADINGS,
)

EXTRACTION_MAX_TOKENS = 4_000
NORMALIZATION_MAX_TOKENS = 2_000

# Most replies to a part of this size fit within the token limit. If one doesn't, the part is split and resent.
PART_CHARS = 6_000

WINDOW_TEMPLATE = """\
Return JSON like {"global_metadata": {}, "financial_entries": []}.
DOCUMENT TEXT: {text}
List every row."""

PART_TEMPLATE = f"""\
Below is a payment advice, or a part of one. Answer with one JSON object that has two members.
"global_metadata" is an object with {", ".join(METADATA_FIELDS)} and total_row_count; use null for what isn't stated.
Its payment_amount is the positive total of the transfer, payment_utr is the bank's number for it, and
total_row_count is the number of rows that you count between the advice tags.
"financial_entries" has one object for each row of each table, in order, keyed by the table's own headings.
Rejoin rows that are wrapped over several lines, and give deductions as negative numbers.
List only table rows whose amount stands between the advice tags, and labelled blocks that start there.
The lines above and below are excerpts that may complete those rows or hold their headings.
They are null if the text is a piece of one very long line.
Lines above: {{above}}
Lines below: {{below}}
<advice>
{{text}}
</advice>"""

DIRECT_TEMPLATE = """\
List what this payment advice settles, as JSON:
{"invoices": [{"invoice_number": "...", "date": "...", "description": "...", "amount": 0.0}]}
<advice>
{text}
</advice>"""

NORMALIZATION_TEMPLATE = f"""\
Rewrite the {{entry_count}} entries below as JSON of the form {{"items": [...]}}.
Give one item per entry, in the same order.{{retry_note}}
Every item has these members, null where unknown: {json.dumps(list(HEADINGS.values()))}.
The first five come from the metadata. "Amount settled" is a number, negative for deductions.
"Entry type" is "BDPO" if the number or description mentions {" or ".join(BDPO_KEYWORDS)};
"TDS" for tax withheld, whose number mostly holds {TDS_MARKER}; "Debit note" for {" or ".join(DEBIT_KEYWORDS)};
"Bank receipt" for a payment; and "Invoice" otherwise.
Only an invoice's number goes into "Invoice number"; all others go into "Other document number".
{{payment_note}}
Metadata: {{metadata}}
Entries: {{entries}}"""

RETRY_INSTRUCTION = "\nAn earlier answer left entries out. Merge none and skip none, however incomplete they look."
PAYMENT_INSTRUCTIONS = {
    "create": "End with one more item, for the payment, as given here.\nPayment: {payment}",
    "do_not_create": "The payment is listed elsewhere. Add no item for it.",
    "no_info": "Nothing is known about the payment. Add no item for it.",
}


def build_window_request(text: Column | str, template: str = WINDOW_TEMPLATE) -> Column:
    """Build a single extraction request for a document by substituting its focus window for ``{text}``."""
    return fill_template(template, text=extract_focus_window(null_to_empty(text)))


def part_request(part: Column, template: str = PART_TEMPLATE) -> Column:
    """Build the extraction request for one part of a text."""
    context = {
        side: F.coalesce(F.to_json(part[side]), F.lit("null"))
        for side in ("above", "below")
    }
    return fill_template(template, text=part["text"], **context)


def build_direct_request(text: Column, template: str = DIRECT_TEMPLATE) -> Column:
    """Build the single-step request for a document by filling the template with its invoice section."""
    return fill_template(template, text=extract_invoice_section(null_to_empty(text)))


def extract_advice_text(request: Column) -> Column:
    """Extract the text between the advice tags at the end of a request. The text may itself contain such tags."""
    return F.regexp_extract(request, r"(?s)\n<advice>\n(.*)\n</advice>\z", 1)


def extract_json_line(request: Column, label: str) -> Column:
    """Extract the JSON from the first request line with the given label, or null if there is none."""
    return non_empty(F.regexp_extract(request, rf"(?md)^{label}: (.*)", 1))


def split_entry_batches(
    structures: DataFrame,
    key_columns: Sequence[str] = ("doc_id",),
    offset_column: str | None = None,
) -> DataFrame:
    """Split each structure's entries into batches, one row per batch, with all columns needed to build its request.

    Only the first batch is instructed to create the payment row, so each document gets it once. If an input row holds
    only a block of a document's batches, ``offset_column`` names the column with the number of entries before it.
    """
    batch_offset = batch_count(
        F.col(offset_column) if offset_column else F.lit(0)
    ).cast("int")
    metadata_json = F.coalesce(
        F.to_json("global_metadata", {"ignoreNullFields": "false"}), F.lit("{}")
    )
    derived_columns = (
        metadata_json.alias("metadata_json"),
        batch_offset.alias("earlier_batches"),
    )
    advices = structures.select(
        *key_columns, "financial_entries", "global_metadata.*", *derived_columns
    )
    advices = with_payment_info(
        advices.withColumn(
            "payment_amount", parse_unsigned_amount(F.col("payment_amount"))
        )
    )
    slices = F.transform(
        sequence_up_to(batch_count(F.array_size("financial_entries")).cast("int")),
        lambda batch_no: F.slice(
            "financial_entries", (batch_no - 1) * BATCH_SIZE + 1, BATCH_SIZE
        ),
    )
    base_columns = [
        *key_columns,
        "metadata_json",
        "payment_reference",
        "payment_amount",
    ]
    is_first = F.col("batch_no") == 1
    instruction = (
        F.when(~F.col("has_payment_info"), "no_info")
        .when(is_first, "create")
        .otherwise("do_not_create")
    )
    batches = explode_numbered(
        advices,
        [*base_columns, "has_payment_info", "earlier_batches"],
        slices,
        "batch_no",
        "entries",
    )
    return batches.withColumn(
        "batch_no", F.col("batch_no") + F.col("earlier_batches")
    ).select(
        *base_columns,
        "batch_no",
        ((F.col("batch_no") - 1) * BATCH_SIZE + 1).alias("first_entry_no"),
        F.size("entries").alias("entry_count"),
        is_first.alias("is_first_batch"),
        instruction.alias("payment_instruction"),
        F.to_json("entries").alias("batch_json"),
    )


def build_normalization_request(
    is_retry: bool = False, template: str = NORMALIZATION_TEMPLATE
) -> Column:
    """Build the request for a row of ``split_entry_batches``. A retry adds an instruction not to omit entries."""
    metadata = F.from_json("metadata_json", GLOBAL_METADATA_TYPE)
    payment_values = (
        F.lit(BDPO),
        F.col("payment_amount"),
        F.col("payment_reference"),
        F.lit(None).cast("string"),
    )
    fields = zip(
        HEADINGS.values(),
        (*(metadata[field] for field in ADVICE_FIELDS), *payment_values),
        strict=True,
    )
    payment = F.to_json(
        F.struct(*(value.alias(heading) for heading, value in fields)),
        {"ignoreNullFields": "false"},
    )
    payment_notes = (
        F.when(
            F.col("payment_instruction") == instruction,
            fill_template(note, payment=payment),
        )
        for instruction, note in PAYMENT_INSTRUCTIONS.items()
    )
    return fill_template(
        template,
        entry_count=F.col("entry_count").cast("string"),
        retry_note=F.lit(RETRY_INSTRUCTION if is_retry else ""),
        payment_note=F.coalesce(*payment_notes),
        metadata=F.col("metadata_json"),
        entries=F.col("batch_json"),
    )
