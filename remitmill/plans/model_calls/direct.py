"""One-step extraction jobs, which extract a document's invoices in a single model call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.extractors.cache import ReplyCache
from remitmill.extractors.extractor import Extractor
from remitmill.extractors.models import RecordedModel
from remitmill.extractors.requests import build_direct_request
from remitmill.extractors.rules import INVOICE_EXTRACTOR
from remitmill.extractors.service_calls import (
    ReplayedService,
    Service,
    audit_call_log,
    call_with_rate_limit,
)
from remitmill.extractors.throttle import CallLimit
from remitmill.functions.json_values import is_object, parse_json
from remitmill.functions.sections import extract_invoice_section
from remitmill.operators import direct_replies, row_models
from remitmill.operators.pages import concat_pages, filter_readable_pdfs
from remitmill.plans.runs.stages import extract_model_items
from remitmill.session import run_concurrently
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table

REPLAY_RATE_LIMIT = CallLimit(in_flight=4, starts=200, seconds=0.1)


def _read_direct_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "direct_replies")


def direct_invoice_extraction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return invoice rows from successful calls, saving each document's request and each failed call's reason."""
    folder = RunFolder(spark, output)
    calls = _read_direct_replies(spark, data_dir)
    requests = concat_pages(read_table(spark, data_dir, "advice_pages")).select(
        "doc_id",
        F.length(extract_invoice_section(F.col("text"))).alias("section_chars"),
        build_direct_request(F.col("text")).alias("request"),
    )
    saved_requests, _ = run_concurrently(
        spark,
        lambda: folder.save("requests", requests),
        lambda: folder.save("failed_calls", direct_replies.failed_calls(calls)),
    )
    rows = (
        direct_replies.invoice_rows(calls)
        .join(saved_requests, "doc_id", "left")
        .fillna({"section_chars": 0})
    )
    return rows.select(
        "call_id",
        "row_no",
        "doc_id",
        "section_chars",
        "invoice_number",
        "invoice_date",
        "description",
        "amount",
    )


def one_step_extractor_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extractor: Extractor = INVOICE_EXTRACTOR,
    time_limit: float = 30,
) -> DataFrame:
    """Send each text's invoice section to an extractor and parse invoice rows from the saved replies.

    Each call times out after ``time_limit`` seconds. Failures are reported with their errors in ``failed_calls``.
    """
    folder = RunFolder(spark, output)
    texts = read_table(spark, data_dir, "advice_texts")
    requests = texts.select(
        "doc_id", build_direct_request(F.col("text")).alias("request")
    )
    replies = ReplyCache(spark, folder.path("reply_cache")).answer(
        requests,
        extractor,
        is_readable=lambda content: is_object(parse_json(content)),
        time_limit=time_limit,
    )
    saved_replies = folder.save("replies", replies)
    folder.report(
        "failed_calls",
        saved_replies.filter(F.isnotnull("error")).select("doc_id", "error"),
    )
    return direct_replies.parse_invoice_replies(saved_replies)


def rate_limited_model_calls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service | None = None,
    limit: CallLimit = REPLAY_RATE_LIMIT,
) -> DataFrame:
    """Send all requests to a service under a cluster-wide rate limit and audit the call log for compliance.

    If ``service`` is omitted, recorded replies are replayed. Call timings are saved in the ``call_log_<n>`` tables.
    """
    requests = _read_direct_replies(spark, data_dir)
    call_log = call_with_rate_limit(
        requests, service or ReplayedService(), limit, RunFolder(spark, output)
    )
    return requests.select("call_id", "doc_id").join(
        audit_call_log(call_log, limit), "call_id"
    )


def typed_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate one-step invoice rows against the six-field row schema and list each row's invalid fields."""
    elements = direct_replies.explode_invoice_elements(
        _read_direct_replies(spark, data_dir)
    )
    return row_models.apply_row_model(
        elements.drop("doc_id"), "element", row_models.TABLE_ROW
    )


def one_step_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, per document, the numbers found by the cheaper one-step extraction and the main two-step job."""
    files = filter_readable_pdfs(read_table(spark, data_dir, "advice_files"))
    entries = extract_model_items(files, RecordedModel.load(spark, data_dir))
    return direct_replies.agreement(
        direct_replies.invoice_rows(_read_direct_replies(spark, data_dir)), entries
    )
