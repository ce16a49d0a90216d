"""Run the pipeline on a folder of PDFs, workbooks, text files or emails, using rule-based or model extraction.

Every discovered file either produces a document or is listed in the ``unreadable_files`` report.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitmill.extractors.models import Model
from remitmill.learning.metadata_labels import read_labels, with_learned_fields
from remitmill.operators.mailed_advices import read_mail
from remitmill.operators.mixed_documents import DocumentReader
from remitmill.operators.pages import assemble_documents, assemble_layout_documents
from remitmill.operators.relational import union_by_name
from remitmill.operators.sheets import SHEET_KEY, render_sheets
from remitmill.plans.documents.texts import publish_any_layout_entries
from remitmill.plans.runs import stages
from remitmill.plans.runs.uploads import extract_any_layout_worksheet_entries
from remitmill.session import run_concurrently
from remitmill.sinks.exports import publish_entries
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources import pdf, workbooks
from remitmill.sources.files import read_texts, scan_files
from remitmill.sources.limits import USUAL_LIMITS, SizeLimits

INPUT_TYPES = ("pdf", "excel", "text", "mail")


@dataclass(frozen=True)
class _FileReader:
    """Reader for a single file, or for all files of one type under a folder."""

    source: str
    folder: RunFolder
    decoder: pdf.Decoder | None
    limits: SizeLimits

    def cells(self) -> DataFrame:
        """Return the cells of all workbooks."""
        return self._decoded(
            ".xlsx",
            partial(
                workbooks.workbook_cells, largest_bytes=self.limits.unzipped_workbook
            ),
        )

    def texts(self, input_type: str, keep_columns: bool = False) -> DataFrame:
        """Return one ``text`` per file or worksheet. ``keep_columns`` preserves a file's spacing in ``as_printed``."""
        if input_type == "excel":
            return render_sheets(
                workbooks.cell_rows(self.cells()).withColumn(
                    "doc_id", F.xxhash64(*SHEET_KEY)
                )
            )
        if input_type == "text":
            texts = read_texts(
                self.folder.spark,
                self.source,
                folder=self.folder,
                largest_bytes=self.limits.file,
            )
            return (
                texts.withColumn("as_printed", F.col("text")) if keep_columns else texts
            )
        pdf_options = {
            "decoder": self.decoder,
            "largest_bytes": self.limits.pdf_stream,
            "keep_columns": keep_columns,
        }
        pages = self._decoded(".pdf", partial(pdf.page_rows, **pdf_options))
        if keep_columns:
            return assemble_layout_documents(pages)
        return assemble_documents(pages.select("doc_id").distinct(), pages)

    def _decoded(
        self, extension: str, decode: Callable[[DataFrame, RunFolder], DataFrame]
    ) -> DataFrame:
        """Read and decode the files, report read or decode failures, and return the successfully decoded rows."""
        files = scan_files(
            self.source, extension, self.folder, largest_bytes=self.limits.file
        )
        decoded = decode(
            files.filter(F.isnull("read_error")), self.folder.subfolder("decoding")
        )
        decode_errors = files.select("doc_id", "relative_path").join(
            decoded.filter(F.isnotnull("read_error")), "doc_id"
        )
        errors = union_by_name(
            df.select("relative_path", "read_error") for df in (files, decode_errors)
        )
        self.folder.report("unreadable_files", errors.dropna())
        return decoded.filter(F.isnull("read_error"))


def _process_mail_files(
    source: str, folder: RunFolder, reader: DocumentReader
) -> DataFrame:
    files = scan_files(source, ".eml", folder, largest_bytes=reader.limits.file)
    messages = files.filter(F.isnull("read_error")).select(
        F.col("relative_path").alias("path"), "content"
    )
    reports = read_mail(messages, folder, reader)._asdict()
    entries = publish_entries(reports.pop("entries"), folder)
    reports["unreadable_files"] = files.select("relative_path", "read_error").dropna()
    run_concurrently(
        folder.spark,
        *(partial(folder.report, name, df) for name, df in reports.items()),
    )
    return stages.deliver(entries, folder, ("path", "part_no", "sheet_no", "row_no"))


def extract_by_rules(
    source: str,
    input_type: str,
    folder: RunFolder,
    decoder: pdf.Decoder | None = None,
    limits: SizeLimits = USUAL_LIMITS,
    labels: str | None = None,
) -> DataFrame:
    """Extract the final rows from one file, or all files of one type under a folder, without calling a model.

    The files may have any layout. Writes the same reports as ``publish_any_layout_entries`` or
    ``extract_any_layout_worksheet_entries``; for ``.eml`` files, the reports are the tables of a ``MailReading``.
    """
    if input_type == "mail":
        return _process_mail_files(
            source, folder, DocumentReader(decoder, limits, labels)
        )
    reader = _FileReader(source, folder, decoder, limits)
    if input_type == "excel":
        return stages.deliver(
            extract_any_layout_worksheet_entries(reader.cells(), folder),
            folder,
            (*SHEET_KEY, "row_no"),
        )
    return stages.deliver(
        publish_any_layout_entries(
            reader.texts(input_type, keep_columns=True), folder, labels
        ),
        folder,
    )


def extract_by_model(
    source: str,
    input_type: str,
    folder: RunFolder,
    model: Model,
    run: Callable[[DataFrame, Model, RunFolder], DataFrame] = stages.plain_run,
    decoder: pdf.Decoder | None = None,
    limits: SizeLimits = USUAL_LIMITS,
    labels: str | None = None,
) -> DataFrame:
    """Run a pipeline from ``stages`` on the files and return its result. Sheets are sent to the model as aligned text.

    Only ``any_layout_hybrid_run`` uses ``labels`` and the files' original spacing.
    """
    if input_type == "mail":
        raise ValueError("Mail messages are read by rules only.")
    is_any_layout_run = run is stages.any_layout_hybrid_run
    texts = _FileReader(source, folder, decoder, limits).texts(
        input_type, keep_columns=is_any_layout_run
    )
    if labels and is_any_layout_run:
        texts = with_learned_fields(texts, read_labels(folder.spark, labels))
    return run(texts, model, folder)
