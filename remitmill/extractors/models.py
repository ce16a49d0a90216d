"""Model backends for the extraction and normalization stages, using live calls or recorded replies."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitmill.extractors import requests, rules
from remitmill.extractors.cache import ReplyCache
from remitmill.extractors.deadlines import Deadline
from remitmill.extractors.extractor import Extractor
from remitmill.extractors.hosted import ChatClient
from remitmill.extractors.long_texts import request_in_parts
from remitmill.extractors.retries import retry_until_complete
from remitmill.functions.dates import micros_between
from remitmill.functions.json_values import parse_json
from remitmill.functions.metadata import prepend_header_fields
from remitmill.operators.extraction_replies import (
    extract_structures,
    is_structure,
    merge_parts,
    parse_stored_structures,
)
from remitmill.operators.timings import EXTRACTION, NORMALIZATION, TIME_LIMITS
from remitmill.schemas import ATTEMPT_KEY, BATCH_KEY, TRY_KEY
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.tables import read_table

# The column that orders a document's requests in each stage.
REQUEST_POSITIONS = {EXTRACTION: "part.start", NORMALIZATION: "batch_no"}


class Model(Protocol):
    """The source of a run's replies. A failed call is represented by a reply with null ``content``."""

    def extract(self, documents: DataFrame, try_no: int) -> DataFrame:
        """Return structures in the format of ``extract_structures`` for documents given as ``doc_id, text, header``."""

    def normalize(self, structures: DataFrame, try_no: int) -> DataFrame:
        """Return the ``batch_replies`` rows for all batches of this try's structures, including retries."""

    def within(self, time_limits: Mapping[str, float]) -> Model:
        """Return a model that stops making calls for a document once it reaches a stage's time limit in seconds."""

    def stage_times(self, documents: DataFrame, best_replies: DataFrame) -> DataFrame:
        """Return ``doc_id, extraction_micros, normalization_micros`` for the first try, given its ``select_best_replies``."""


@dataclass(frozen=True)
class RecordedModel:
    """Replays the tables ``extraction_replies`` and ``batch_replies``, which makes a run free and reproducible."""

    extraction_replies: DataFrame
    batch_replies: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> RecordedModel:
        """Load the recorded reply tables from ``data_dir``."""
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("extraction_replies", "batch_replies")
            )
        )

    def extract(self, documents: DataFrame, try_no: int) -> DataFrame:
        """Return the structures from the recorded extraction replies for these documents."""
        recorded = self.extraction_replies.filter(F.col("try_no") == try_no)
        return extract_structures(
            recorded.join(documents.select("doc_id"), "doc_id", "left_semi")
        )

    def normalize(self, structures: DataFrame, try_no: int) -> DataFrame:
        """Return all recorded replies for this try. Those that match no structure are never selected downstream."""
        return self.batch_replies.filter(F.col("try_no") == try_no)

    def within(self, time_limits: Mapping[str, float]) -> RecordedModel:
        """Return this model unchanged, since replaying costs nothing."""
        return self

    def stage_times(self, documents: DataFrame, best_replies: DataFrame) -> DataFrame:
        """Return the durations between each document's ``received_at``, extraction reply and last selected reply."""
        first_replies = self.extraction_replies.filter(F.col("try_no") == 0)
        extracted = first_replies.groupBy("doc_id").agg(
            F.max("replied_at").alias("extracted_at")
        )
        normalized = best_replies.groupBy("doc_id").agg(
            F.max("replied_at").alias("normalized_at")
        )
        timestamps = documents.join(extracted, "doc_id").join(
            normalized, "doc_id", "left"
        )
        return timestamps.select(
            "doc_id",
            micros_between(F.col("received_at"), F.col("extracted_at")).alias(
                "extraction_micros"
            ),
            micros_between(F.col("extracted_at"), F.col("normalized_at")).alias(
                "normalization_micros"
            ),
        )


@dataclass(frozen=True)
class LiveModel:
    """Calls extractors through a reply cache, and saves the inputs and replies of every part and batch to the folder.

    Each call is bounded by its stage's time limit. With ``deadlines``, the total time of all calls for one document
    is bounded too.
    """

    table_extractor: Extractor
    normalizer: Extractor
    cache: ReplyCache
    folder: RunFolder
    add_preamble: bool = False
    request_chars: int = requests.PART_CHARS
    deadlines: Mapping[str, Deadline] | None = None

    @classmethod
    def hosted(
        cls, client: ChatClient, cache: ReplyCache, folder: RunFolder
    ) -> LiveModel:
        """Use one hosted model for both stages, with each stage's token and time limits."""
        extraction = replace(
            client,
            max_tokens=requests.EXTRACTION_MAX_TOKENS,
            time_limit=TIME_LIMITS[EXTRACTION],
        )
        normalization = replace(
            client,
            max_tokens=requests.NORMALIZATION_MAX_TOKENS,
            time_limit=TIME_LIMITS[NORMALIZATION],
        )
        return cls(
            extraction.as_extractor(), normalization.as_extractor(), cache, folder
        )

    @classmethod
    def by_rules(cls, cache: ReplyCache, folder: RunFolder) -> LiveModel:
        """Use the layout rules instead of a model, so the run is free and works offline."""
        return cls(rules.build_part_extractor(), rules.RULE_NORMALIZER, cache, folder)

    def within(self, time_limits: Mapping[str, float]) -> LiveModel:
        """Return a copy with new ``deadlines``, given each stage's time limit in seconds."""
        deadlines = {
            stage: Deadline(time_limits[stage], self.folder.subfolder(f"{stage}_waves"))
            for stage in time_limits
        }
        return replace(self, deadlines=deadlines)

    def part_replies(self, documents: DataFrame, try_no: int = 0) -> DataFrame:
        """Request table extraction for each non-empty document, splitting its text into parts as needed."""
        texts = documents.filter(F.col("text") != "")
        if self.add_preamble:
            texts = texts.withColumn(
                "text", prepend_header_fields(F.col("text"), F.col("header"))
            )

        def send_requests(requests_df: DataFrame) -> DataFrame:
            return self._answer(
                EXTRACTION,
                requests_df,
                self.table_extractor,
                f"try {try_no}",
                is_structure,
            )

        return request_in_parts(
            texts,
            send_requests,
            self.folder.subfolder(f"parts_of_try_{try_no}"),
            self.request_chars,
        )

    def extract(self, documents: DataFrame, try_no: int) -> DataFrame:
        """Request all parts of each document and merge the replies into structures."""
        return merge_parts(self.part_replies(documents, try_no)).withColumn(
            "try_no", F.lit(try_no)
        )

    def normalize(self, structures: DataFrame, try_no: int) -> DataFrame:
        """Request the normalized items for all batches of these structures."""
        return self.normalize_batches(
            requests.split_entry_batches(
                parse_stored_structures(structures), TRY_KEY, "entries_before"
            ),
            try_no,
        )

    def normalize_batches(self, batches: DataFrame, try_no: int = 0) -> DataFrame:
        """Like ``normalize``, but takes the output of ``split_entry_batches``."""
        folder = self.folder.subfolder(f"batches_of_try_{try_no}")
        batches = folder.save("inputs", batches.withColumn("try_no", F.lit(try_no)))

        def send_requests(pending_batches: DataFrame, attempt: int) -> DataFrame:
            requests_df = batches.join(
                pending_batches, list(BATCH_KEY), "left_semi"
            ).select(
                *BATCH_KEY,
                F.col("entry_count").alias("entries_sent"),
                requests.build_normalization_request(is_retry=attempt > 0).alias(
                    "request"
                ),
            )
            return self._answer(
                NORMALIZATION,
                requests_df,
                self.normalizer,
                f"try {try_no}, attempt {attempt}",
                _is_json,
            )

        return retry_until_complete(batches, send_requests, folder).select(
            *ATTEMPT_KEY, "entries_sent", "content"
        )

    def stage_times(self, documents: DataFrame, best_replies: DataFrame) -> DataFrame:
        """Return the total measured duration of this model's calls per document and stage, including retries."""
        durations = documents.select("doc_id")
        for stage, column in (
            (EXTRACTION, "extraction_micros"),
            (NORMALIZATION, "normalization_micros"),
        ):
            elapsed = self.deadlines[stage].accounts.select(
                "doc_id", F.ceil(F.col("spent") * 1e6).alias(column)
            )
            durations = durations.join(elapsed, "doc_id", "left")
        return durations.fillna({"extraction_micros": 0})

    def _answer(
        self,
        stage: str,
        requests_df: DataFrame,
        extractor: Extractor,
        occasion: str,
        is_readable: Callable[[Column], Column],
    ) -> DataFrame:
        def send_requests(wave: DataFrame, time_limit: Column | float) -> DataFrame:
            return self.cache.answer(wave, extractor, occasion, is_readable, time_limit)

        if self.deadlines is None:
            return send_requests(requests_df, TIME_LIMITS[stage])
        return self.deadlines[stage].answer(
            requests_df, F.col(REQUEST_POSITIONS[stage]), send_requests
        )


def _is_json(content: Column) -> Column:
    return F.isnotnull(parse_json(content))
