"""Reconstruct full responses from a web archive's "not modified" revisit records.

A crawler that receives status 304 stores only the headers. The payload comes from the latest earlier
full response for the same URL, provided that the validators match (RFC 9111, 4.3.4). The new headers then
replace the stored ones, except for those that describe the connection or the stored payload (RFC 9111, 3.2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitmill.functions.arrays import find_first, let
from remitmill.functions.strings import non_blank, trim
from remitmill.llm.joins import left_join_skewed
from remitmill.llm.urls import canonical_url
from remitmill.operators.relational import skew_safe_join
from remitmill.sinks.run_folder import RunFolder

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"
# The WARC fields Record-ID, Type, Profile, Target-URI, Date and Truncated, then the HTTP message.
RECORD_SCHEMA = (
    "record_id string, record_type string, profile string, target_uri string, captured_at timestamp, "
    f"truncated string, status int, headers {HEADERS_SCHEMA}, payload binary"
)
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
FULL_RESPONSE_STATUSES = (200, 203)

# Headers that a 304 response must not update: hop-by-hop headers and those that describe the stored payload.
NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Each URL's captures are bucketed into periods of 2 ** 30 microseconds, about 18 minutes.
PERIOD_BITS = 30


def _header_name(header: Column) -> Column:
    return F.lower(trim(header["name"]))


def header_value(headers: Column, name: str) -> Column:
    """Return the trimmed value of the first header matching the lowercase ``name``, or null if absent or blank."""
    return non_blank(
        find_first(headers, lambda header: _header_name(header) == name)["value"]
    )


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers that are not overridden, followed by the updatable new headers."""
    connection = F.concat_ws(
        ",",
        F.filter(new_headers, lambda header: _header_name(header) == "connection")[
            "value"
        ],
    )
    excluded = F.concat(
        F.lit(list(NON_UPDATABLE_HEADERS)),
        F.split(F.lower(trim(connection)), r"\s*,\s*"),
    )
    allowed = let(
        excluded,
        lambda names: F.filter(
            new_headers, lambda header: ~F.array_contains(names, _header_name(header))
        ),
    )

    def apply_updates(updates: Column) -> Column:
        return F.concat(
            F.filter(
                stored_headers,
                lambda old: ~F.exists(
                    updates, lambda new: _header_name(new) == _header_name(old)
                ),
            ),
            updates,
        )

    return let(allowed, apply_updates)


def _compare_validators(stored_headers: Column, new_headers: Column) -> Column:
    """Return ``validator`` (the header compared) and ``agrees``. A new strong ETag matches only an identical one."""
    old_etag = header_value(stored_headers, "etag")
    new_etag = header_value(new_headers, "etag")
    old_date = header_value(stored_headers, "last-modified")
    new_date = header_value(new_headers, "last-modified")

    def build_result(validator: str | None, is_match: Column | bool) -> Column:
        return F.struct(
            F.lit(validator).cast("string").alias("validator"),
            F.lit(is_match).alias("agrees"),
        )

    etags_match = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    return (
        F.when(
            new_etag.isNotNull() & old_etag.isNotNull(),
            build_result("etag", etags_match),
        )
        .when(
            new_date.isNotNull(),
            build_result("last-modified", new_date.eqNullSafe(old_date)),
        )
        .when(new_etag.isNotNull(), build_result("etag", False))
        .otherwise(build_result(None, True))
    )


def _latest_earlier_responses(captures: DataFrame) -> DataFrame:
    """Return ``url, moment, original_moment``, mapping each revisit time to the latest earlier response time.

    To limit skew from frequently captured URLs, a window partition holds only a URL's distinct timestamps within
    one period, or one row per period.
    """
    timestamps = (
        captures.dropna(subset=["url", "moment"])
        .groupBy("url", "moment")
        .agg(
            F.max(F.when(~F.col("is_revisit"), F.col("moment"))).alias("response"),
            F.max("is_revisit").alias("asked"),
        )
        .withColumn("period", F.shiftright("moment", PERIOD_BITS))
    )
    period_window = (
        Window.partitionBy("url", "period")
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    url_window = (
        Window.partitionBy("url")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = timestamps.groupBy("url", "period").agg(
        F.max("response").alias("response")
    )
    latest_before_period = periods.select(
        "url", "period", F.max("response").over(url_window).alias("carried")
    )
    revisits = timestamps.withColumn(
        "near", F.max("response").over(period_window)
    ).filter("asked")
    return revisits.join(latest_before_period, ["url", "period"]).select(
        "url", "moment", F.coalesce("near", "carried").alias("original_moment")
    )


def resolve_revisits(records: DataFrame, folder: RunFolder | None = None) -> DataFrame:
    """Resolve the not-modified revisits in records matching ``RECORD_SCHEMA``, returning one row per revisit.

    The columns are ``record_id, target_uri, canonical_url, captured_at, outcome, validator, original_id,
    original_captured_at, status, headers, payload``. The last three are the rebuilt response, and are null unless
    the outcome is ``resolved``. The other outcomes are ``no_earlier_response`` and ``validator_mismatch``; there is
    no fallback from the latest response to an older one. A revisit without validators resolves with a null validator.

    A full response has status 200 or 203, a non-null payload of any length, and no truncation flag. It must strictly
    precede the revisit; timestamp ties go to the highest record id. Records without a URL or timestamp never match,
    null headers are treated as empty, and headers with a null name are dropped. Duplicate revisits produce duplicate
    rows, responses are deduplicated, empty input produces empty output, and extra columns are ignored.
    """
    folder = folder or RunFolder(records.sparkSession)
    record_type = F.lower(trim("record_type"))
    not_modified = F.coalesce(
        F.col("profile").contains(NOT_MODIFIED_PROFILE), F.col("status") == 304
    )
    is_revisit = F.coalesce((record_type == "revisit") & not_modified, F.lit(False))
    is_full_response = (
        (record_type == "response")
        & F.col("status").isin(*FULL_RESPONSE_STATUSES)
        & F.isnull("truncated")
    )
    named_headers = F.filter("headers", lambda header: header["name"].isNotNull())
    normalized = records.filter(
        is_revisit | is_full_response & F.isnotnull("payload")
    ).select(
        "record_id",
        "target_uri",
        "status",
        "payload",
        canonical_url("target_uri").alias("url"),
        F.unix_micros("captured_at").alias("moment"),
        F.coalesce(named_headers, F.array().cast(HEADERS_SCHEMA)).alias("headers"),
        is_revisit.alias("is_revisit"),
    )

    revisit = F.when(
        F.col("is_revisit"), F.struct("record_id", "target_uri", "headers")
    ).alias("revisit")
    captures = folder.save(
        "captures", normalized.select("url", "moment", "is_revisit", revisit)
    )
    matched = skew_safe_join(
        captures.filter("is_revisit"),
        _latest_earlier_responses(captures),
        ["url", "moment"],
        "left",
    )
    originals = (
        normalized.filter(~F.col("is_revisit"))
        .groupBy("url", F.col("moment").alias("original_moment"))
        .agg(
            F.max(F.struct("record_id", "status", "headers", "payload")).alias(
                "original"
            )
        )
    )
    pairs = left_join_skewed(
        folder.save("matched_revisits", matched), originals, ["url", "original_moment"]
    )

    stored_headers = F.col("original.headers")
    new_headers = F.col("revisit.headers")
    checked = pairs.withColumn(
        "check",
        F.when(
            F.isnotnull("original"), _compare_validators(stored_headers, new_headers)
        ),
    )
    is_match = F.col("check.agrees")
    outcome = (
        F.when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("no_earlier_response")
    )
    return checked.select(
        "revisit.record_id",
        "revisit.target_uri",
        F.col("url").alias("canonical_url"),
        F.timestamp_micros("moment").alias("captured_at"),
        outcome.alias("outcome"),
        "check.validator",
        F.col("original.record_id").alias("original_id"),
        F.timestamp_micros("original_moment").alias("original_captured_at"),
        F.when(is_match, F.col("original.status")).alias("status"),
        F.when(is_match, merge_headers(stored_headers, new_headers)).alias("headers"),
        F.when(is_match, F.col("original.payload")).alias("payload"),
    )
