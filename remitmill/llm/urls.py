"""Column expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitmill.functions.arrays import let, drop_first
from remitmill.functions.strings import non_empty, trim

# Groups: scheme, host, port, path, query. The scheme is optional; userinfo and fragments are not captured.
URL_PATTERN = (
    r"^(?:([A-Za-z][A-Za-z0-9+.-]*+):(?=//))?(?://)?(?:[^/?#@]*+@)?"
    r"(\[[^\]/]*\]|[^/?#:]*)(?::(\d*))?([^?#]*)\??([^#]*)"
)
DEFAULT_PORTS = ("http:80", "https:443")
# Query parameters that track the traffic source and don't affect the content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|$)"
# Hex codes of the unreserved characters (letters, digits and -._~), which are equivalent when percent-encoded.
UNRESERVED_CODE_PATTERN = r"(?i)^(?:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
# Second-level labels that form a public suffix with a country-code TLD, as in co.uk.
REGISTRY_LABELS = "ac|co|com|edu|gob|gouv|gov|ne|net|or|org"
PUBLIC_SUFFIX_PATTERN = rf"(?:(?:{REGISTRY_LABELS})\.[a-z]{{2}}|[^.\d\]][^.\]]*)"


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.btrim(trim(url), F.lit("<>")), URL_PATTERN, group)


def host_of(url: Column | str) -> Column:
    """Return the lowercase host without a trailing dot, or null if the URL has no host."""
    return non_empty(F.rtrim(F.lower(_extract_url_part(url, 2)), F.lit(".")))


def suffix_of(host: Column | str) -> Column:
    """Return the host's top-level domain, or null for IP addresses and single-label names."""
    return non_empty(F.regexp_extract(host, r"\.([^.\d\]][^.\]]*)$", 1))


def domain_of(host: Column | str) -> Column:
    """The registered name that a host belongs to, such as ``example.co.uk``; the host itself if it has none."""
    return F.coalesce(
        non_empty(
            F.regexp_extract(host, rf"(?:^|\.)([^.]+\.{PUBLIC_SUFFIX_PATTERN})$", 1)
        ),
        host,
    )


def _normalize_escapes(text: Column) -> Column:
    def normalize_part(part: Column, position: Column) -> Column:
        hex_code = F.left(part, F.lit(2))
        rest = F.substr(part, F.lit(3))
        return (
            F.when(position == 0, part)
            .when(
                part.rlike(UNRESERVED_CODE_PATTERN),
                F.concat(F.unhex(hex_code).cast("string"), rest),
            )
            .when(
                part.rlike(r"^\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_code), rest),
            )
            .otherwise(F.concat(F.lit("%"), part))
        )

    return F.array_join(F.transform(F.split(text, "%"), normalize_part), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        return (
            F.when(segment == ".", stack)
            .when(segment == "..", parent)
            .otherwise(F.array_append(stack, segment))
        )

    segments = drop_first(F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/"))
    return F.concat(
        F.lit("/"),
        F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
        ),
    )


def _normalize_query(query: Column) -> Column:
    def with_sort_key(param: Column, position: Column) -> Column:
        return F.struct(
            F.substring_index(param, "=", 1), position, param.alias("parameter")
        )

    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    sorted_query = F.array_join(
        F.sort_array(F.transform(params, with_sort_key))["parameter"], "&"
    )
    return let(
        sorted_query,
        lambda text: F.when(text != "", F.concat(F.lit("?"), text)).otherwise(""),
    )


def canonical_url(url: Column | str) -> Column:
    """Canonicalize a URL for use as a web archive key, or return null if it has no host.

    Removes the ``http`` or ``https`` scheme, userinfo, ``www.``, default port, dot segments, unnecessary
    percent-encoding, tracking parameters and fragment. Query parameters are stably sorted by name.
    """
    scheme = F.lower(_extract_url_part(url, 1))
    port = _extract_url_part(url, 3)
    is_default_port = (port == "") | F.concat_ws(":", scheme, port).isin(*DEFAULT_PORTS)
    return F.concat(
        F.when(scheme.isin("", "http", "https"), "").otherwise(
            F.concat(scheme, F.lit("://"))
        ),
        F.regexp_replace(host_of(url), r"^www\.(?=.*\.)", ""),
        F.when(is_default_port, "").otherwise(F.concat(F.lit(":"), port)),
        _remove_dot_segments(_normalize_escapes(_extract_url_part(url, 4))),
        _normalize_query(_normalize_escapes(_extract_url_part(url, 5))),
    )
