import random
from datetime import datetime, timedelta, timezone

from remitmill.llm.revisits import RECORD_SCHEMA, resolve_revisits
from tests.llm.support import assert_no_python_udfs, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
REVISIT_PROFILE_BASE = "http://netpreserve.org/warc/1.1/revisit"


def response(record_id, url, second, headers=(), **fields):
    """Build a synthetic WARC response record whose payload defaults to its record ID."""
    return {
        "record_id": record_id,
        "record_type": "response",
        "target_uri": url,
        "captured_at": None if second is None else START + timedelta(seconds=second),
        "status": 200,
        "headers": (
            None
            if headers is None
            else [{"name": name, "value": value} for name, value in headers]
        ),
        "payload": str(record_id).encode(),
    } | fields


def revisit(record_id, url, second, headers=(), **fields):
    defaults = {
        "record_type": "revisit",
        "profile": f"{REVISIT_PROFILE_BASE}/server-not-modified",
        "status": 304,
        "payload": None,
    }
    return response(record_id, url, second, headers, **defaults | fields)


def resolved(spark, records):
    return resolve_revisits(
        with_conflicting_columns(
            make_df(spark, RECORD_SCHEMA, records),
            "url",
            "moment",
            "original",
            "outcome",
        )
    )


def test_resolves_to_latest_strictly_earlier_full_response(spark):
    url = "http://example.com/a"
    records = [
        revisit("too early", url, 10),
        response("old", url, 10),
        response("tie 1", "https://www.example.com/a#top", 20),
        *[response("tie 2", "HTTP://example.com:80/b/../a", 20, payload=b"")] * 2,
        response("partial", url, 21, status=206),
        response("cut", url, 22, truncated="length"),
        response("lost", url, 23, payload=None),
        response("timeless", url, None),
        response("homeless", None, 1),
        response("typeless", url, 24, record_type=None),
        response("elsewhere", "http://example.com/A", 25),
        revisit("between", url, 20),
        *[revisit("a year on", url, 31_536_000, None, profile=None)] * 2,
        revisit(
            "other profile",
            url,
            30,
            profile=f"{REVISIT_PROFILE_BASE}/identical-payload-digest",
        ),
        revisit("no time", url, None),
        revisit(None, None, 30),
    ]
    assert collect_sorted_rows(
        resolved(spark, records),
        "record_id",
        "outcome",
        "original_id",
        "status",
        "payload",
    ) == [
        (None, "no_earlier_response", None, None, None),
        *[("a year on", "resolved", "tie 2", 200, b"")] * 2,
        ("between", "resolved", "old", 200, b"old"),
        ("no time", "no_earlier_response", None, None, None),
        ("too early", "no_earlier_response", None, None, None),
    ]


def test_cache_validators_must_match(spark):
    strong = ("ETag", '"1"')
    weak = ("etag", ' W/"1"')
    other = ("ETAG", '"2"')
    monday, friday = (
        ("Last-Modified", f"{day} Dec 2025 00:00:00 GMT")
        for day in ("Mon, 01", "Fri, 05")
    )
    cases = [
        ([strong, monday], [strong, friday], "etag", True),
        ([strong], [weak], "etag", True),
        ([weak], [weak], "etag", True),
        ([weak], [strong], "etag", False),
        ([strong, monday], [other, monday], "etag", False),
        ([monday], [strong], "etag", False),
        ([monday], [strong, monday], "last-modified", True),
        ([strong, monday], [friday], "last-modified", False),
        ([strong], [monday], "last-modified", False),
        ([strong], [("ETag", None)], None, True),
    ]
    records = []
    for i, (stored_headers, revisit_headers, _, _) in enumerate(cases):
        url = f"http://example.com/{i}"
        records += [
            response("older", url, 0, revisit_headers),
            response("latest", url, 1, stored_headers),
            revisit(f"{i}", url, 2, revisit_headers),
        ]
    assert collect_sorted_rows(
        resolved(spark, records), "record_id", "validator", "outcome", "payload"
    ) == [
        (
            f"{i}",
            validator,
            *(("resolved", b"latest") if is_match else ("validator_mismatch", None)),
        )
        for i, (_, _, validator, is_match) in enumerate(cases)
    ]


def test_merges_only_allowed_headers_and_preserves_large_payload(spark):
    stored_headers = [
        ("Content-Length", "9"),
        ("Vary", "a"),
        ("Vary", "b"),
        ("Server", "s"),
        ("X-Hop", "old"),
        (None, "x"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("vary", "c"),
        ("Link", "1"),
        ("Link", "2"),
        ("Content-Encoding", "br"),
    ]
    revisit_headers += [
        ("Connection", "close , X-Hop"),
        ("x-hop", "new"),
        ("Keep-Alive", "5"),
    ]
    payload = bytes(range(256)) * 20_000
    result = resolved(
        spark,
        [
            response("full", "http://a.example", 0, stored_headers, payload=payload),
            revisit("", "a.example", 1, revisit_headers),
        ],
    )
    retained = [("Content-Length", "9"), ("Server", "s"), ("X-Hop", "old")]
    assert collect_sorted_rows(result, "headers", "payload") == [
        ([*retained, ("vary", "c"), ("Link", "1"), ("Link", "2")], payload)
    ]
    assert_no_python_udfs(result)


def test_skewed_url_and_response_keys_match_brute_force(spark):
    rng = random.Random(7)
    urls = [f"http://example.com/{i}" for i in [0] * 20 + list(range(40))]
    responses = [
        (rng.randrange(50_000), f"full {i}", rng.choice(urls)) for i in range(300)
    ]
    revisits = [
        (rng.randrange(50_000), f"again {i}", rng.choice(urls)) for i in range(1_500)
    ]
    revisits += [(60_000 + i % 3, f"burst {i}", urls[0]) for i in range(1_500)]
    records = [
        make_record(record_id, url, second)
        for make_record, captures in ((response, responses), (revisit, revisits))
        for second, record_id, url in captures
    ]

    def find_original_id(second, url):
        return max(
            (row for row in responses if row[2] == url and row[0] < second),
            default=(None, None),
        )[1]

    expected = sorted(
        (record_id, find_original_id(second, url))
        for second, record_id, url in revisits
    )
    assert (
        collect_sorted_rows(resolved(spark, records), "record_id", "original_id")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []).isEmpty()


def reference_resolve_revisit(revisit_record, records):
    """Return ``(outcome, original_id, headers, payload)`` for one revisit by scanning all records."""
    candidates = [
        record
        for record in records
        if (record["status"], record["target_uri"])
        == (200, revisit_record["target_uri"])
        and record["captured_at"] < revisit_record["captured_at"]
    ]
    if not candidates:
        return "no_earlier_response", None, None, None
    original = max(
        candidates, key=lambda record: (record["captured_at"], record["record_id"])
    )
    old, new = (
        {header["name"]: header["value"] for header in record["headers"]}
        for record in (original, revisit_record)
    )
    if "ETag" in old and "ETag" in new:
        is_match = new["ETag"] in (old["ETag"], f"W/{old['ETag']}")
    else:
        is_match = (
            new["Last-Modified"] == old.get("Last-Modified")
            if "Last-Modified" in new
            else "ETag" not in new
        )
    if not is_match:
        return "validator_mismatch", original["record_id"], None, None
    excluded_headers = {"Connection", "Content-Length", new.get("Connection")}
    updates = {
        name: value for name, value in new.items() if name not in excluded_headers
    }
    headers = [
        *((name, value) for name, value in old.items() if name not in updates),
        *updates.items(),
    ]
    return "resolved", original["record_id"], headers, original["payload"]


def test_random_archive_matches_reference(spark):
    rng = random.Random(11)
    header_values = {
        "ETag": ['"1"', '"2"', 'W/"1"'],
        "Last-Modified": ["Monday", "Tuesday"],
        "Content-Length": ["0", "9"],
        "Connection": ["close", "Age"],
        "Age": ["1", "2"],
    }

    def make_record(index):
        headers = [
            (name, rng.choice(options))
            for name, options in header_values.items()
            if rng.random() < 0.5
        ]
        url = f"http://example.com/{rng.randrange(12)}"
        second = 600 * rng.randrange(40)
        if rng.random() < 0.5:
            return revisit(f"r{index}", url, second, headers)
        return response(
            f"r{index}", url, second, headers, status=rng.choice([200, 200, 404])
        )

    records = list(map(make_record, range(800)))
    actual = (
        resolved(spark, records)
        .select("record_id", "outcome", "original_id", "headers", "payload")
        .collect()
    )
    expected = {
        record["record_id"]: reference_resolve_revisit(record, records)
        for record in records
        if record["status"] == 304
    }
    assert {row[0]: tuple(row[1:]) for row in actual} == expected and len(
        actual
    ) == len(expected)
