import random
from collections import Counter

from pyspark.sql import functions as F

from remitmill.llm.boilerplate import remove_boilerplate
from remitmill.llm.queries import site_line_dedup
from remitmill.llm.urls import host_of
from tests.llm.support import (
    assert_matches_sql,
    assert_no_python_udfs,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

SCHEMA = "doc_id long, site string, text string"


def cleaned(spark, rows, **options):
    return collect_sorted_rows(
        remove_boilerplate(
            make_df(spark, SCHEMA, rows), "site", count_as="cut", **options
        ),
        "doc_id",
        "text",
        "cut",
    )


def test_line_frequency_threshold_applies_per_host(spark):
    rows = [
        (1, "a", "Menu\none\nHalf"),
        (2, "a", " Menu\r\n\ntwo\nHalf\nMenu"),
        (3, "a", "Menu"),
        (4, "a", "four\nfour\nfour\n\nmenu"),
        *((doc_id, "b", f"Menu\n{doc_id}") for doc_id in (5, 6, 7)),
        *((doc_id, "b", None) for doc_id in (8, 9, 10)),
    ]
    assert cleaned(spark, rows, ratio=0.5, min_pages=2) == [
        (1, "one\nHalf", 1),
        (2, "\ntwo\nHalf", 2),
        (3, "", 1),
        *((doc_id, text, 0) for doc_id, _, text in rows[3:]),
    ]


def test_small_hosts_blank_lines_and_null_hosts_are_unchanged(spark):
    rows = [
        (1, "tiny", "Menu"),
        (2, "tiny", "Menu"),
        *((doc_id, None, "Menu") for doc_id in (3, 4, 5)),
    ]
    rows += [
        (6, "blank", ""),
        (7, "blank", " \n"),
        (8, "blank", ""),
        (9, "blank", "\n"),
    ]
    assert cleaned(spark, rows) == [(doc_id, text, 0) for doc_id, _, text in rows]


def test_rows_with_duplicate_or_null_ids_are_not_merged(spark):
    rows = [
        (1, "a", "Menu\nx"),
        (1, "a", "Menu\nx"),
        (1, "a", "y\nMenu"),
        (None, "a", "z\nMenu"),
        (None, "a", "w\nv"),
    ]
    assert cleaned(spark, rows) == [
        (None, "w\nv", 0),
        (None, "z", 1),
        (1, "x", 1),
        (1, "x", 1),
        (1, "y", 1),
    ]


def test_spare_copies_preserves_duplicates_that_would_be_emptied(spark):
    rows = [
        *((doc_id, "a", "Menu\n\nStory") for doc_id in range(3)),
        (3, "a", "Menu\nOwn"),
    ]
    assert cleaned(spark, rows, spare_copies=True) == [
        *((doc_id, rows[0][2], 0) for doc_id in range(3)),
        (3, "Own", 1),
    ]


def test_removes_only_site_boilerplate_from_near_duplicates(spark):
    article = "\n".join(prose(seed, 80) for seed in range(8))
    bodies = [f"{article}\nviewed {count} times" for count in range(3)] + [
        prose(seed, 40) for seed in range(10, 107)
    ]
    rows = [(doc_id, "a", f"Home | News\n{body}") for doc_id, body in enumerate(bodies)]
    assert cleaned(spark, rows, spare_copies=True) == [
        (doc_id, body, 1) for doc_id, body in enumerate(bodies)
    ]


def test_min_word_count_applies_only_to_modified_pages(spark):
    rows = [
        (1, "a", "Menu\none two\tthree"),
        (2, "a", "Menu\n one two "),
        (3, "a", "Menu"),
        (4, "a", "one"),
        (5, "a"),
    ]
    assert cleaned(spark, rows, fewest_words=3) == [
        (1, "one two\tthree", 1),
        (4, "one", 0),
        (5, None, 0),
    ]


def test_matches_reference_on_random_sites(spark):
    rng = random.Random(3)

    def make_page():
        lines = (
            f"{' ' * rng.randrange(2)}l{int(rng.paretovariate(0.7))}"
            for _ in range(rng.randrange(9))
        )
        return "\n".join([*lines, rng.choice(["", " \r", "end"])])

    rows = [(doc_id, rng.choice("aaaabbc"), make_page()) for doc_id in range(600)]
    page_counts = Counter(site for _, site, _ in rows)
    doc_freq = Counter(
        (site, line)
        for _, site, text in rows
        for line in set(map(str.strip, text.split("\n"))) - {""}
    )
    boilerplate = {
        key
        for key, count in doc_freq.items()
        if count >= 3 and count / page_counts[key[0]] > 0.05
    }
    expected = []
    for doc_id, site, text in rows:
        content_lines = [
            line for line in text.split("\n") if (site, line.strip()) not in boilerplate
        ]
        expected.append(
            (
                doc_id,
                "\n".join(content_lines),
                text.count("\n") + 1 - len(content_lines),
            )
        )
    assert cleaned(spark, rows, ratio=0.05) == expected


def test_very_long_pages(spark):
    shared = "\n".join(f"line {i}" for i in range(60_000))
    rows = [(doc_id, "a", f"{shared}\nown {doc_id}") for doc_id in range(3)]
    assert cleaned(spark, rows) == [
        (doc_id, f"own {doc_id}", 60_000) for doc_id in range(3)
    ]


def test_preserves_extra_columns_and_accepts_host_expression(spark):
    rows = [
        (doc_id, f"https://Shop.example/{doc_id}", f"Menu\n{doc_id}")
        for doc_id in range(3)
    ]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "host", "row", "content", "positions", "line_key"
    )
    result = remove_boilerplate(docs, host_of("site"))
    assert result.columns == docs.columns
    assert collect_sorted_rows(result) == collect_sorted_rows(
        docs.withColumn("text", F.col("doc_id").cast("string"))
    )


def test_job_matches_sql_without_python_udfs(spark, sample_tables):
    result = site_line_dedup(spark, sample_tables)
    assert_matches_sql(result, sample_tables, "site_line_dedup")
    assert_no_python_udfs(result)
    assert not result.filter("n_lines_removed > 0").isEmpty()
