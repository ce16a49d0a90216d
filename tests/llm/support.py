"""Synthetic test data for the corpus operators, and helpers for checking their results and query plans."""

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from remitmill.llm.expected import EXPECTED_SQL
from tests.support import make_arrow_table, make_df

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Synthetic edge cases: unusual whitespace, Unicode scripts, control characters and special-token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "a",
    "Hello world, it's 12:30; we've 3,000 reasons.",
    "Hello world, it's 12:30; we've 3,000 reasons.",
    "  two  spaces   and\ttabs\r\n\r\nlines \n trailing  ",
    " " * 67 + "indented" + " " * 33,
    "naïve cafe\u0301 ΟΔΟΣ İstanbul straße ﬁn \u0301 x",
    "日本語のテキスト、한국어 🙂👩\u200d👩\u200d👧 \U0001f9ff\U000e0041",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul\x7f del \x7f ▁marked▁▁twice",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b",
    "a" * 301 + "ab" * 200 + "=" * 257 + "0" * 99,
]


def documents(spark, texts):
    """Create a ``doc_id, text`` DataFrame, using each text's index as its ID."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df, *names):
    """Add columns with the given names and a type no operator expects, to test for name collisions."""
    return df.withColumns(
        {name: F.array(F.lit(name)) for name in (*names, "dotted.name")}
    )


def prose(seed, n_words, vocab_size=5_000):
    """Generate a random text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def read_stored_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(folder, **tables):
    """Write all corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def assert_matches_sql(result, data_dir, query_name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(EXPECTED_SQL[query_name])
        assert result.columns == expected.columns
        assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(df))
