"""Helpers for building small test tables and comparing results regardless of row order."""

import csv
import json
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from remitmill.schemas import TABLES


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples in column order. Omitted columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLES[schema].schema if schema in TABLES else schema)
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame. ``schema`` is either a table name in ``TABLES`` or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        TABLES[schema].schema if schema in TABLES else schema,
    )


def write_tables(folder, **tables):
    """Write every table in ``TABLES`` as Parquet and return the directory. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_input_rows(spark, action):
    """Run an action and return the number of rows read from storage, according to Spark's input metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    actual = Counter(map(tuple, df.collect()))
    expected = Counter(rows)
    extra, missing = (
        sorted(diff, key=str)[:3] for diff in (actual - expected, expected - actual)
    )
    assert (
        not extra and not missing
    ), f"{data_dir}: surplus rows {extra}, lacking rows {missing}"


def evaluate_column_function(spark, function, values):
    """Apply a column function to a list of strings and return the results in input order."""
    input_df = make_df(spark, "position int, value string", enumerate(values))
    return [
        row[1]
        for row in input_df.select("position", function(input_df["value"]))
        .orderBy("position")
        .collect()
    ]


def read_csv_rows(folder):
    """Read a CSV export file by file, without Spark, and return its distinct headers and its data rows."""
    headers, rows = set(), []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += data_rows
    return headers, rows


def read_json_records(folder):
    """Read the records of a JSON Lines export or report without Spark."""
    return [
        json.loads(line)
        for path in sorted(Path(folder).glob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


def write_files(folder, files):
    """Write a mapping of relative paths to bytes under ``folder`` and return the directory."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
