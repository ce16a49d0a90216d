import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from remitmill.llm import queries
from remitmill.llm.boilerplate import remove_boilerplate
from remitmill.sinks.run_folder import RunFolder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLES,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_sorted_rows

JOBS = (
    queries.toxic_spans,
    queries.site_line_dedup,
    queries.page_languages,
    queries.token_counts,
    queries.byte_bpe_round_trip,
    queries.quality_verdicts,
    queries.cost_balanced_packing,
    queries.near_duplicate_components,
    queries.exact_neighbours,
    queries.source_divergence_audit,
    queries.approximate_neighbours,
    corpus_pipeline.run,
)
LONG, REPEATED, NAMELESS = 100, 101, None
EDGE_CASE_IDS = list(range(len(EDGE_CASE_TEXTS)))


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_return_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_each_stage_processes_previous_stage_output(spark, sample_tables, tmp_path):
    packed_df = corpus_pipeline.run(spark, sample_tables, str(tmp_path))
    folder = RunFolder(spark, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(folder.current(name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        docs.dtypes == queries.read_corpus(spark, sample_tables, "documents").dtypes
        for docs in stage_dfs
    )
    non_toxic, high_quality, trimmed, deduplicated = (
        {doc.doc_id: doc for doc in docs.collect()} for docs in stage_dfs
    )
    assert (
        non_toxic.keys() > high_quality.keys() >= trimmed.keys() > deduplicated.keys()
    )
    cleaned_docs = remove_boilerplate(
        stage_dfs[1], "source", spare_copies=True
    ).collect()
    assert trimmed.keys() == {
        doc.doc_id for doc in cleaned_docs if len(doc.text.encode().split()) >= 20
    }
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(packed_df, "doc_id")
    } == deduplicated.keys()

    def get_retention_rate(retained_docs, label, value, predicate):
        ids = [
            row["doc_id"]
            for row in read_stored_rows(sample_tables, "labels")
            if row[label] == value and predicate(row["doc_id"])
        ]
        return sum(doc_id in retained_docs for doc_id in ids) / len(ids)

    def is_model_eligible(doc_id):
        return doc_id in non_toxic and len(non_toxic[doc_id].text.split()) >= 20

    assert (
        get_retention_rate(non_toxic, "toxic", 1, lambda _: True)
        < 0.1
        < 0.98
        < get_retention_rate(non_toxic, "toxic", 0, lambda _: True)
    )
    assert (
        get_retention_rate(high_quality, "quality", 0, is_model_eligible)
        < 0.1
        < 0.95
        < get_retention_rate(high_quality, "quality", 1, is_model_eligible)
    )
    assert sum(doc.n_chars for doc in trimmed.values()) < sum(
        doc.n_chars for doc in high_quality.values()
    )
    assert all(doc.n_chars == len(doc.text) for doc in trimmed.values())
    texts = [doc.text for doc in deduplicated.values() if doc.text.strip()]
    assert len(texts) == len(set(texts))


def test_near_duplicate_articles_deduplicate_to_one_intact_copy(spark, tmp_path):
    article = "\n".join(prose(seed, 80) for seed in range(8))
    texts = [f"{article}\nviewed {count} times" for count in range(3)] + [
        prose(seed, 40) for seed in range(10, 107)
    ]
    docs = make_df(
        spark,
        TABLES["documents"],
        [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)],
    )
    for stage in (
        corpus_pipeline.cut_boilerplate,
        corpus_pipeline.keep_one_of_each_group,
    ):
        docs = stage(spark, docs, str(tmp_path))
    assert collect_sorted_rows(docs, "doc_id", "text") == [
        (0, texts[0]),
        *enumerate(texts[3:], start=3),
    ]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (
            corpus_pipeline.drop_toxic,
            [NAMELESS, *EDGE_CASE_IDS, LONG, REPEATED, REPEATED],
        ),
        (corpus_pipeline.drop_poor_quality, [NAMELESS, LONG, REPEATED, REPEATED]),
        (
            corpus_pipeline.cut_boilerplate,
            [NAMELESS, *EDGE_CASE_IDS, LONG, REPEATED, REPEATED],
        ),
        (
            corpus_pipeline.keep_one_of_each_group,
            [NAMELESS, *EDGE_CASE_IDS[:6], *EDGE_CASE_IDS[7:], LONG, REPEATED],
        ),
        (corpus_pipeline.pack, [NAMELESS, *EDGE_CASE_IDS, LONG, REPEATED, REPEATED]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, stage, kept
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (LONG, prose(1, 80_000)),
        *[(REPEATED, prose(2, 50), "en", "a")] * 2,
    ]
    rows.append((NAMELESS, prose(3, 50)))
    docs = with_conflicting_columns(
        make_df(spark, TABLES["documents"], rows),
        "kept",
        "score",
        "row",
        "toxic",
        "quality",
        "start",
    )
    result = stage(spark, docs, write_corpus(tmp_path))
    if stage is corpus_pipeline.pack:
        result = result.filter(F.col("start") == 0)
    else:
        assert result.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == kept
