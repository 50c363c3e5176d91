"""End-to-end tests for the jobs and the pipeline, run against directories of Parquet tables."""

import random
import re
from itertools import accumulate
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from starmart.crosscheck import build_duckdb_sql
from starmart.llm import jobs, pii, stages
from starmart.sources.scratch import materialize
from tests.compare import assert_same_table, get_query_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    tokenizer_pair,
    collect_sorted_rows,
    write_tables,
)

PIECES_SCHEMA = "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,offset:bigint"
EXPECTED_SCHEMAS = {
    jobs.language_id: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    jobs.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string",
    jobs.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string",
    jobs.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    jobs.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    jobs.token_file_listing: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    jobs.packed_pieces: PIECES_SCHEMA,
    corpus_pipeline.run: PIECES_SCHEMA,
}


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    texts = [*EDGE_CASE_TEXTS, *["X marks " * 15] * 2]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=list(enumerate(texts)),
        benchmark=[(1, "x"), (2, None)],
    )


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, job):
    result = job(spark, write_tables(tmp_path))
    assert result.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[job]}")
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_query_plan(result, "simple"),
    )
    assert result.collect() == []


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job",
    [jobs.benchmark_contamination, jobs.repeated_passages],
    ids=lambda job: job.__name__,
)
def test_jobs_match_duckdb_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_table(
            job(spark, data_dir),
            conn.sql(build_duckdb_sql(job.__name__)).to_arrow_table(),
        )


def test_predicts_held_out_language_and_quality_labels(spark, sample_dir):
    def get_held_out_predictions(job, table: str) -> pd.DataFrame:
        ground_truth = pd.read_parquet(f"{sample_dir}/{table}.parquet")
        return job(spark, sample_dir).where("held_out").toPandas().merge(ground_truth)

    assert (
        get_held_out_predictions(jobs.language_id, "documents")
        .eval("lang_pred == lang")
        .mean()
        > 0.98
    )
    assert (
        get_held_out_predictions(jobs.quality_scores, "labels")
        .eval("predicted == quality")
        .mean()
        > 0.97
    )


def test_pii_counts_and_hashes_match_brute_force(spark, sample_dir):
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    for row in jobs.personal_data(spark, sample_dir).collect():
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_high_confidence_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == brute_force.sha256(
            ",".join(spans)
        ) and row.spans.startswith(",".join(spans))
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )


def test_materialized_votes_give_same_spans_without_rescanning_input(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    edge_case_df = make_dataframe(
        spark, "documents", [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    documents = documents.union(edge_case_df.select("doc_id", "text"))
    actual = pii.find_personal_data(documents)
    assert not set(actual.inputFiles()) & set(documents.inputFiles())
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        pii.find_personal_data(documents, pii.fit_span_classifier(documents))
    )


def test_neighbour_search_has_high_recall_on_unclustered_embeddings(spark, sample_dir):
    vectors = (
        pd.read_parquet(f"{sample_dir}/embeddings.parquet")
        .set_index("vec_id")
        .embedding.to_dict()
    )
    queries = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    expected = {
        (query, vec_id)
        for query in queries
        for vec_id, _ in brute_force.nearest(vectors, query, 5)
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_tree_model_blocks_spam_like_urls_with_no_matching_rule(spark, tmp_path):
    # The hostnames are synthetic.
    hosts = [
        f"{name}{i}.example.org"
        for name in ("news", "big-casino-")
        for i in range(100, 140)
    ]
    hosts.append("big-kasino-123.example.org")
    pages = [
        (page_id, f"https://{host}/{page_id}") for page_id, host in enumerate(hosts)
    ]
    verdicts = jobs.url_verdicts(spark, write_tables(tmp_path, pages=pages)).select(
        "host", "rule", "verdict"
    )
    assert collect_sorted_rows(verdicts) == collect_sorted_rows(
        (host, None, "block" if "-" in host else "allow") for host in hosts
    )


def test_fingerprints_and_checksums_of_edge_case_texts(spark, odd_dir):
    texts = pd.read_parquet(f"{odd_dir}/documents.parquet").text.tolist()
    fingerprints = [
        row.fingerprint
        for row in sorted(jobs.near_duplicates(spark, odd_dir).collect())
    ]
    assert fingerprints == [f"{brute_force.fingerprint(text):016x}" for text in texts]

    def encode_texts(tokenizer: str, eos_id: int) -> list[np.ndarray]:
        encodings = tokenizer_pair(tokenizer)[1].encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        return [np.array([*encoding.ids, eos_id], "<u4") for encoding in encodings]

    ids = encode_texts("word_bpe_49k.json", 2)
    expected = zip(
        range(len(ids)),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(crc32, ids),
    )
    assert sorted(
        map(tuple, jobs.token_file_listing(spark, odd_dir).collect())
    ) == list(expected)
    ids, pieces = (
        encode_texts("byte_bpe_50k.json", 0),
        jobs.packed_pieces(spark, odd_dir).collect(),
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids))
    assert all(
        piece.ids_crc32 == crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 80) for _ in range(12)]
    question = generate_text(rng, 15)
    # The email address is synthetic.
    dirty_texts = [
        "1234 ...",
        None,
        clean_texts[0].upper(),
        f"{generate_text(rng, 40)} {question}",
        f"{generate_text(rng, 40)} kim@example.org",
    ]
    rows = [
        (doc_id, text, "aa", "web", len(text or ""))
        for doc_id, text in enumerate(clean_texts + dirty_texts)
    ]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, question)])

    masked = dirty_texts[-1].replace("kim@example.org", "<EMAIL>")
    remaining_by_stage = [
        rows[14:],
        rows[15:],
        rows[16:],
        [(16, masked, "aa", "web", len(masked))],
    ]
    documents = make_dataframe(spark, "documents", rows)
    for (name, stage), remaining_rows in zip(
        corpus_pipeline.STAGES, remaining_by_stage
    ):
        documents = materialize(stage(spark, documents, data_dir), name)
        assert collect_sorted_rows(documents) == collect_sorted_rows(
            make_dataframe(spark, "documents", rows[:12] + remaining_rows)
        ), name

    pieces = corpus_pipeline.STAGES[-1][1](spark, documents, data_dir).collect()
    assert sorted(piece.doc_id for piece in pieces) == [*range(12), 16]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(pieces)


def test_filtering_stages_preserve_columns_whose_names_need_quoting(spark, odd_dir):
    extra_columns = [
        lit("extra").alias(name)
        for name in ("a.b", "back`tick", "with space", "Row", "KEY")
    ]
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").select(
        "*", *extra_columns
    )
    for stage in (
        stages.keep_known_languages,
        stages.drop_near_duplicates,
        stages.drop_contaminated,
    ):
        result = stage(spark, documents, odd_dir)
        assert result.columns == documents.columns and result.first()[
            -len(extra_columns) :
        ] == ("extra",) * len(extra_columns)


def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_dir):
    long_text = generate_text(random.Random(2), 50_000)
    duplicate_row = (5, long_text[:400], "aa")
    blank_rows = [(1, None), (2, "")]
    rows = [*blank_rows, duplicate_row, duplicate_row, (None, long_text, "aa")]
    expected_by_stage = [rows[2:], [blank_rows[0], *rows[3:]], rows, rows]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        result = stage(spark, make_dataframe(spark, "documents", rows), odd_dir)
        assert collect_sorted_rows(result) == collect_sorted_rows(
            make_dataframe(spark, "documents", expected)
        ), name
    pieces = corpus_pipeline.STAGES[-1][1](
        spark, make_dataframe(spark, "documents", rows), odd_dir
    )
    assert collect_sorted_rows(
        pieces.where("start = 0").select("doc_id")
    ) == collect_sorted_rows(row[:1] for row in rows)
