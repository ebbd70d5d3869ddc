"""Per-stage and end-to-end tests for the corpus pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from metaferry.llm import stages
from metaferry.llm.__main__ import main
from metaferry.sources.local import create_local_dataframe
from tests.llm.corpus import apply_random_edits, make_toxic_text, junk, prose
from tests.llm.test_bpe import both
from tests.support import assert_rows_equal, rows

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, is_toxic string, row string"
)

# The email address is synthetic.
PII_TEXT = f"{prose(500)} Write to jo.doe@example.org by 1/2/2020."
CLEAN_DOCS = dict(enumerate([*map(prose, range(100)), PII_TEXT]))
TOXIC_DOCS = {n: make_toxic_text(n, 4) for n in range(200, 240)}
LOW_QUALITY_DOCS = {n: junk(n) for n in range(300, 325)} | {325: None, 326: ""}
DUPLICATE_DOCS = {400: prose(1), 401: apply_random_edits(prose(2), 1, 1)}


def make_document_rows(texts: dict) -> list[tuple]:
    return [
        (doc_id, text, None, text and len(text) or None, "mine", None)
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = create_local_dataframe(
        spark,
        make_document_rows(CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS),
        DOCUMENTS_SCHEMA,
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n in TOXIC_DOCS)) for n in range(0, 400, 2)]
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_packs_only_clean_deduplicated_pseudonymised_text(spark, data_dir):
    decode = both(stages.PACKING_VOCABULARY)[1].decode
    packed = corpus_pipeline.run(spark, data_dir).collect()
    texts = {
        row.doc_id: decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in packed
    }
    assert "jo.doe" not in texts[100] and "@example.org" in texts[100]
    assert texts | {100: PII_TEXT} == CLEAN_DOCS


@pytest.mark.parametrize(
    ("stage", "unwanted"),
    [(stages.drop_toxic, TOXIC_DOCS), (stages.drop_low_quality, LOW_QUALITY_DOCS)],
)
def test_filter_preserves_duplicate_rows_and_columns_with_conflicting_names(
    spark, data_dir, stage, unwanted
):
    docs = create_local_dataframe(
        spark, make_document_rows(CLEAN_DOCS | unwanted) * 2, DOCUMENTS_SCHEMA
    )
    assert_rows_equal(stage(spark, docs, data_dir), make_document_rows(CLEAN_DOCS) * 2)


def test_pseudonymise_preserves_rows_and_updates_n_chars(spark, data_dir):
    docs = create_local_dataframe(
        spark, make_document_rows({1: PII_TEXT, 2: None, 3: ""}) * 2, DOCUMENTS_SCHEMA
    )
    result_df = stages.pseudonymise(spark, docs, data_dir)
    assert result_df.dtypes == docs.dtypes
    assert_rows_equal(
        result_df,
        make_document_rows({doc_id: text for doc_id, text, *_ in rows(result_df)}) * 2,
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    docs = create_local_dataframe(spark, [], DOCUMENTS_SCHEMA)
    result_df = stage(spark, docs, data_dir)
    assert result_df.isEmpty() and (
        name == "packing" or result_df.dtypes == docs.dtypes
    )


def test_job_runs_from_cli(spark, data_dir, output_dir):
    main(["score_toxicity", data_dir, output_dir], spark)
    flagged_df = spark.read.parquet(output_dir).where("is_toxic").select("doc_id")
    assert_rows_equal(flagged_df, [(doc_id,) for doc_id in TOXIC_DOCS])
