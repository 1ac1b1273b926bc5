import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import to_multiset, documents, generate_text, get_tokenizer_path
from tests.rows import make_df
from wakeline.llm import queries
from wakeline.llm.corpus import LABELS_SCHEMA, read_documents
from wakeline.llm.exact_dedup import drop_exact_duplicates
from wakeline.llm.sharding import write_shards
from wakeline.llm.simhash import drop_near_duplicates
from wakeline.sources.scratch import materialize

CLEAN_DOCS = {doc_id: generate_text(doc_id, 400) for doc_id in range(120)}
# Synthetic texts, deliberately corrupted for the test.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 200).upper().replace(" ", "!! ")
    for doc_id in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: CLEAN_DOCS[1], 302: CLEAN_DOCS[2] + " too"}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}")
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS).items()
    ]
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 2 and doc_id > 10
    ]
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def collect_stage_results(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), "stage")
        results.append(docs_df)
    return results


def test_each_stage_produces_expected_output(spark, planted_dir):
    docs_df = read_documents(spark, planted_dir)
    *stage_dfs, tokens_df = collect_stage_results(spark, docs_df, planted_dir)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row.doc_id for row in df.collect()] for df in stage_dfs
    )
    assert sorted(filtered_ids) == [*CLEAN_DOCS, *DUPLICATE_DOCS]
    assert sorted(exact_dedup_ids) == sorted(set(filtered_ids) - {1, 300})
    assert sorted(near_dedup_ids) == sorted(set(exact_dedup_ids) - {302})
    assert {mixed_ids.count(doc_id) for doc_id in near_dedup_ids} == {0, 1, 2} and len(
        mixed_ids
    ) == pytest.approx(180, abs=2)

    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BPE_FILE))
    texts = CLEAN_DOCS | DUPLICATE_DOCS
    expected = to_multiset(
        (
            doc_id,
            reference_tokenizer.encode(texts[doc_id], add_special_tokens=False).ids,
        )
        for doc_id in mixed_ids
    )
    assert to_multiset(tokens_df.select("doc_id", "ids")) == expected
    assert to_multiset(corpus_pipeline.run(spark, planted_dir)) == to_multiset(
        tokens_df
    )


def test_edge_case_rows_and_extra_columns_pass_through(spark, odd_docs, planted_dir):
    *stage_dfs, tokens_df = collect_stage_results(spark, odd_docs, planted_dir)
    assert all(
        df.dtypes == odd_docs.dtypes
        and set(to_multiset(df)) <= set(to_multiset(odd_docs))
        for df in stage_dfs
    )
    assert [df.count() for df in stage_dfs[:3]] == [15, 11, 10]
    assert to_multiset(tokens_df.select("doc_id")) == to_multiset(
        stage_dfs[-1].select("doc_id")
    )


def test_empty_input(spark, no_docs, planted_dir):
    assert all(
        df.isEmpty() for df in collect_stage_results(spark, no_docs, planted_dir)
    )


def test_operators_chain_without_materializing_stages(odd_docs, tmp_path):
    deduplicated_df = drop_near_duplicates(
        drop_exact_duplicates(odd_docs), max_distance=3
    )
    written_df = write_shards(
        deduplicated_df, str(tmp_path / "shards"), capacity=1 << 30
    )
    assert sorted(written_df.select("shard", "slot").collect()) == [
        (0, slot) for slot in range(10)
    ]
