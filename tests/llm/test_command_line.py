from tests.llm.corpora import EDGE_CASE_ROWS, documents
from wakeline.llm.__main__ import main


def test_cli_writes_job_output(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "in" / "documents.parquet")
    )
    main(["document_fingerprints", str(tmp_path / "in"), str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert (output_df.columns, output_df.count()) == (
        ["doc_id", "signature"],
        len(EDGE_CASE_ROWS),
    )
