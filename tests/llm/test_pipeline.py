"""The corpus pipeline over odd rows, stage by stage."""

import corpus_pipeline
from salescope.llm import bpe


def test_every_stage_takes_odd_rows_and_empty_tables(spark, odd, nothing):
    for name, stage in corpus_pipeline.STAGES:
        added = ["ids"] if name == "token ids" else []
        assert stage(spark, odd, "").columns == odd.columns + added
        assert stage(spark, nothing, "").isEmpty()


def test_run_keeps_clean_documents_and_ends_with_token_ids(spark, scratch):
    text = "On day {0} the keeper of house {0} wrote to her sister that all was well and the garden number {0} was in bloom."
    rows = [(i, " ".join(text.format(i * 100 + k) for k in range(5)), "web") for i in range(40)]
    rows.append((40, rows[3][1], "web"))
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in found.collect()) == list(range(40))
    path = bpe.tokenizer_file()
    assert bpe.decode(found, "ids", path, "decoded").filter("decoded != text").isEmpty()
