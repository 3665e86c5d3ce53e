"""Test the pipeline stages in sequence, and run every query on empty tables."""

import pytest

import corpus_pipeline
from lendlake.llm import __main__ as command_line
from lendlake.llm import secrets
from lendlake.llm.corpus import read_documents
from lendlake.scratch import materialize
from tests.llm.corpora import sample_rows, sample_texts, write_corpus
from tests.llm.test_packing import reference_pieces, validate_and_count_sequences
from tests.support import index_by_key, records, sample_dir, collect_tuples

QUERIES = {"pipeline": corpus_pipeline.run, **command_line.QUERIES}
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = sample_texts()
    quality_texts = {
        texts[label["doc_id"]] for label in sample_rows("labels") if label["quality"]
    }
    sorted_texts = sorted(quality_texts, key=lambda text: (-len(text), text))
    # Build new texts by reversing the word order of high-quality documents. The password is a dummy value.
    a, b, c, d, e = (
        " ".join(text.split(" ")[:300][::-1]) for text in sorted_texts[:10:2]
    )
    injected = {
        1000: a,
        1001: a.replace(" ", " changed ", 2),
        1002: f"{b}<{c[:400]}>",
        1003: f"[{c[:400]}]{d}",
        1004: f"{e} password=9f3ac07e51b2d84c6a",
        1005: "Buy$$$ now*** the&&& " * 100,
    }
    rows = [
        *sample_rows("documents"),
        *[(doc_id, text, "en", "web", len(text)) for doc_id, text in injected.items()],
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows, labels=sample_rows("labels"))

    docs_df, stage_outputs = read_documents(spark, corpus_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.schema == read_documents(spark, corpus_dir).schema
        stage_outputs.append(
            {
                doc_id: row["text"]
                for doc_id, row in index_by_key(docs_df, "doc_id").items()
            }
        )
    filtered, deduplicated, spans_removed, redacted = (
        {doc_id: output[doc_id] for doc_id in injected if doc_id in output}
        for output in stage_outputs
    )
    assert filtered == {
        doc_id: text for doc_id, text in injected.items() if doc_id != 1005
    }
    assert deduplicated == {
        doc_id: text for doc_id, text in filtered.items() if doc_id != 1001
    }
    assert spans_removed == {**deduplicated, 1002: f"{b}<>", 1003: f"[]{d}"}
    assert redacted == {**spans_removed, 1004: f"{e} password={secrets.REDACTION}"}
    assert all(row["n_chars"] == len(row["text"]) for row in records(docs_df))

    packed = records(corpus_pipeline.run(spark, corpus_dir))
    assert sorted(tuple(row.values())[:5] for row in packed) == sorted(
        reference_pieces(stage_outputs[-1].items(), 4096)
    )
    assert validate_and_count_sequences(packed, 4096) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, tmp_path_factory, side_by_side, name):
    assert (
        side_by_side(
            lambda name: collect_tuples(
                QUERIES[name](spark, write_corpus(tmp_path_factory.mktemp("empty")))
            )
        )
        == []
    )


def test_cli_writes_query_result(spark, tmp_path):
    command_line.main(["quality_rules", sample_dir("sf0.001"), str(tmp_path / "out")])
    assert (
        index_by_key(spark.read.parquet(str(tmp_path / "out")), "doc_id").keys()
        == sample_texts().keys()
    )
