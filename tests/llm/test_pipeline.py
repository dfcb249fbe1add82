"""End-to-end pipeline tests on a corpus with one injected test case per stage. The secret is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from rxlake.llm.__main__ import main
from rxlake.llm.vocabulary import get_tokenizer_path
from rxlake.storage.scratch import materialize
from tests.llm.support import (
    COLLIDING_COLUMNS,
    write_data_folder,
    make_document_table,
    make_label_table,
    make_labelled_corpus,
    prose,
)
from tests.support import rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts, labels = zip(*make_labelled_corpus(0, 120))
    text_with_secret = (
        prose(random.Random(1), 200) + " With password = madeUpForThisTest it ends."
    )
    injected_docs = {
        120: None,
        121: "",
        122: texts[1].replace(" ", "  "),
        123: text_with_secret,
    }
    ids = [*range(120), *injected_docs, 2]
    sources = ["books" if doc_id % 10 else None for doc_id in ids]
    table = make_document_table(
        [*texts, *injected_docs.values(), texts[2]], ids, sources
    )
    for name in COLLIDING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table)))
    data_dir = write_data_folder(
        tmp_path, documents=table, labels=make_label_table(labels)
    )

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    filtered, deduplicated, redacted, mixed = (
        sorted(rows(df, "doc_id", "text", "n_chars")) for df in results[1:-1]
    )

    high_quality_ids = [doc_id for doc_id, label in enumerate(labels) if label]
    assert [doc_id for doc_id, *_ in filtered] == sorted(
        [*high_quality_ids, 2, 122, 123]
    )
    assert [doc_id for doc_id, *_ in deduplicated] == [*high_quality_ids, 123]
    redacted_text = text_with_secret.replace("password = madeUpForThisTest", "[ASSIGN]")
    assert redacted == [*deduplicated[:-1], (123, redacted_text, len(redacted_text))]
    copy_counts = Counter(mixed)
    assert {copy_counts[row] for row in redacted if row[0] % 10 == 0} == {3}
    assert {copy_counts[row] for row in redacted if row[0] % 10} == {0, 1}
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert sorted(rows(results[-1], "doc_id", "ids")) == [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text, _ in mixed
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, documents=make_document_table([]), labels=make_label_table([])
    )
    assert rows(corpus_pipeline.run(spark, data_dir)) == []


def test_cli_writes_query_output(spark, tiny_dir, tmp_path):
    main(["secret_findings", "--data", tiny_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200
