"""Test the corpus pipeline end to end, checking each stage's filtering and output."""

from pyspark.sql import functions as F

import corpus_pipeline
from blocktally.llm import decontamination
from blocktally.llm.tokenizer_files import load_tokenizer
from blocktally.workspace import materialise
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    documents,
    make_numbered_rows,
    make_edge_case_rows,
)
from tests.tables import make_df


def write_benchmark(spark, data_dir, items):
    df = make_df(spark, "item_id bigint, text string", list(enumerate(items)))
    df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    text_gen = TextGenerator()
    clean_texts = [text_gen.text() for _ in range(6)] + [text_gen.sentence(300)]
    unique_text = text_gen.text()
    item = text_gen.sentence(30)
    texts = [f"{text}\nSubscribe to our newsletter" for text in clean_texts]
    texts += [
        f"{unique_text}\n{clean_texts[0]}",
        "Too short.",
        clean_texts[1],
        f"{clean_texts[6]} And more.",
    ]
    texts += [f"{text_gen.text()} {item}"]
    write_benchmark(spark, tmp_path, [item])
    docs = documents(spark, make_numbered_rows(texts)).withColumn(
        "n_chars", F.length("text").cast("long")
    )

    schema = docs.schema.simpleString()
    remaining_ids = set(range(12))
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, range(8, 12)):
        docs = materialise(stage(spark, docs, str(tmp_path)))
        remaining_ids.remove(dropped_id)
        assert docs.schema.simpleString() == schema
        assert_rows(docs.select("doc_id"), [(doc_id,) for doc_id in remaining_ids])

    expected_docs = list(enumerate([*clean_texts, unique_text]))
    tokenizer = load_tokenizer()
    assert_rows(
        docs,
        [
            (n, x, "web", *["clash"] * len(CONFLICTING_COLUMNS), len(x))
            for n, x in expected_docs
        ],
    )
    tokens = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).select(
        "doc_id", "ids"
    )
    assert_rows(
        tokens, [(doc_id, tokenizer.encode(text).ids) for doc_id, text in expected_docs]
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    write_benchmark(spark, tmp_path, [TextGenerator().sentence(30), None])
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    results = [stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    counts = [len(result.collect()) for result in results]
    assert counts == [6, len(rows), len(rows) - 1, len(rows), len(rows)]


def test_decontamination_fits_idf_and_basis_on_all_documents(
    spark, tmp_path, monkeypatch
):
    input_sizes = []

    def record_input_size(func):
        def wrapper(texts, *args):
            input_sizes.append(
                tuple(texts.selectExpr("count(*)", "sum(length(text))").first())
            )
            return func(texts, *args)

        return wrapper

    for name in ("inverse_document_frequencies", "fit_basis"):
        monkeypatch.setattr(
            decontamination, name, record_input_size(getattr(decontamination, name))
        )
    write_benchmark(spark, tmp_path, [TextGenerator().sentence(30)])
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)) || ' ', 1500) text"
    )
    assert corpus_pipeline.decontaminate(spark, docs, str(tmp_path)).count() == 400
    assert input_sizes == [(400, 400 * 33 * 1500)] * 2


def test_empty_table(spark, tmp_path):
    write_benchmark(spark, tmp_path, [])
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").collect()
        == []
    )
