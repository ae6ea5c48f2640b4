import numpy as np
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from modelyard.llm import jobs
from modelyard.llm.vocabulary import resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS


def write_documents(docs, data_dir):
    docs.withColumn("n_chars", length("text").cast("bigint")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, documents, small_data, tmp_path):
    sample_df = corpus_pipeline.keep_good_documents(
        spark, jobs.read_documents(spark, small_data), small_data
    )
    prose_df = sample_df.filter(
        length("text").between(1500, 4000) & ~col("text").rlike("[0-9|#!]")
    ).orderBy("doc_id")
    first, second, third = [
        row.text.replace("\n", " ") for row in prose_df.dropDuplicates(["lang"]).take(3)
    ]
    boilerplate = "This page may be shared with a link to its source."
    rows = [
        (1, f"{first}\n{boilerplate}"),
        (1, f"{first}\n{boilerplate}"),
        (2, f"{second}\n{boilerplate[:-1]}!"),
        (3, f"{first} {boilerplate}".replace(" ", "\t")),
        (4, f"{first}\nOnly this closing line differs from the first document."),
        # Dummy password, not a real credential.
        (None, f"{third} password=correct-horse"),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    data_dir = write_documents(documents(rows), tmp_path)
    output_dir = str(tmp_path / "out")
    pieces = corpus_pipeline.run(spark, data_dir, output_dir).orderBy("start").collect()

    token_ids = {piece.doc_id: [] for piece in pieces}
    for piece in pieces:
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    assert texts == {1: f"{first}\n{boilerplate}", 2: second, None: f"{third} [SECRET]"}
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{output_dir}/{stage_name}")
        assert stage_df.dtypes == jobs.read_documents(spark, data_dir).dtypes
        assert stage_df.filter("n_chars != length(text)").count() == 0

    output_files = set((tmp_path / "out").rglob("*.parquet"))
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == len(pieces)
    assert set((tmp_path / "out").rglob("*.parquet")) == output_files


def test_empty_corpus_produces_no_pieces(spark, documents, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(documents([]), tmp_path)).count()
        == 0
    )
