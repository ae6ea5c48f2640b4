"""Build packed training windows from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the columns of ``docs``. See each stage's
operator for how it handles nulls, empty or long text, ties and duplicate rows. Extra columns pass through regardless
of their names, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from modelyard.llm import line_dedup, packing, quality, secret_scan, simhash
from modelyard.llm.jobs import BYTE_TOKENIZER, read_documents
from modelyard.llm.vocabulary import resolve_tokenizer_path
from modelyard.plans.workspace import resolve_output_folder, scratch_tables
from modelyard.session import build_session


def keep_good_documents(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    rules: quality.QualityRules = quality.QualityRules(),
) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible. Null or empty text counts as too short."""
    return quality.filter_by_quality(docs, rules)


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line. Rows with null text are preserved.

    Documents that lose most of their text are dropped: the remainder no longer resembles the original, so the next
    stage could not detect it as a near-duplicate.
    """
    return _refresh_char_count(
        line_dedup.drop_duplicate_lines(
            docs, line_dedup.LineDedupConfig(max_lost_share=0.5)
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and high-entropy tokens. No rows are dropped, and null text stays null."""
    return _refresh_char_count(secret_scan.mask_secrets(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token windows, returning one row per segment with its token IDs.

    Null text produces only the EOS token.
    """
    return packing.pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER)
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_duplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("packing", pack_windows),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages: Sequence = STAGES,
) -> DataFrame:
    """Run the stages on ``documents`` and write each result. Reruns in the same ``output_dir`` skip completed stages.

    To override settings, pass ``stages`` with a function such as ``partial(keep_good_documents, rules=...)``.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in stages:
        if not folder.has_table(name):
            with scratch_tables(spark):
                folder.write_table(name, stage(spark, docs, sf_dir))
        docs = folder.read_table(name)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where each stage's table is kept")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
