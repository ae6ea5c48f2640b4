"""Jobs that run the operators on stored tables. Each takes ``(spark, data_dir)`` and returns row-level results.

``documents`` has doc_id, text, lang, source and n_chars; ``embeddings`` has vec_id, embedding and label. Large outputs
are reported as digests, which is enough to compare two runs. Tokenizer files are read from TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from modelyard.llm import (
    bpe,
    language,
    line_dedup,
    packing,
    quality,
    secret_scan,
    simhash,
    top_k,
    training_order,
)
from modelyard.llm.embedding_dedup import near_duplicate_vectors
from modelyard.llm.manifest import Manifest, build_manifest
from modelyard.llm.periodic_runs import find_runs
from modelyard.llm.url_lists import evaluate_captures
from modelyard.llm.vocabulary import resolve_tokenizer_path
from modelyard.plans.workspace import resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def filtered_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each row of ``captures`` against the ``url_entries`` in effect at fetch time."""
    return evaluate_captures(
        *(
            spark.read.parquet(f"{data_dir}/{name}.parquet")
            for name in ("captures", "url_entries")
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        (length("ids") / bpe.ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and compression ratios, and whether it passes the quality filter."""
    return quality.assess_quality(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within two edits of an earlier line in the corpus."""
    return line_dedup.find_duplicate_lines(read_documents(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets. ``base_sha256`` covers only the spans found by pattern matching."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each chunk."""
    chunks = packing.pack_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on two thirds of the documents and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.fit_profiles(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as binary token shards in a shuffled training order, and return each sequence's position."""
    folder = resolve_output_folder(spark, output_dir, "training-shards")
    docs = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    return training_order.write_training_shards(
        docs, tokenizer_path, folder.path, end_id=END_OF_TEXT_ID
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by inner product for each embedding whose id is divisible by 50."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(col("embedding"), 256).alias("embedding")
    )
    return top_k.top_inner_products(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of repeated word sequences, and its text with each run collapsed to one period."""
    return find_runs(read_documents(spark, data_dir))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.98, and keep the smallest id per connected component."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def audited_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the documents against the output folder's manifest, building it on the first run, and return proofs."""
    folder = resolve_output_folder(spark, output_dir, "manifest")
    docs = read_documents(spark, data_dir)
    if folder.has("manifest.json"):
        return Manifest.load(folder).audit(docs)
    return build_manifest(docs, output_dir=folder.path).prove()
