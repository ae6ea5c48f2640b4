import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from modelyard.llm import jobs
from modelyard.llm.language import LanguageProfiles, fit_profiles, gram_text
from tests.compare import read_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose

ALPHABETS = {"aa": "etaoinshrdlu", "bb": "uldrhsnioate", "cc": "оеаинтсрвл"}


def reference_profile(text, size):
    words = "".join(char.lower()[0] if char.isalpha() else " " for char in text).split()
    ngram_counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    return sorted(
        set(ngram_counts) - {" "}, key=lambda ngram: (-ngram_counts[ngram], ngram)
    )[:size]


def reference_prediction(text, profiles, size):
    doc_profile = reference_profile(text or "", size)
    if not doc_profile:
        return "und", 0
    distance, language = min(
        (
            sum(
                abs(rank - ngrams.index(ngram)) if ngram in ngrams else size
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, ngrams in profiles.items()
    )
    return language, pytest.approx(1 - distance / (size * len(doc_profile)))


def test_profiles_and_predictions_match_reference(table, documents):
    rows = [
        (name, generate_prose(seed, 300, alphabet))
        for name, alphabet in ALPHABETS.items()
        for seed in (0, 0, 1, 2)
    ]
    model = fit_profiles(
        table(
            "lang string, text string",
            *rows,
            (None, "zzz"),
            ("dd", "123"),
            ("aa", None),
        ),
        size=120,
    )
    profiles = {
        name: reference_profile(
            " ".join(text for lang, text in rows if lang == name), 120
        )
        for name in ALPHABETS
    }
    assert {
        name: list(map(gram_text, ngrams)) for name, ngrams in model.grams.items()
    } == profiles

    long_text = f"{generate_prose(5, 20_000, ALPHABETS['aa'])} {generate_prose(5, 50_000, ALPHABETS['cc'])}"
    texts = [*EDGE_CASE_TEXTS, "12 + 3", long_text]
    texts += [
        generate_prose(n, n, alphabet)
        for alphabet in ALPHABETS.values()
        for n in (1, 40)
    ]
    predictions = model.identify(
        documents([*enumerate(texts), (4, texts[4])])
    ).collect()
    assert len(predictions) == len(texts) + 1
    for doc_id, *prediction in predictions:
        assert tuple(prediction) == reference_prediction(texts[doc_id], profiles, 120)


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(
    table, documents
):
    tied_model = fit_profiles(
        table("lang string, text string", ("b", "same"), ("a", "same"))
    )
    assert tuple(tied_model.identify(documents([(None, "same")])).first()) == (
        None,
        "a",
        1.0,
    )
    assert tied_model.identify(documents([])).count() == 0
    empty_model = fit_profiles(table("lang string, text string"))
    assert empty_model == LanguageProfiles({}, 400)
    assert empty_model.identify(documents([(1, "x")])).first()[1:] == ("und", 0)


def test_predicted_languages_job_is_accurate_without_label_leakage(
    spark, data, tmp_path
):
    docs = read_pandas(data, "documents")
    held_out_ids = [
        doc_id
        for doc_id in docs.doc_id.tolist()
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    jobs.read_documents(spark, data).withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = (
        jobs.predicted_languages(spark, str(tmp_path))
        .toPandas()
        .merge(docs)
        .query("held_out")
    )
    assert (
        sorted(predictions.doc_id) == sorted(held_out_ids)
        and (predictions.lang_pred == predictions.lang).mean() > 0.95
    )
