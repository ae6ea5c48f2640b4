"""Resumable batch scoring that processes files in waves and writes one output per input file."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    lit,
    pmod,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)

from modelyard.plans.folders import Folder
from modelyard.plans.sizing import core_count, create_local_dataframe

FILES_PER_WAVE = 100_000
# Each wave rescans the input, so cap the number of waves and let the wave size grow instead.
MAX_WAVES = 8


def transform_files(
    records_df: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    folder: Folder,
    files_per_wave: int = FILES_PER_WAVE,
) -> DataFrame:
    """Score the pending files and return the results for all completed files.

    ``records_df`` has ``file_id, path, record_no, text`` with one JSON object per row. ``score`` adds ``malformed``
    and ``prediction``. Each wave (batch of files) writes a folder containing:

    * ``outputs/file_id=<id>/``: a file's records joined to their predictions, as JSON lines in input order;
    * ``rejected``: the malformed records;
    * ``results``: valid and malformed records in one table.

    A wave is committed only once its marker is written to ``finished``. A rerun overwrites uncommitted waves.
    """

    def score_records(df: DataFrame) -> DataFrame:
        prediction = when(~col("malformed"), col("prediction")).alias("prediction")
        return score(df).select(
            "file_id", "path", "record_no", "text", "malformed", prediction
        )

    schema = score_records(records_df).schema

    def read_committed_results() -> DataFrame:
        paths = [
            folder.path_of(f"{wave}/results") for wave in (folder / "finished").names()
        ]
        return (
            folder.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(folder.spark, [], schema)
        )

    n_committed = len((folder / "finished").names())
    pending_df = records_df.join(
        read_committed_results().select("file_id").distinct(), "file_id", "left_anti"
    )
    n_waves = min(
        MAX_WAVES,
        math.ceil(
            pending_df.agg(count_distinct("file_id")).first()[0] / files_per_wave
        ),
    )
    for wave_index in range(n_waves):
        wave = f"wave-{n_committed + wave_index:06d}"
        in_wave = pmod(xxhash64("file_id"), lit(n_waves)) == wave_index
        _write_wave(score_records(pending_df.filter(in_wave)), folder / wave)
        folder.write_text(f"finished/{wave}", "")
    return read_committed_results()


def _write_wave(results: DataFrame, wave: Folder) -> None:
    results = wave.write_table("results", results)
    wave.write_table(
        "rejected",
        results.filter("malformed").select("file_id", "path", "record_no", "text"),
    )
    # The record is already JSON, so embed it verbatim.
    prediction_json = to_json(
        struct("record_no", "prediction"), {"ignoreNullFields": "false"}
    )
    line = concat(lit('{"record":'), "text", lit(","), substr(prediction_json, lit(2)))
    sort_keys = ["file_id", "record_no"]
    valid_df = results.filter(~col("malformed"))
    sorted_df = valid_df.repartitionByRange(
        core_count(results), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    writer = (
        sorted_df.select("file_id", line.alias("line"))
        .write.mode("overwrite")
        .partitionBy("file_id")
    )
    writer.option("partitionOverwriteMode", "static").text(wave.claim("outputs"))
