"""Corpus pipeline stages. Each stage is a function of `(spark, docs, data_dir)`."""

import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaferry.llm import jaccard, packing, pii
from metaferry.llm.bpe import BpeTokenizer
from metaferry.llm.frames import materialize_and_free_shuffles
from metaferry.llm.quality import QualityModel
from metaferry.llm.tables import read_table
from metaferry.llm.toxicity import ToxicityModel

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

PACKING_VOCABULARY = "byte_bpe_50k.json"
KEY_SETTING = "spark.metaferry.pseudonyms.secret"
TRIAL_KEY = "public trial key"

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def load_tokenizer(path: str) -> BpeTokenizer:
    """Load a tokenizer, resolving relative paths against the `TOKENIZER_DIR` env var, if set."""
    return BpeTokenizer.from_file(
        os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the session config, falling back to a public key for trial runs."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set, so anyone can undo the pseudonyms of this run.", KEY_SETTING
    )
    return TRIAL_KEY


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `data_dir`.

    Null and empty texts are kept. If no document is labelled toxic, nothing is dropped.
    """
    _limit_arrow_batch_size(spark)
    model = ToxicityModel.fit(docs, read_table(spark, data_dir, "labels"))
    return model.score(_nest_row_with_text(docs)).where("not is_toxic").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including null and blank texts."""
    _limit_arrow_batch_size(spark)
    return (
        QualityModel.fit(docs)
        .score(_nest_row_with_text(docs))
        .where("is_good")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    _limit_arrow_batch_size(spark)
    return jaccard.drop_near_duplicates(docs, words=5, similarity=0.8)


def pseudonymise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pseudonymise PII in `text` and adjust `n_chars` by the change in length. Keep all rows."""
    pseudonymised_df = pii.pseudonymise(
        _nest_row_with_text(docs), get_pseudonym_key(spark)
    )
    length_delta = F.zeroifnull(F.length("text") - F.length("row.text"))
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.col("row.n_chars") + length_delta,
    }
    return pseudonymised_df.select(
        *[updated_cols.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in the packed sequences."""
    _limit_arrow_batch_size(spark)
    chunks_df = packing.chunk_documents(docs, load_tokenizer(PACKING_VOCABULARY))
    return packing.pack(chunks_df.withColumn("ids_crc32", F.crc32("ids")))


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages in order on the `documents` table.

    Each stage's input is materialized as Parquet in the shared folder, so it is computed once no
    matter how often the stage reads it, and losing an executor recomputes at most part of one stage.
    """
    docs = read_table(spark, data_dir, "documents")
    for index, (name, stage) in enumerate(stages):
        docs = materialize_and_free_shuffles(docs) if index else docs
        log.info("Stage %s", name)
        docs = stage(spark, docs, data_dir)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    Each core holds several times the batch size in memory, which is costly at Spark's default.
    The setting is not restored, because a stage's result is evaluated lazily after it returns.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "7m")


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Return `(text, row)`, nesting the input columns so that added columns cannot collide."""
    return docs.select("text", F.struct("*").alias("row"))
