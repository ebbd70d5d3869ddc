"""Jobs that run the operators with production settings on the full tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaferry.llm import bpe, jaccard, packing, pii
from metaferry.llm.embedding_dedup import embedding_components
from metaferry.llm.language import LanguageModel
from metaferry.llm.neighbours import nearest_neighbours
from metaferry.llm.quality import QualityModel
from metaferry.llm.stages import PACKING_VOCABULARY, load_tokenizer, get_pseudonym_key
from metaferry.llm.tables import read_table
from metaferry.llm.toxicity import ToxicityModel


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    `score` is the margin over the runner-up, and `is_rejected` flags low-margin predictions.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.where(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("lang_best").alias("lang_pred"),
        F.col("margin").alias("score"),
        "is_rejected",
    )


def pack_documents(
    spark: SparkSession, data_dir: str, *, tokenizer: str = PACKING_VOCABULARY
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its checksum."""
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), load_tokenizer(tokenizer)
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, *, words: int = 3, similarity: float = 0.9
) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.jaccard_components(docs, words=words, similarity=similarity)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of `every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on heuristics without labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = QualityModel.fit(docs).score(docs)
    return scored.select("doc_id", "quality_score", F.col("is_good").alias("kept"))


def embedding_duplicate_classes(
    spark: SparkSession, data_dir: str, *, cosine: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster, and whether to keep it."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), cosine=cosine
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity from 0 to 3, training on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    scored = ToxicityModel.fit(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select("doc_id", "severity", "grade", "p_toxic", "is_toxic")


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, plus the replacement count and kinds."""
    pseudonymised = pii.pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    kinds = F.array_join(F.array_sort(F.array_distinct("pseudonyms.kind")), ",")
    return pseudonymised.select(
        "doc_id", "text", F.size("pseudonyms").alias("n_replaced"), kinds.alias("kinds")
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer: str = "word_bpe_49k.json"
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_tokenizer(tokenizer)
    )
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
