"""The corpus operators applied to a folder of tables: documents, labels, pages and embeddings.

Each job takes the session and the folder and returns one row per input row, or per
piece of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscreen.llm import embedding_dedup, hidden_markov, languages, mixing, packing, quality_votes, resampling, simhash, sketches, token_files, toxicity, warc_archive
from cardscreen.llm.corpus import id_remainder, read_corpus
from cardscreen.llm.tokens import default_tokenizer
from cardscreen.session import scratch_path


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in sequences of power-of-two length."""
    return packing.pack(read_corpus(spark, folder, "documents"), default_tokenizer(), with_ids=False)


def toxicity_index(spark: SparkSession, folder: str) -> toxicity.ExampleIndex:
    """Index of the labelled documents outside the held-out third."""
    documents, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    learned = labels.where(id_remainder("doc_id", 3) != 1).select("doc_id", "toxic")
    return toxicity.fit(documents.select("doc_id", "text").join(learned, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    documents = read_corpus(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_index(spark, folder), keep=["doc_id"])
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record."""
    path = scratch_path(spark, "web-archive")
    warc_archive.write_archive(read_corpus(spark, folder, "pages"), path)
    return warc_archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    plan = mixing.mixing_plan(read_corpus(spark, folder, "documents"))
    rows = plan.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("row_count"))))
    return rows.select("doc_id", F.col("words").alias("size"), "source_size", "target", (F.col("copies") * F.col("words")).alias("taken"), "source")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the ids is held out from learning."""
    documents = read_corpus(spark, folder, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 7) == 2, F.lit(False))
    scored = hidden_markov.score(documents.select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, compared with each other and with the next document."""
    return sketches.edited_fingerprints(read_corpus(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings."""
    return embedding_dedup.near_duplicates(read_corpus(spark, folder, "embeddings"))


def text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents by SimHash."""
    return simhash.near_duplicates(read_corpus(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    documents = read_corpus(spark, folder, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    predicted = languages.identify(documents.select("doc_id", "text"), documents.where(~held_out).select("text", "lang"), keep=["doc_id"])
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to seekable files and read them back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_corpus(spark, folder, "documents"), path, default_tokenizer())
    return token_files.read_token_files(spark, path, with_ids=False)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts and draw a quarter of them."""
    return resampling.resample(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by weighed votes of simple rules."""
    return quality_votes.judge(read_corpus(spark, folder, "documents"))
