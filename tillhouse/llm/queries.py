"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs on a full table with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.documents import in_fold, read_corpus_table, select_texts
from tillhouse.llm.embedding_dedup import embedding_duplicates
from tillhouse.llm.language_model import fit_language_model, score_documents
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import Mix, cycling_weights, mix_sources
from tillhouse.llm.near_duplicates import near_duplicates
from tillhouse.llm.subwords import SubwordClassifier
from tillhouse.llm.token_store import read_token_store, write_token_store
from tillhouse.llm.tokenizer import vocabulary_path
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.operators.frames import spread
from tillhouse.session import job_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return read_corpus_table(spark, data_dir, "documents")


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train a toxicity classifier on the labels in ``data_dir``, holding out 25% of them."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_toxicity(read_documents(spark, data_dir), labels.filter(~in_fold(2, 4)))


def standard_mix(docs: DataFrame) -> Mix:
    """Sample 1.5 times the corpus size, with round-robin source weights 3, 1, 2 and at most two passes per source."""
    return mix_sources(docs, cycling_weights(3, 1, 2), total_share=1.5, max_passes=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of ``held_out`` rows are not used in training and can evaluate the model."""
    scores = score_toxicity(
        spread(read_documents(spark, data_dir)), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.8
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with checksums of its token ids and decoded text."""
    docs = spread(read_documents(spark, data_dir))
    return encode_documents(docs, vocabulary_path(WORD_VOCABULARY), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files, then read back each document's offset, token count and checksum."""
    path = job_folder(spark, "token-store")
    write_token_store(
        read_documents(spark, data_dir),
        path,
        vocabulary_path(BYTE_VOCABULARY),
        end_id=0,
    )
    stored = read_token_store(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus and return each document's text and removed line count."""
    deduplicated = remove_repeated_lines(select_texts(read_documents(spark, data_dir)))
    return deduplicated.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    return standard_mix(read_documents(spark, data_dir)).usage()


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings that share a label and have a cosine similarity of at least 0.98."""
    return embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a GRU model trained on the 80% that are not ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 5)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_documents(spread(docs), model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
