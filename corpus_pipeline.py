"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of the corpus tables. Every stage except the last preserves its input columns.
"""

import argparse
import logging
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError, TillhouseError
from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.documents import table_version
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import (
    WORD_VOCABULARY,
    read_documents,
    standard_mix,
    toxicity_model,
)
from tillhouse.llm.tokenizer import vocabulary_path
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.llm.words import WORD
from tillhouse.session import build_session, job_folder, scratch_space
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import save

log = logging.getLogger(__name__)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``.

    Each row is classified on its full text only, so duplicate rows get the same result. Null text is treated
    as empty. Other columns pass through, including nulls. Empty input produces empty output.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate three-line spans, and drop documents that lose all their words.

    ``n_chars`` is recomputed for shortened texts. Null, empty and short texts are unchanged, long texts are
    scanned in full, and duplicate rows get the same result. Other columns pass through, except one named
    ``removed_lines``. Empty input produces empty output.
    """
    is_unchanged = F.size("removed_lines") == 0
    deduplicated_df = remove_repeated_lines(docs).filter(
        is_unchanged | F.col("text").rlike(WORD)
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return deduplicated_df.withColumn("n_chars", n_chars).drop("removed_lines")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of near-duplicates (80% overlap of five-word shingles).

    Texts are compared in full. Rows with no words or a null id never match and are kept. Rows that share an id
    are treated as one document. Other columns pass through. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents according to the standard source mix, emitting each at most twice.

    Texts with no words are never sampled. Null is treated as a separate source, and duplicate rows are counted
    individually. Other columns pass through. Empty input produces empty output.
    """
    return standard_mix(docs).documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the BPE ``ids``, ``n_tokens`` and the ``decoded`` text for each row, including duplicates.

    Long texts are not truncated, and null or empty texts produce no ids. Other columns are dropped.
    Empty input produces empty output.
    """
    encoded_df = encode_documents(docs, vocabulary_path(WORD_VOCABULARY), decode=True)
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "decoded"
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_documents),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is saved as Parquet in ``<name>/attempt-N`` under ``output``, which defaults to a new shared folder.
    Rerunning with the same ``output`` resumes after the last completed stage, or fails if the input tables'
    files have changed. Existing output is never overwritten: an interrupted stage reruns as a new attempt.
    """
    docs = read_documents(spark, sf_dir)
    folder = Folder(spark, output or job_folder(spark, "corpus"))
    _register_inputs(
        folder,
        {name: table_version(spark, sf_dir, name) for name in ("documents", "labels")},
    )
    for name, stage in STAGES:
        attempts = (
            Folder(spark, f"{folder.path}/{name}/attempt-{number}")
            for number in count(1)
        )
        attempt = next(
            candidate
            for candidate in attempts
            if candidate.exists("_SUCCESS") or not candidate.exists()
        )
        if attempt.exists():
            docs = spark.read.parquet(attempt.path)
        else:
            with scratch_space(spark):
                docs = save(stage(spark, docs, sf_dir), attempt.path)
        log.info("The result of the stage %s is in %s", name, attempt.path)
    return docs


def _register_inputs(folder: Folder, inputs: dict[str, int | None]) -> None:
    if (
        not folder.create_json("inputs.json", inputs)
        and folder.read_json("inputs.json") != inputs
    ):
        raise SettingsError(
            f"{folder.path} holds the stages of other tables; name a new output folder"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the stages, or that of a run to resume",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        run(SparkSession.getActiveSession() or build_session(), args.data, args.output)
    except TillhouseError as error:
        parser.exit(1, f"{error}\n")


if __name__ == "__main__":
    main()
