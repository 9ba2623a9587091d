"""Pipeline that turns raw documents into packed training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input directory. Every stage except the
last preserves its input columns, whatever their names. All stages accept empty input, and each document is
processed in a single task regardless of its length.

Run as a script to write the packed training sequences: `spark-submit corpus_pipeline.py INPUT OUTPUT`.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.decontamination import decontaminate
from lotline.llm.frames import read_corpus_table
from lotline.llm.languages import filter_by_language, train_language_model
from lotline.llm.lines import dedup_lines_and_filter_documents
from lotline.llm.packing import assemble_sequences, pack_documents
from lotline.llm.queries import WORD_VOCABULARY, is_held_out
from lotline.llm.simhash import drop_near_duplicates
from lotline.session import build_session
from lotline.sources.files import TemporaryFolder
from lotline.sources.scratch import new_scratch_path, scratch_scope

logger = logging.getLogger(__name__)


def identify_language(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and keep those written mainly in the learned languages.

    Drops texts that are NULL, empty or contain no letters. Unlabelled documents and duplicate rows get no special
    treatment. If no language can be learned, logs a warning and keeps every text that contains a letter.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    if model.languages:
        return filter_by_language(docs, model)
    logger.warning(
        "no labelled document teaches a language, so no document is dropped for its language"
    )
    return docs.filter(F.col("text").rlike(r"\p{L}"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate lines across documents and drop documents with too little text left.

    A shared line is kept only in the first document that contains it. NULL or empty texts and rows without a
    `doc_id` pass through unchanged. Rows with the same id are treated as one document.
    """
    return _refresh_char_counts(dedup_lines_and_filter_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    One row is kept even if rows are identical or the cluster has no ids. All texts with no words form one cluster.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest until no matches remain.

    Rows are processed independently, regardless of id. NULL or empty texts are kept, and NULL or empty
    benchmark items never match.
    """
    return _refresh_char_counts(
        decontaminate(docs, read_corpus_table(spark, input_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, checksum and position in a packed sequence.

    Each input row is a separate document. A NULL or empty text yields only the EOS token. Other columns are dropped.
    """
    return pack_documents(docs, WORD_VOCABULARY).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing intermediate results in the shared scratch directory.

    After a stage's output is written, its temporary tables and the previous stage's output are deleted, so the
    directory never holds more than two copies of the corpus.
    """
    docs = read_corpus_table(spark, input_dir, "documents")
    previous_output = None
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        output = TemporaryFolder(spark, new_scratch_path(spark))
        with scratch_scope(spark):
            stage(spark, docs, input_dir).write.parquet(f"{output.path}/{name}.parquet")
        if previous_output:
            previous_output.remove()
        docs = read_corpus_table(spark, output.path, name)
        previous_output = output
    return final_stage(spark, docs, input_dir)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="token id that fills up a sequence"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.input), args.pad_id).write.parquet(
        args.output
    )


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the current text if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
