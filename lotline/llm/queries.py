"""Report queries that run each corpus operator on an input directory, returning digests instead of full texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.decontamination import benchmark_overlap
from lotline.llm.frames import read_corpus_table, text_bytes
from lotline.llm.languages import identify_languages, train_language_model
from lotline.llm.lexical_search import rank_documents
from lotline.llm.licenses import find_licenses
from lotline.llm.lines import dedup_lines
from lotline.llm.maxscore import quantize_embeddings, top_k
from lotline.llm.packing import cut_pieces, place_pieces
from lotline.llm.secret_scan import BlobLedger, scan_secrets
from lotline.llm.sharding import assign_shards, equal_weights, shard_of
from lotline.llm.simhash import simhash_classes
from lotline.llm.token_counts import count_tokens
from lotline.llm.tokens import Vocabulary
from lotline.sources.scratch import materialize, new_scratch_path

N_SHARDS = 16
N_NEIGHBOURS = 5
QUERY_ID_STEP = 50
N_FOLDS = 5
N_RANKED = 10
TOKEN_LIMIT = 512
WORD_VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1, by_word=True)
BYTE_VOCABULARY = Vocabulary("byte_bpe_50k.json", end_id=50256)


def is_held_out() -> Column:
    """Flag the 20% holdout set, whose labels must not be used for training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0, F.lit(True)
    )


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return total and dropped line counts and a digest per document."""
    deduped = dedup_lines(_read_documents(spark, input_dir), with_counts=True)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_bytes(), 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = simhash_classes(_read_documents(spark, input_dir))
    return clusters.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is a multiple of 50."""
    vectors = materialize(
        quantize_embeddings(read_corpus_table(spark, input_dir, "embeddings"))
    )
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, N_NEIGHBOURS
    )


def shard_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's size including a terminator, its shard and slot with 16 shards, and its shard with 17."""
    records = _read_documents(spark, input_dir).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = assign_shards(records, equal_weights(N_SHARDS))
    return assigned.withColumn(
        "grown_shard", shard_of("doc_id", equal_weights(N_SHARDS + 1))
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's declared licenses and their notice `spans`, as license:start:end in word offsets.

    Rows with the same `doc_id`, including NULL, each get the combined licenses of all those rows.
    """
    documents = _read_documents(spark, input_dir)
    span = F.struct(
        "start_word",
        F.concat_ws(":", "license", "start_word", "end_word").alias("text"),
    )
    matches = (
        find_licenses(documents)
        .groupBy("doc_id")
        .agg(
            F.size(F.collect_set("license")).cast("long").alias("n_licenses"),
            F.array_join(F.sort_array(F.collect_set("license")), ",").alias("licenses"),
            F.max("containment").alias("containment"),
            F.array_join(F.sort_array(F.collect_list(span)).text, ",").alias("spans"),
        )
    )
    defaults = {"n_licenses": 0, "licenses": "", "containment": 0.0, "spans": ""}
    matches = matches.withColumnRenamed("doc_id", "holder")
    return (
        documents.select("doc_id")
        .join(matches, F.expr("doc_id <=> holder"), "left")
        .drop("holder")
        .fillna(defaults)
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, in items and words, and whether it counts as contaminated."""
    return benchmark_overlap(
        _read_documents(spark, input_dir),
        read_corpus_table(spark, input_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's primary language and all its `languages`, excluding the holdout set from training."""
    documents = read_corpus_table(spark, input_dir, "documents")
    model = train_language_model(documents.filter(~is_held_out()))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.array_join("mixture.lang", ",").alias("languages"),
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a packed 2,048-token sequence."""
    chunks = cut_pieces(_read_documents(spark, input_dir), WORD_VOCABULARY)
    return place_pieces(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def benchmark_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten documents by lexical match for each benchmark item, with their `rank` and `score`."""
    return rank_documents(
        _read_documents(spark, input_dir),
        read_corpus_table(spark, input_dir, "benchmark"),
        N_RANKED,
    )


def token_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's size in bytes and in byte-level tokens, and whether it exceeds 512 tokens."""
    return count_tokens(_read_documents(spark, input_dir), BYTE_VOCABULARY).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
