"""Corpus jobs: each takes a session and the folder of the corpus tables and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import byte_bpe, exact_dedup, frames, licenses, line_dedup, near_duplicates, packing, quality
from crashlens.llm import subwords, token_counts, toxicity, vector_search
from crashlens.llm.tables import corpus_table, tokenizer_file
from crashlens.session import run_folder

#: The tokenizer of packed sequences and token files, its number of ids, and the ids put after a document.
WORD_TOKENIZER, WORD_IDS, PACKED_END, FILE_END = "word_bpe_49k.json", 49_408, 2, 1
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document with byte-level BPE and decodes it; returns digests of ids, text and offsets."""
    tokenizer = byte_bpe.byte_tokenizer(byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS)))
    return byte_bpe.encode_bytes(corpus_table(spark, root, "documents"), tokenizer, decode=True).select(
        "doc_id", subwords.token_count().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.crc32("char_starts").alias("char_starts_crc32"),
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text, ignoring white space."""
    return exact_dedup.mark_duplicates(corpus_table(spark, root, "documents")).withColumnRenamed("normal_sha256", "text_sha256")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licences it names, and where."""
    return licenses.scan_licenses(corpus_table(spark, root, "documents")).withColumnsRenamed(
        {"n_places": "n_base", "phrase_labels": "base_labels"}
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; one row per piece."""
    return _packed(corpus_table(spark, root, "documents"))


def _packed(documents: DataFrame) -> DataFrame:
    tokenize = subwords.word_tokens(documents.sparkSession, tokenizer_file(WORD_TOKENIZER), PACKED_END)
    return packing.pack_sequences(documents, tokenize=tokenize).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links."""
    return near_duplicates.near_duplicates(corpus_table(spark, root, "documents"))


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of tokens under a unigram vocabulary."""
    scores = token_counts.rank_scores(byte_bpe.read_ranks(tokenizer_file(BYTE_RANKS)))
    return token_counts.count_tokens(corpus_table(spark, root, "documents"), scores, byte_bpe.SPLIT_PATTERN)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return vector_search.nearest_vectors(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its expected grade, the probability that it is well written and clean, and the verdict."""
    return _graded(corpus_table(spark, root, "documents").select("doc_id", "text"), corpus_table(spark, root, "labels")).drop("text")


def _graded(documents: DataFrame, labels: DataFrame) -> DataFrame:
    model = quality.train_grades(documents, labels.select("doc_id", quality.clean_grade().alias("grade")))
    return quality.grade_documents(documents, model).withColumn("kept", F.col("p_wanted") >= 0.5)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the tokens of all documents to files in ascending ``doc_id`` order and reads them back."""
    folder = run_folder(spark, "token_files")
    ordered = corpus_table(spark, root, "documents").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    frames.write_frames(ordered, folder, WORD_IDS - 1, subwords.word_tokens(spark, tokenizer_file(WORD_TOKENIZER), FILE_END))
    return frames.read_frames(spark, folder).select(
        "doc_id", "start", subwords.token_count().alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its lines, those dropped because an earlier document holds them, and a digest of the rest."""
    documents = corpus_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the probability that it is toxic. A quarter of the labels is held out from training."""
    documents = corpus_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train_toxicity(documents, corpus_table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted")
    )


# --- stages of the corpus pipeline ----------------------------------------------------------


def keep_good_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents that the quality model accepts. Each row is judged by its text alone; a NULL text counts as empty."""
    graded = _graded(documents, corpus_table(spark, root, "labels"))
    return graded.where("kept").select(documents.columns)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents without lines that an earlier one holds; ``n_chars`` follows the text.

    All rows stay. A NULL text becomes an empty one. Rows that share an id count as one document, rows without one keep all lines.
    """
    return line_dedup.drop_shared_lines(documents).withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def keep_one_of_each_class(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates: the one stored first.

    Rows are numbered and stored once, and classes name these numbers, so neither rows that share an id nor rows without one are
    taken for each other. A text without words is a class of its own.
    """
    folder = run_folder(spark, "numbered_documents")
    documents.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    classes = near_duplicates.near_duplicates(numbered.select(F.col("__row").alias("doc_id"), "text"))
    others = classes.where("doc_id != class_id").select(F.col("doc_id").alias("__row"))
    return numbered.join(others, "__row", "left_anti").select(documents.columns)


def pack_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents packed into training sequences; one row per piece. A NULL text is packed as its end mark alone."""
    return _packed(documents)
