"""Predefined corpus jobs that take a SparkSession and a folder of `documents`, `labels` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2

from airlattice.llm.byte_bpe import BytePairCodec
from airlattice.llm.language import LanguageProfiles
from airlattice.llm.near_duplicates import near_duplicate_groups
from airlattice.llm.neighbours import PartitionIndex
from airlattice.llm.packing import pack, token_pieces
from airlattice.llm.quality import QualityModel
from airlattice.llm.token_counts import count_tokens
from airlattice.llm.token_files import read_token_files, write_token_files
from airlattice.llm.toxicity import ToxicityChain
from airlattice.llm.vocabulary import TOKEN_ID_BYTES, vocabulary_file
from airlattice.workspace import scratch_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
CONTEXT_TOKENS = 1024
MIN_QUALITY = 0.3
NUM_NEIGHBOURS = 20

# DuckDB equivalent of `near_duplicate_documents`. Compares every pair of texts that share a shingle.
NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER following AS shingle
    FROM placed
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _n_tokens() -> Column:
    return (octet_length("ids") / TOKEN_ID_BYTES).cast("long").alias("n_tokens")


def _in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity_chain(spark: SparkSession, sf_dir: str) -> ToxicityChain:
    """Train a classifier chain on the `toxic` labels in `sf_dir`."""
    return ToxicityChain.fit_from_flag(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity flag, overall probability and per-category probabilities."""
    return train_toxicity_chain(spark, sf_dir).classify(
        read_table(spark, sf_dir, "documents")
    )


def train_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train a model on the `quality` labels in `sf_dir`, holding out 20% of the documents."""
    train_labels = read_table(spark, sf_dir, "labels").where(~_in_fold(5, 0))
    return QualityModel.fit(read_table(spark, sf_dir, "documents"), train_labels)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out for evaluation."""
    score = train_quality_model(spark, sf_dir).score()
    docs = read_table(spark, sf_dir, "documents")
    scored_docs = docs.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= MIN_QUALITY).cast("int")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding 25% of the documents out of training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(4, 2)
    prediction = LanguageProfiles.fit(docs.where(~is_held_out)).identify()
    scored_docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored_docs.select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th vector, with the probe count tuned for a recall of 0.95."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    index = PartitionIndex.build(embeddings)
    queries = embeddings.where(col("vec_id") % 20 == 0)
    return index.search(
        queries, NUM_NEIGHBOURS, index.probes_for_recall(queries, NUM_NEIGHBOURS)
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one document per group to keep."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes, for verifying that tokenisation is lossless."""
    codec = BytePairCodec(spark, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return codec.encode(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        _n_tokens(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), vocabulary_file("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as flat token files, then read back each document's offset, length and checksum."""
    folder = scratch_folder(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(
        docs, folder, vocabulary_file(TRAINING_TOKENIZER), END_OF_DOCUMENT
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", _n_tokens(), crc32("ids").alias("ids_crc32")
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = token_pieces(
        docs, vocabulary_file(TRAINING_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    # Compute the checksum before `pack` so its join does not shuffle the token ids, which are larger than the texts.
    packed = pack(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packing plan for the whole corpus."""
    return packing_plan(read_table(spark, sf_dir, "documents"))
