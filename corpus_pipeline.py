"""Build training sequences from raw documents: quality and toxicity filtering, near-duplicate removal, packing.

Each stage takes a session, the previous stage's output and the input table directory. Both classifiers are
trained on that directory's labelled documents. Every stage except the last returns a subset of its input rows,
unchanged and with all columns, regardless of column names. Only `doc_id` and `text` affect the result, so nulls
in other columns are safe. Texts are never truncated, and empty input produces empty output. The classifiers
keep or drop duplicate rows together; near-duplicate removal then reduces them to one.

The stages share executors, so memory retained by one adds pressure on the next, and all of them use
`SMALL_BUFFER_SETTINGS`. Results are evaluated lazily, so calling a stage directly leaves those settings on the
session, whereas `run` reverts them. Values that the user has set explicitly are never overridden.
"""

from pyspark.sql import DataFrame, SparkSession

from airlattice.llm.near_duplicates import drop_near_duplicates
from airlattice.llm.queries import (
    MIN_QUALITY,
    packing_plan,
    train_quality_model,
    read_table,
    train_toxicity_chain,
)
from airlattice.session import SMALL_BUFFER_SETTINGS, set_defaults, unless_set
from airlattice.workspace import checkpoint_as_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low nearest-neighbour quality score, and those whose text is null or has no words."""
    set_defaults(spark, SMALL_BUFFER_SETTINGS)
    return docs.where(train_quality_model(spark, sf_dir).score() >= MIN_QUALITY)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain rates more likely toxic than not. Null and empty texts are kept."""
    set_defaults(spark, SMALL_BUFFER_SETTINGS)
    return train_toxicity_chain(spark, sf_dir).drop_toxic(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with no words or a null id are kept."""
    set_defaults(spark, SMALL_BUFFER_SETTINGS)
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a training sequence. A null or empty text yields only its end token."""
    set_defaults(spark, SMALL_BUFFER_SETTINGS)
    return packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with unless_set(spark, SMALL_BUFFER_SETTINGS):
        for _name, stage in STAGES:
            docs = checkpoint_as_table(stage(spark, docs, sf_dir))
    return docs
