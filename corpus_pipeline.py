"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns a table.  All but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.llm.byte_bpe import tokenised
from clickcast.llm.contamination import without_contaminated
from clickcast.llm.near_duplicates import without_near_duplicates
from clickcast.llm.personal_data import without_personal_data
from clickcast.llm.queries import held_out, ranks_path
from clickcast.llm.rows import read_table, stored
from clickcast.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones calls toxic."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return without_toxic(docs, fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: three-word shingles, at most two bits apart."""
    return without_near_duplicates(docs, shingle=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, plain or disguised, by its kind."""
    return without_personal_data(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by their token ids."""
    return tokenised(docs, ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
