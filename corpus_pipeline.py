"""Prepares a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. Its result is
written as Parquet, and the next stage reads that, so a stage is never computed
twice and a lost executor costs no more than the current stage. All but the last
keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import queries
from crashlens.llm.decontamination import drop_contaminated
from crashlens.llm.near_duplicates import drop_near_duplicates
from crashlens.llm.packing import pack_documents
from crashlens.llm.pseudonyms import pseudonymise
from crashlens.llm.toxicity import score_toxicity, train_toxicity
from crashlens.sources.tables import read_table
from crashlens.sources.workspace import new_attempt, work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, cutoff: float = 0.7) -> DataFrame:
    """The documents whose toxicity is below ``cutoff``; the classifier learns from the folder's labels."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, "_toxicity").filter(f"_toxicity < {cutoff}").drop("_toxicity")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal or near-equal texts."""
    return drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without a passage of the folder's benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonymise(docs, queries.pseudonym_key(spark), count=None)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row per piece.

    Few words are remembered, as the same workers serve all stages.
    """
    return pack_documents(docs, queries.tokenizer("byte_bpe_50k.json"), 1, memory=1 << 17)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_attempt(work_path(spark, "corpus"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
