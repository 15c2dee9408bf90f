"""Jobs over a folder of tables: each applies one corpus operator to its whole table.

``TOKENIZER_DIR`` names the folder of tokenizer definitions.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import match_benchmark
from crashlens.llm.labelled import is_held_out
from crashlens.llm.license_scan import scan_licenses
from crashlens.llm.near_duplicates import near_duplicate_classes
from crashlens.llm.packing import pack_documents
from crashlens.llm.pseudonyms import pseudonymise
from crashlens.llm.quality import score_quality, train_quality
from crashlens.llm.token_counts import count_tokens
from crashlens.llm.token_files import read_token_files, write_token_files
from crashlens.llm.toxicity import score_toxicity, train_toxicity
from crashlens.llm.vector_codes import encode_vectors, fit_codebooks, with_group_total
from crashlens.llm.vector_search import nearest_neighbours
from crashlens.llm.vectors import vector_rows, whole_steps
from crashlens.llm.whitening import fit_whitening, identity_error, whiten
from crashlens.sources.tables import read_table
from crashlens.sources.workspace import new_attempt, shared_root, stage, work_path


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on: the session's setting, or a random one made once for the shared work folder."""
    key = spark.conf.get("spark.crashlens.pseudonymKey", None)
    return key or stage(spark, "pseudonym_key", "random", lambda: spark.createDataFrame([(secrets.token_hex(32),)], "key string")).head()["key"]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the class of equal and near-equal texts it belongs to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the number of its words inside benchmark passages and a digest of the items found."""
    found = match_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str, cutoff: float = 0.7) -> DataFrame:
    """Each document's toxicity, from a model that never saw the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs, model, "score")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= cutoff).cast("int").alias("predicted"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to seekable files, read these back and describe each document's ids."""
    docs = read_table(spark, data_dir, "documents")
    files = write_token_files(docs, tokenizer("word_bpe_49k.json"), 2, new_attempt(work_path(spark, "token_ids")))
    return read_token_files(files)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced by pseudonyms."""
    return pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key(spark))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_scores(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    """Each document's quality, from a model that never saw the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality(docs, read_table(spark, data_dir, "labels")), column="score")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= cutoff).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), 1)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or grants."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it is over the context of 2048 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, in steps of 1/256, as codes of 16 parts, with their errors and those of all vectors of their label."""
    rows, width = vector_rows(read_table(spark, data_dir, "embeddings"), "embedding", ["vec_id", "label"])
    rows = whole_steps(rows, 256, most=1 << 27)  # so that squared distances fit a long
    books = fit_codebooks(rows, width, ["vec_id"])
    shared_root(spark)
    coded = with_group_total(encode_vectors(rows, width, books).checkpoint(), "label", "error", "label_error")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of all embeddings, taken in steps of 1/64, one row per vector and component.

    ``deviation`` is the squared distance from the mean, times the squared number of
    rows; it is null if that is too large for a long.
    """
    rows, width = vector_rows(read_table(spark, data_dir, "embeddings"), "embedding", ["vec_id"])
    rows = whole_steps(rows, 64, offset=1_000_000)
    model = fit_whitening(rows, width)
    error = identity_error(rows, width, model)
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<bigint>")
    squares = F.zip_with("v", sums, lambda x, s: ((x * model.rows - s).cast("decimal(19,0)") * (x * model.rows - s).cast("decimal(19,0)")).cast("decimal(38,0)"))
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)")).try_cast("bigint")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    found = whiten(rows, width, model).select("kept.vec_id", deviation.alias("deviation"), "whitened").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
