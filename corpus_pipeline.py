"""Training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes all rows that the one before it kept and returns a DataFrame.
``run`` writes every stage's result as Parquet under the shared folder and
reads it again, so a lost executor costs one stage at most.

Documents with a null or empty text pass every stage and end as an end token
alone. Rows count each for itself, also without doc_id or with one that repeats;
only rows that repeat both doc_id and text become one, among near duplicates.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.decontamination import find_contamination
from cardflow.llm.packing import pack, token_pieces
from cardflow.llm.repeats import remove_repeats
from cardflow.llm.shared import documents, join_small, saved
from cardflow.llm.similar_documents import similar_documents
from cardflow.llm.tokens import tokenizer_file
from cardflow.llm.toxicity import toxicity, train

SEQUENCE_TOKENS = 2048


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which names a row also where doc_id is null or repeats with another text."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a classifier trained on the labelled ones."""
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity(model, F.col("text")) < 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, copies included, and all others."""
    rows = _by_row(docs)
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    dropped = saved(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row")).distinct(), "near-duplicates")
    return join_small(rows, dropped, "_row", "left_anti").dropDuplicates(["_row"]).drop("_row")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without strings that an earlier one has; a character that a cut splits becomes U+FFFD."""
    rest = remove_repeats(docs).withColumn("text", F.expr("make_valid_utf8(CAST(text AS string))"))
    return rest.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows = _by_row(docs)
    found = find_contamination(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    dropped = saved(found.select(F.col("doc_id").alias("_row")).distinct(), "contaminated")
    return join_small(rows, dropped, "_row", "left_anti").drop("_row")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, in pieces that fill sequences of ``SEQUENCE_TOKENS``."""
    pieces = saved(token_pieces(docs, tokenizer_file(), end_id=0, capacity=SEQUENCE_TOKENS), "pieces")
    return pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_strings", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
