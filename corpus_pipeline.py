"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except packing preserve the input columns,
including any extra ones. Null and empty texts pass the filters as empty documents; one is retained and packed as
an end-of-text token. Duplicate rows are reduced to one, with ties broken by the smallest ID (nulls last). An empty
input table produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.corpus import read_table, stored
from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.jobs import (
    END_ID,
    TOKENIZER,
    TOXICITY_THRESHOLD,
    read_training_labels,
)
from tillwise.llm.line_chunks import remove_repeated_chunks
from tillwise.llm.packing import pack_documents
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.tokens import tokenizer_file
from tillwise.llm.toxicity import fit_toxicity_model


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold. Null and empty texts are retained."""
    model = fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    return docs.filter(model.score() < TOXICITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars``, and drop documents left blank by the removal."""
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("removed_lines") == 0
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        F.when(is_unchanged, F.col("original")).otherwise(updated_row).alias("row")
    ).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. Null, empty and blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, adding a CRC32 checksum of each piece's token IDs."""
    return pack_documents(docs, tokenizer_file(TOKENIZER), END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
