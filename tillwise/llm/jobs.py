"""Jobs that run each corpus operator, with its production parameters, on the Parquet tables in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.alignment import SIZE_FIELDS, align_tokens, with_link_scores
from tillwise.llm.corpus import read_table
from tillwise.llm.decontamination import flag_contaminated
from tillwise.llm.line_chunks import remove_repeated_chunks
from tillwise.llm.merkle import (
    compute_root_from_proof,
    build_merkle_manifest,
    row_digest,
)
from tillwise.llm.packing import pack_documents
from tillwise.llm.passages import remove_repeated_passages
from tillwise.llm.pii import replace_personal_data
from tillwise.llm.secret_scan import BASE_RULES, find_secrets
from tillwise.llm.simhash import simhash_components
from tillwise.llm.token_files import ids_crc32, read_token_files, write_token_files
from tillwise.llm.tokens import tokenizer_file
from tillwise.llm.top_k import quantize_vector, top_k_inner_products
from tillwise.llm.toxicity import fit_toxicity_model
from tillwise.llm.warc import read_archives, write_archives
from tillwise.sources.storage import join_path, resolve_output_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TOXICITY_THRESHOLD = 0.5
SURROGATE_KEY_SETTING = "spark.tillwise.surrogates.secret"

_FOLDS = 5
_DEMO_KEY = "a public key, only for trying things out"

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        nullif(min(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN payload_bytes >= 100 AND original IS NOT NULL THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN payload_bytes >= 100 THEN original END AS refers_to
FROM payloads
"""

SECRET_COUNTS_SQL = """
SELECT doc_id,
    len([
        value FOR value IN regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2
        ) IF len(value) >= 6
    ]) AS n_assign,
    len([key FOR key IN regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') IF len(key) >= 20]) AS n_access,
    len(regexp_extract_all(coalesce(text, ''), '[0-9a-f]{24,}')) AS n_hex
FROM documents
"""


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every hundredth embedding, quantized to steps of 1/1024."""
    vectors = read_table(spark, input_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 1024).alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def tokenized_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids as ORC files, then read them back to report each one's offset and checksum."""
    tokens_dir = join_path(resolve_output_folder(spark, output_dir), "tokens")
    write_token_files(
        read_table(spark, input_dir, "documents"),
        tokens_dir,
        tokenizer_file(TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels in the ``held_out`` fold (20%) are reserved for evaluation."""
    docs = read_table(spark, input_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, input_dir))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def pseudonymized_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace personal data (PII) in the documents with surrogate values.

    The key is read from ``spark.tillwise.surrogates.secret``. If unset, a publicly known demo key is used, which masks
    the original values but lets anyone confirm a guess at them.
    """
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY))


def deduplicated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier ones, and report the removals per document."""
    return remove_repeated_passages(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matching item and the overlap positions."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, input_dir, "benchmark")).drop(
        "text"
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, in hex, and the smallest id in its near-duplicate group."""
    groups = simhash_components(read_table(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, input_dir, "documents"), tokenizer_file(TOKENIZER), END_ID
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, with revisit records for duplicate payloads, and list the records read back."""
    archive_dir = join_path(resolve_output_folder(spark, output_dir), "archives")
    write_archives(read_table(spark, input_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate earlier ones, and count the lines removed from each document."""
    return remove_repeated_chunks(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def manifest_proofs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's leaf hash, subroot, root and inclusion proof in the corpus's Merkle manifest."""
    return build_document_manifest(read_table(spark, input_dir, "documents"))


def build_document_manifest(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    return build_merkle_manifest(
        docs, document_leaf_hash(), "doc_id", "lang", extra_columns
    )


def document_leaf_hash(text_col: str = "text") -> Column:
    return row_digest("doc_id", "source", "lang", "n_chars", text_col)


def audit_copies(docs: DataFrame, copied_text_col: str) -> DataFrame:
    """Verify the copy of each text in ``copied_text_col`` against the manifest of the original documents.

    ``folded_root`` is recomputed from the copy's leaf hash and the document's proof, and the copy is ``verified`` if
    it equals the root. ``proof_sha256`` hashes the proof's siblings, from the leaf upwards and from left to right.
    """
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step.before, step.after)), ""
    )
    audited = build_document_manifest(
        docs, copied_leaf=document_leaf_hash(copied_text_col)
    ).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        compute_root_from_proof("copied_leaf").alias("folded_root"),
    )
    return audited.withColumn("verified", F.col("folded_root") == F.col("root"))


def scanned_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rules' matches."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def aligned_tokenizations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the alignment links by corpus frequency."""
    aligned = align_tokens(
        read_table(spark, input_dir, "documents"),
        *map(tokenizer_file, ALIGNED_TOKENIZERS),
    )
    hashed = aligned.select("doc_id", "alignment.*").selectExpr(
        "* EXCEPT (groups)", "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    )
    return with_link_scores(hashed, "links").select(
        "doc_id", *SIZE_FIELDS, "n_best", "count_sum", "groups_sha256"
    )


def read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS).eqNullSafe(
        0
    )
