"""Predefined corpus jobs that run each operator with its production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``embeddings``
(vec_id, embedding), ``conversations`` (conv_id, turn, role, text) and ``pages`` (page_id, url, html).
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from barvault.llm import (
    chat,
    decontamination,
    language,
    lines,
    pieces,
    search,
    sharding,
    simhash,
    substrings,
    warc,
)
from barvault.scratch import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_piece_model(model_dir: str | None = None) -> pieces.PieceModel:
    """Load the 32,000-piece BPE model from ``model_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return pieces.PieceModel.load(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third is ``held_out`` from training to evaluate accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.train_language_profiles(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows and return each document's word counts and a digest of the remaining words."""
    cleaned = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, width = 20 AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th vector by inner product, with components quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", search.quantize(col("embedding"), 256)
    )
    return search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources from every document."""
    cleaned = lines.remove_boilerplate(
        read_table(spark, data_dir, "documents"), min_sites=10
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


LINE_DEDUP_SQL = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), judged AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
           content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS removed
    FROM lines
)
SELECT doc_id, count(line) AS n_lines, count(line) FILTER (removed) AS n_removed,
       if(n_lines > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), ''), NULL) AS text
FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share 13 consecutive tokens with a benchmark item, allowing up to two substitutions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards balanced by row count and return a manifest of the written records."""
    target = create_scratch_folder(spark, "query") / "shards"
    return sharding.write_shards(
        read_table(spark, data_dir, "documents"), target, shards=24
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids and check that decoding them reproduces the original text."""
    encoded = pieces.encode(
        read_table(spark, data_dir, "documents"), load_piece_model(), verify=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group at Hamming radius 2."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a snapshot of a longer conversation."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back and list the records."""
    archive_dir = create_scratch_folder(spark, "query") / "archives"
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, captured_at=datetime.now(UTC)
    )
    index = warc.resolve_revisits(warc.read_archives(archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
