"""Corpus pipeline: language filtering, boilerplate removal, near-deduplication, decontamination and tokenization.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's output. All but the last return
their input columns. Every stage passes extra columns through regardless of name, accepts null and duplicate ids,
processes texts of any length without truncation, and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sqrt, struct, when

from barvault.llm import decontamination, language, lines, pieces, simhash
from barvault.llm.queries import load_piece_model, read_table
from barvault.scratch import create_scratch_folder, scratch_scope

# Minimum cosine similarity for long texts, which score near 1 against their own language. Short texts contain only some
# of the language's n-grams, so their threshold is lower: the squared cosine of prose halves at a few hundred characters.
MIN_LANGUAGE_SCORE = 0.4
HALF_PROFILE_CHARACTERS = 400


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents and drop documents that match none of them.

    Texts that are null, empty or have no letters are dropped. A null ``lang`` is filled with the prediction, with ties
    broken alphabetically. Duplicate rows get the same result. With no labels, only texts without letters are dropped.
    """
    model = language.train_language_profiles(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = language.identify_languages(
        docs.select(struct("*").alias("doc"), "text"), model
    )
    labelled_doc = col("doc").withField("lang", coalesce("doc.lang", "lang_pred"))
    threshold = MIN_LANGUAGE_SCORE * sqrt(
        length("text") / (length("text") + HALF_PROFILE_CHARACTERS)
    )
    return (
        predictions.filter(col("score") > threshold)
        .select(labelled_doc.alias("doc"))
        .select("doc.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, and drop documents that contain only such lines.

    ``n_chars`` is recomputed for modified texts. Other documents, including null and empty ones, are unchanged. Null
    sources are not counted, and duplicate rows get the same result. A line must also appear in ten texts, with exact
    and near duplicates counted once, so a widely copied document keeps its body for the next stage to deduplicate.
    """
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("doc"))
    cleaned = lines.remove_boilerplate(wrapped, min_sites=10, spare_copies=True)
    is_unchanged = col("n_removed") == 0
    updated_doc = (
        col("doc")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    filtered = cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered.select(
        when(is_unchanged, col("doc")).otherwise(updated_doc).alias("doc")
    ).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster, linking SimHashes of three-word shingles within Hamming distance 2.

    Null and blank texts form a single cluster, and identical rows are deduplicated.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a ``benchmark`` item, including all duplicates. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    Every row is encoded, decoded and kept. A null text yields null ids, and an empty text yields an empty array.
    """
    return pieces.encode(docs, load_piece_model(), verify=True)


STAGES = [
    ("language_id", filter_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output in shared scratch space."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = (scratch_dir / name).write_table(stage(spark, docs, sf_dir))
    return docs
