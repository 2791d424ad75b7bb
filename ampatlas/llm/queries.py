"""Predefined corpus queries. Each takes a SparkSession and the input directory, and processes its entire table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_replace, sha2, trim

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.llm.decontamination import measure_contamination, index_corpus
from ampatlas.llm.html_text import extract_text
from ampatlas.llm.jaccard_join import jaccard_classes
from ampatlas.llm.licence_scan import scan_licences
from ampatlas.llm.licence_templates import NAMES, NOTICES
from ampatlas.llm.line_dedup import dedup_lines
from ampatlas.llm.mixing import mix_sources
from ampatlas.llm.neighbours import ProjectionIndex
from ampatlas.llm.substring_dedup import dedup_substrings
from ampatlas.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from ampatlas.llm.words import WHITE_SPACE
from ampatlas.sources.tables import input_path, read_table, repartition_small_scan

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)

# Selects the quarter of the documents held out for evaluating the classifier.
HELD_OUT = "(crc32(string(doc_id)) % 4 <=> 2)"


def read_corpus(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return read_table(spark, input_path(sf_dir, table))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus(spark, sf_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def train_toxicity_model(documents: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on `documents`, excluding the held-out labels."""
    return train_toxicity(
        documents,
        read_corpus(documents.sparkSession, sf_dir, "labels").filter(f"NOT {HELD_OUT}"),
    )


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the minimum id in its connected component at Jaccard >= 0.8."""
    return jaccard_classes(_read_documents(spark, sf_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's licence name matches (`base`), all detected licences and the best match score."""
    scanned = scan_licences(_read_documents(spark, sf_dir), (*NAMES, *NOTICES))
    return with_columns(
        scanned, base=f"filter(matches, found -> found.template < {len(NAMES)})"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "ifnull(array_max(matches.score), 0D) AS score",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word spans found in an earlier document. Return word counts and a digest of the remaining text."""
    single_spaced = trim(
        regexp_replace("text", rf"{WHITE_SPACE}{{2,}}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(single_spaced, lit("")), 256)
    deduplicated = dedup_substrings(_read_documents(spark, sf_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", *aliased_columns(kept_sha256=digest)
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    documents = _read_documents(spark, sf_dir)
    scored = score_toxicity(documents, train_toxicity_model(documents, sf_dir))
    return scored.select(
        "doc_id", *aliased_columns(held_out=HELD_OUT), "score", "predicted"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents. Return line counts and a digest of the remaining text."""
    deduplicated = dedup_lines(
        read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(ifnull(text, ''), 256) AS kept_sha256"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_corpus(spark, sf_dir, "embeddings")
    return ProjectionIndex(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's visible text, laid out as a browser would render it, along with its length."""
    pages = repartition_small_scan(
        read_corpus(spark, sf_dir, "pages").select("page_id", "url", "html"), "page_id"
    )
    return extract_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, alongside its source's size and target."""
    return mix_sources(read_corpus(spark, sf_dir, "documents"), SOURCE_WEIGHTS).usage()


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag it as contaminated at 5% or more."""
    contamination = measure_contamination(
        index_corpus(_read_documents(spark, sf_dir)),
        read_corpus(spark, sf_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )
