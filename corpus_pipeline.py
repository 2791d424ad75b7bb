"""Build a training mix from raw documents after removing toxicity, common lines, near duplicates and contamination.

Each stage takes the Spark session, the previous stage's output and the input table folder. All stages but the last
preserve their input columns, regardless of name. Null and empty texts pass through the filters but contribute nothing
to the mix. Long texts are not truncated, rows are evaluated on their text even if IDs are null or duplicated, and
empty input produces empty output. See each operator's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from ampatlas.llm.corpus import releasing_shuffles
from ampatlas.llm.decontamination import drop_contaminated
from ampatlas.llm.jaccard_join import drop_near_duplicates
from ampatlas.llm.line_dedup import dedup_lines
from ampatlas.llm.mixing import mix_sources
from ampatlas.llm.queries import SOURCE_WEIGHTS, read_corpus, train_toxicity_model
from ampatlas.llm.toxicity import drop_toxic
from ampatlas.session import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on labelled documents and drop documents scoring 0.3 or more. Without labels, keep all."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping each line only in the last document.

    All rows are preserved, and `n_chars` is updated for modified documents.
    """
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    columns = {
        name: col("text") if name == "text" else col("others")[name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_dropped") > 0, text_length).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which word 13-grams from the benchmark cover at least 5% of the text."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per block of words, with its `shard`, `slot`, `source`, `doc_ids` and `text`."""
    return mix_sources(docs, SOURCE_WEIGHTS).texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared scratch folder."""
    scratch_path = new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            result_df.write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_path}/{name}")
    return docs
