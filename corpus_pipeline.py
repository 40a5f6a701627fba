"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages except the last
preserve the input columns. See each operator's documentation for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from flawmap.distributed.checkpoints import new_scratch_path
from flawmap.llm.documents import read_corpus_table
from flawmap.llm.jaccard import drop_near_duplicates
from flawmap.llm.lines import remove_boilerplate
from flawmap.llm.mixing import mix_sources, round_robin_weights
from flawmap.llm.packing import pack_documents
from flawmap.llm.quality import filter_by_quality
from flawmap.llm.queries import MIX_SCALE, MIX_WEIGHTS
from flawmap.llm.tokenizing import SharedTokenizer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, recompute `n_chars`, and drop blank documents.

    An article mirrored by that many sources is left intact; the next stage deduplicates it.
    """
    stripped_df = remove_boilerplate(docs, spare_mirrors=True).where(
        col("text").rlike(r"\S")
    )
    length_columns = {
        name: length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return stripped_df.withColumns(length_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(docs, round_robin_weights(MIX_WEIGHTS), MIX_SCALE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, preserving the source mix within each window of sequences."""
    return pack_documents(docs, SharedTokenizer.load(spark))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result under `output` (default: a checkpoint subdirectory)."""
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
