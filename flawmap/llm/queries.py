"""Queries that run the operators on the tables in a corpus folder, using production settings.

Each `*_SQL` constant is a DuckDB reference implementation of the matching query, written for clarity rather than speed.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, lit, posexplode

from flawmap.llm import measures
from flawmap.llm.documents import read_corpus_table
from flawmap.llm.jaccard import jaccard_components
from flawmap.llm.lines import boilerplate_report
from flawmap.llm.mixing import plan_mix, round_robin_weights
from flawmap.llm.neighbourhoods import Similarity
from flawmap.llm.packing import pack_documents
from flawmap.llm.passages import remove_repeated_passages
from flawmap.llm.quality import score_quality
from flawmap.llm.resampling import resample
from flawmap.llm.rules import REPETITIVE, TOO_SHORT, check_rules
from flawmap.llm.search import ImpactIndex, quantize
from flawmap.llm.tokenizing import SharedTokenizer
from flawmap.llm.toxicity import score_toxicity
from flawmap.llm.whitening import Whitening

MIX_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that already occur earlier in the corpus from each document."""
    return remove_repeated_passages(read_corpus_table(spark, folder, "documents"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a connected component, linking at Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, folder, "documents"), Similarity(4, Fraction(85, 100))
    )


SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS word_count, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(word_count - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and a checksum of its token IDs."""
    pieces = pack_documents(
        read_corpus_table(spark, folder, "documents"), SharedTokenizer.load(spark)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    return boilerplate_report(read_corpus_table(spark, folder, "documents"))


BOILERPLATE_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT bare, true AS goes
    FROM (SELECT DISTINCT bare, source FROM lines WHERE bare != '') GROUP BY bare HAVING count(*) >= 10
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(goes) AS removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (bare) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(removed_lines, 0) AS removed_lines, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the words to take from each document for a mix of 150% of the corpus, using each document at most twice."""
    return plan_mix(
        read_corpus_table(spark, folder, "documents"),
        round_robin_weights(MIX_WEIGHTS),
        MIX_SCALE,
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other vectors by integer inner product for each vector whose ID is divisible by 50."""
    vectors = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return ImpactIndex.build(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


NEAREST_VECTORS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.value * v.value)::BIGINT AS score
    FROM components q JOIN components v USING (place)
    WHERE q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. The table has no URLs, so `source` is used as the host and `lang` as the path."""
    return score_quality(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "labels"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of a 20% holdout set from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels = read_corpus_table(spark, folder, "labels").where(~is_held_out)
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(
        read_corpus_table(spark, folder, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's basic counts and whether it is too short or repetitive, or passes all prose rules."""
    metrics = [
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    ]
    results = check_rules(read_corpus_table(spark, folder, "documents"), report=metrics)
    base_failed = TOO_SHORT.rejects(col("n_words")) | REPETITIVE.rejects(
        col("n_repeat_words"), col("n_words")
    )
    return results.select(
        "doc_id",
        *(metric.__name__ for metric in metrics),
        base_failed.alias("base_failed"),
        "kept",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize embeddings in steps of 1/64, offset them by one million, and project onto 16 whitened components.

    `deviation` is the exact squared distance from the mean times `n` squared, or null if that overflows 64 bits.
    Vectors with an entry of magnitude 2^47 or more are dropped, since doubles cannot hold the quantized value exactly.
    """

    def to_fixed_point(matrix: np.ndarray) -> np.ndarray:
        return np.where(
            np.abs(matrix) < 2.0**47, np.floor(64 * matrix) + 1_000_000, np.nan
        )

    embeddings = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", "embedding"
    )
    whitening = Whitening.fit(embeddings, components=16, prepare=to_fixed_point)
    whitened = whitening.transform(whitening.with_deviation(embeddings))
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(whitening.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(lit(whitening.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(whitening.identity_error).alias("identity_error"),
    )


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by similarity to the benchmark, and rank a 25% sample of those with at least 20 words."""
    docs, target = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return resample(docs, target, Fraction(1, 4), min_words=20, seed=7)
