"""Exact Jaccard similarity self-join on word shingles.

Exact duplicates are collapsed first. Documents that share a prefix shingle (`prefixes`) form a block, and all blocks
with the same smallest id form one neighbourhood, so a pair is compared once rather than once per shingle. Signature
trees then join the documents within each neighbourhood (`neighbourhoods`): Spark traverses the upper levels
(`forests`), and individual tasks traverse the lower ones (`signature_trees`).

Texts are tokenized on ASCII whitespace with A to Z lower-cased, and word shingles are compared by 64-bit hash. A text
with fewer words than the shingle size is a single shingle. Null and empty texts have an empty shingle set and match
nothing, not even each other; long texts are not truncated. The threshold is inclusive. Rows with a null id are
dropped, duplicate rows count as one document, other columns are ignored, and empty input returns no rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from flawmap.distributed.broadcasts import broadcast_if_small, eager_lookup_join
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.graphs import find_component_roots
from flawmap.distributed.rows import lookup_join
from flawmap.llm.documents import DeduplicatedTexts, deduplicate_texts
from flawmap.llm.neighbourhoods import (
    Neighbourhoods,
    Similarity,
    aggregate_memberships,
    select_member_texts,
)
from flawmap.llm.prefixes import compute_shared_prefixes


def jaccard_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Pairs that are already connected are skipped, so the cost is linear in the size of a near-duplicate group.
    See the module docstring for edge cases.
    """
    return _compute_components(deduplicate_texts(docs), similarity)


def jaccard_links(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all links `(a, b, jaccard)` between distinct texts, and a per-document summary.

    A text is identified by its `original`, the smallest id with that text. The summary has `doc_id`, `original`,
    `n_shingles` and `n_links`, the number of other documents it links to, including exact duplicates.
    """
    deduped = deduplicate_texts(docs)
    sizes, neighbourhoods = _build_candidate_neighbourhoods(deduped, similarity)
    links = materialize(neighbourhoods.all_links())

    documents = deduped.share(sizes.toDF("doc_id", "n_shingles"))
    docs_per_text = documents.groupBy(col("original").alias("partner")).count()
    self_links = sizes.where("size > 0").select("doc_id", "doc_id")
    edges = (
        links.select("a", "b")
        .union(links.select("b", "a"))
        .union(self_links)
        .toDF("original", "partner")
    )
    link_counts = (
        lookup_join(edges, docs_per_text, ["partner"])
        .groupBy("original")
        .agg(F.sum("count").alias("reached"))
    )
    doc_stats = lookup_join(documents, link_counts, ["original"])
    return links, doc_stats.selectExpr(
        "doc_id", "original", "n_shingles", "coalesce(reached - 1, 0) AS n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows of `docs` whose id is null or the smallest in its component, preserving all columns.

    Rows with the same id and text are deduplicated. If an id has several distinct texts, only the one with the
    smallest SHA-256 is compared, and the others are kept.
    """
    deduped = deduplicate_texts(docs)
    return deduped.drop(
        docs, _compute_components(deduped, similarity).where("doc_id != component_id")
    )


def _compute_components(
    deduped: DeduplicatedTexts, similarity: Similarity
) -> DataFrame:
    sizes, neighbourhoods = _build_candidate_neighbourhoods(deduped, similarity)
    return label_components(deduped, sizes, neighbourhoods.spanning_links())


def _build_candidate_neighbourhoods(
    deduped: DeduplicatedTexts, similarity: Similarity
) -> tuple[DataFrame, Neighbourhoods]:
    sizes, members = build_prefix_neighbourhoods(deduped.original_texts(), similarity)
    return sizes, Neighbourhoods(
        members, select_member_texts(deduped.texts, members), similarity
    )


def build_prefix_neighbourhoods(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each text's `(doc_id, size)`, and memberships such that every similar pair shares a neighbourhood."""
    prefixes = materialize(
        compute_shared_prefixes(texts, similarity.shingle_words, similarity.threshold)
    )
    postings = prefixes.select(
        "doc_id", "size", "shared", posexplode("blocks").alias("rarer", "block")
    )
    blocks = postings.groupBy("block").agg(
        F.min("doc_id").alias("leader"),
        F.min("size").alias("smallest"),
        count("*").alias("holders"),
    )
    # Positional filter: two sets can overlap only in their rarest shared shingle and the more frequent ones after it.
    numerator, denominator = similarity.threshold.as_integer_ratio()
    max_overlap = col("shared") - col("rarer")
    can_meet_threshold = (
        max_overlap * (numerator + denominator)
        >= (col("size") + col("smallest")) * numerator
    )
    members = eager_lookup_join(
        postings, blocks.where("holders > 1"), ["block"], "inner"
    ).where(can_meet_threshold)
    return prefixes.select("doc_id", "size"), aggregate_memberships(members)


def label_components(
    deduped: DeduplicatedTexts, sizes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id)` for all documents, given their originals' set sizes and links."""
    components = broadcast_if_small(
        find_component_roots(links).toDF("doc_id", "component")
    )
    return deduped.share(lookup_join(sizes, components, ["doc_id"])).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, coalesce(component, original)) AS component_id",
    )
