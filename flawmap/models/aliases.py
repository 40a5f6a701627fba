"""Entity resolution for vendor and product names that refer to the same software.

Each product occurrence yields *match keys* (the `clue` column): its normalised spelling, its title, or its name
combined with a release or CVE. Other keys are independent of the product name: a version alone, with its vendor or
with the preceding version, and a CVE with the end of its version range. Products that share a key are each linked to
the best-attested one among them, so the cost scales with the number of keys rather than the number of product pairs.
All links from one product to another are combined into a score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    nullif,
    product,
    regexp_replace,
    replace,
    struct,
    when,
)

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.rows import (
    with_columns_evaluated_once,
    first_per_key,
    lookup_join,
    union_by_name,
)
from flawmap.distributed.scans import max_before, scan
from flawmap.functions import cpe
from flawmap.functions.text import words
from flawmap.functions.versions import version_key
from flawmap.operators.dictionary import entry_cpe_name
from flawmap.operators.products import explode_cve_products, find_rename_components
from flawmap.operators.ranges import explode_entries

MIN_SCORE = 0.5

# Probability that a single match of each kind indicates an alias. `_NAME_WEIGHTS` rely on the product name without
# its vendor, so they are divided among the vendors that use that name.
_WEIGHTS = {"spelling": 0.95, "title": 0.8}
_NAME_WEIGHTS = {"name": 0.4, "release": 0.3, "cve": 0.5}
# These keys still match after a product is renamed. Their weight decreases as more products share them.
_VERSION_EVIDENCE_WEIGHTS = {
    "vendor_release": 0.45,
    "version": 0.3,
    "succession": 0.2,
    "fix": 0.2,
}
# Releases such as 1 and 2.0, which are too common to identify a product.
_ROUND_RELEASE_PATTERN = r"\A[0-9]+(\.0)*\z"

# Vendor name suffixes that appear inconsistently across sources.
_VENDOR_SUFFIX_PATTERN = r"(?: (?:co|corp|corporation|foundation|gmbh|inc|labs|llc|ltd|org|project|software|team))+\z"


def _normalize_name(text: Column | str, strip_pattern: str | None = None) -> Column:
    """Lowercase a name and strip escapes and punctuation. `+` and `#` are spelled out to keep C, C++ and C# distinct."""
    expanded = replace(replace(text, lit("+"), lit("plus")), lit("#"), lit("sharp"))
    tokenized = array_join(words(expanded), " ")
    return nullif(
        replace(
            (
                regexp_replace(tokenized, strip_pattern, "")
                if strip_pattern
                else tokenized
            ),
            lit(" "),
        ),
        lit(""),
    )


def _collect_product_evidence(
    dictionary_entries: DataFrame, cves: DataFrame, packages: DataFrame
) -> DataFrame:
    """Return distinct product occurrences with a `title` and `release`, or with a `cve_id`."""
    fields = col("fields")
    parsed_entries = with_columns_evaluated_once(
        dictionary_entries, fields=cpe.split_name(entry_cpe_name())
    ).where(cpe.is_well_formed(fields))
    unversioned_title = regexp_replace("title", r"\sv?[0-9]\S*\z", "")
    dictionary_products = parsed_entries.select(
        *cpe.select_fields(fields, PRODUCT_COLUMNS),
        when(cpe.is_pinned(fields), cpe.release_version(fields)).alias("release"),
        when(cpe.is_pinned(fields), unversioned_title)
        .otherwise(col("title"))
        .alias("title"),
    )
    package_products = packages.dropna(subset=PRODUCT_COLUMNS).select(
        *PRODUCT_COLUMNS, col("package_version").alias("release")
    )
    curated = union_by_name(
        dictionary_products,
        explode_cve_products(cves).select(*PRODUCT_COLUMNS, "cve_id"),
    ).withColumn("curated", lit(True))
    return union_by_name(curated, package_products).distinct()


def _collect_version_evidence(occurrences: DataFrame, cves: DataFrame) -> DataFrame:
    """Return products with the `version`, `vendor_release` and `succession` keys of a release, or a CVE's `fix` key."""
    distinctive = occurrences.where(
        col("curated") & ~col("release").rlike(_ROUND_RELEASE_PATTERN)
    )
    releases = distinctive.select(
        *PRODUCT_COLUMNS, version_key("release").alias("version")
    ).distinct()
    with_previous = scan(
        releases, PRODUCT_COLUMNS, ["version"], previous=max_before("version")
    )
    return union_by_name(
        with_previous.selectExpr(
            "*",
            "version || cpe_vendor AS vendor_release",
            "previous || version AS succession",
        ),
        explode_entries(cves).selectExpr(
            *PRODUCT_COLUMNS, "cve_id || ' ' || end_version AS fix"
        ),
    )


def discover_aliases(
    dictionary_entries: DataFrame, cves: DataFrame, packages: DataFrame
) -> DataFrame:
    """Return one row per product that is a likely alias of a better-attested one, with the supporting evidence.

    Pairs that are already linked by deprecations are excluded.
    """
    occurrences = materialize(
        _collect_product_evidence(dictionary_entries, cves, packages)
    )
    product_counts = occurrences.groupBy(*PRODUCT_COLUMNS).agg(
        struct(
            count("curated").alias("curated"),
            count("*").alias("seen"),
            *PRODUCT_COLUMNS,
        ).alias("alias")
    )
    key_exprs = {
        "spelling": concat(
            "name", lit(" "), _normalize_name("cpe_vendor", _VENDOR_SUFFIX_PATTERN)
        ),
        "title": _normalize_name("title"),
        "name": col("name"),
        "release": concat("name", lit(" "), version_key("release")),
        "cve": concat("name", lit(" "), "cve_id"),
        **{kind: col(kind) for kind in _VERSION_EVIDENCE_WEIGHTS},
    }
    exploded_keys = explode(
        map_from_arrays(lit(list(key_exprs)), array(*key_exprs.values()))
    ).alias("kind", "clue")
    evidence = union_by_name(
        occurrences, _collect_version_evidence(occurrences, cves)
    ).withColumn("name", _normalize_name("cpe_product"))
    raw_keys = lookup_join(evidence, product_counts, PRODUCT_COLUMNS).select(
        "alias", "name", exploded_keys
    )
    match_keys = materialize(raw_keys.where("clue IS NOT NULL").distinct())

    canonical_by_key = match_keys.groupBy("kind", "clue").agg(
        F.max("alias").alias("canonical"), count("*").alias("holders")
    )
    links = lookup_join(
        match_keys, canonical_by_key.where("holders > 1"), ["kind", "clue"], "inner"
    ).where("alias != canonical")
    version_weight = coalesce(
        *(
            when(col("kind") == kind, weight)
            for kind, weight in _VERSION_EVIDENCE_WEIGHTS.items()
        )
    )
    candidate_pairs = links.groupBy("alias", "name", "canonical").agg(
        *(count_if(col("kind") == kind).alias(f"by_{kind}") for kind in key_exprs),
        product(1 - version_weight * 2 / col("holders")).alias("trail_doubt"),
    )
    same_name_counts = canonical_by_key.where("kind = 'name'").selectExpr(
        "clue AS name", "holders - 1 AS namesakes"
    )

    non_match_prob = coalesce("trail_doubt", lit(1.0))
    for kind, weight in (_WEIGHTS | _NAME_WEIGHTS).items():
        num_candidates = (
            greatest("namesakes", lit(1)) if kind in _NAME_WEIGHTS else lit(1)
        )
        non_match_prob *= F.pow(1 - weight / num_candidates, f"by_{kind}")
    scored = lookup_join(candidate_pairs, same_name_counts, ["name"]).withColumn(
        "score", F.round(1 - non_match_prob, 4)
    )
    likely_aliases = _exclude_known_renames(
        scored.where(col("score") >= MIN_SCORE), dictionary_entries
    )
    return first_per_key(
        likely_aliases, ["alias"], -col("score"), "canonical"
    ).selectExpr(
        "alias.cpe_vendor",
        "alias.cpe_product",
        "canonical.cpe_vendor AS canonical_vendor",
        "canonical.cpe_product AS canonical_product",
        "score",
        "by_spelling > 0 AS same_spelling",
        "by_title > 0 AS same_title",
        "by_release AS shared_releases",
        "by_cve AS shared_cves",
        "by_vendor_release AS shared_vendor_releases",
        "by_succession AS shared_successions",
        "by_fix AS shared_fixes",
    )


def _exclude_known_renames(
    pairs: DataFrame, dictionary_entries: DataFrame
) -> DataFrame:
    components = find_rename_components(dictionary_entries)
    for side in ("alias", "canonical"):
        with_component = lookup_join(
            pairs.select("*", *(f"{side}.{name}" for name in PRODUCT_COLUMNS)),
            components,
            PRODUCT_COLUMNS,
        )
        pairs = with_component.drop(*PRODUCT_COLUMNS).withColumnRenamed(
            "component", f"{side}_family"
        )
    return pairs.where("coalesce(alias_family != canonical_family, true)").drop(
        "alias_family", "canonical_family"
    )
