"""Product reports: CVE counts, CPE dictionary coverage and relationships between products."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    from_json,
    grouping,
    inline,
    posexplode,
    row_number,
    to_json,
    when,
)

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.graphs import connected_components
from flawmap.distributed.overlaps import link_by_two_shared_elements, find_similar_sets
from flawmap.distributed.rows import (
    with_columns_evaluated_once,
    lookup_join,
    union_by_name,
)
from flawmap.functions import cpe
from flawmap.functions.entries import extract_products
from flawmap.functions.times import utc_year
from flawmap.operators.dictionary import entry_cpe_name, successor_names


def explode_cve_products(cves: DataFrame) -> DataFrame:
    """Explode CVEs to one row per distinct product in their entries."""
    return cves.select("*", inline(extract_products("matches"))).drop("matches")


def rollup_cve_counts(entries: DataFrame) -> DataFrame:
    """Count distinct CVEs and all entries at each `grain`: `year` (per product), `product`, `vendor` and `total`."""
    rollup_cols = [*PRODUCT_COLUMNS, "published_year"]
    entries_with_year = entries.select(
        "cve_id", *PRODUCT_COLUMNS, utc_year("published").alias("published_year")
    )
    grain = (
        when(grouping("cpe_vendor") == 1, "total")
        .when(grouping("cpe_product") == 1, "vendor")
        .when(grouping("published_year") == 1, "product")
        .otherwise("year")
    )
    counts = entries_with_year.rollup(*rollup_cols).agg(
        grain.alias("grain"),
        count_distinct("cve_id").alias("cves"),
        count("*").alias("entries"),
    )
    # A rollup over empty input returns no rows, so add a zero row to always report the grand total.
    zero_total = entries.sparkSession.sql(
        "SELECT 'total' AS grain, 0L AS cves, 0L AS entries"
    )
    grouped = union_by_name(counts, zero_total).groupBy("grain", *rollup_cols)
    return grouped.agg(
        F.sum("cves").alias("cve_count"), F.sum("entries").alias("entry_count")
    )


def rank_top_products_by_year(cves: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by CVE count for each publication year, with their previous year's count."""
    year = utc_year("published")
    # Also emit each CVE under the following year, so that `previous_count` needs no self-join.
    product_years = explode_cve_products(cves).select(
        *PRODUCT_COLUMNS,
        posexplode(array(year, year + 1)).alias("age", "published_year"),
    )
    counts = product_years.groupBy("published_year", *PRODUCT_COLUMNS).agg(
        expr("count_if(age = 0) AS cve_count"),
        expr("count_if(age = 1) AS previous_count"),
    )
    # Spark pushes the limit below the shuffle, so each window partition receives at most `top_n` rows per task.
    rank_window = Window.partitionBy("published_year").orderBy(
        desc("cve_count"), *PRODUCT_COLUMNS
    )
    ranked = counts.where("cve_count > 0").withColumn(
        "rank_no", row_number().over(rank_window)
    )
    top_products = ranked.where(col("rank_no") <= top_n)
    return top_products.select(
        "published_year", "rank_no", *PRODUCT_COLUMNS, "cve_count", "previous_count"
    )


def find_missing_from_dictionary(cves: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the products referenced by CVEs but missing from the dictionary, flagging whether it has their vendor."""
    grouped_by_product = explode_cve_products(cves).groupBy(*PRODUCT_COLUMNS)
    counts = grouped_by_product.agg(
        count("*").alias("cve_count"), F.max("last_modified").alias("last_modified")
    )
    missing_products = counts.join(
        dictionary.select(*PRODUCT_COLUMNS).distinct(), PRODUCT_COLUMNS, "left_anti"
    )
    known_vendors = dictionary.selectExpr("cpe_vendor", "true AS known").distinct()
    return lookup_join(missing_products, known_vendors, ["cpe_vendor"]).selectExpr(
        *counts.columns, "known IS NOT NULL AS vendor_known"
    )


def _product_node_id(
    vendor: Column | str = "cpe_vendor", product: Column | str = "cpe_product"
) -> Column:
    """Encode a product as a JSON string. `vendor:product` would be ambiguous, since either may contain a colon."""
    return to_json(array(vendor, product))


def _label_components(members: DataFrame, prefix: str) -> DataFrame:
    """Add `<prefix>_id`, the smallest `vendor:product` string in each `component`, and `<prefix>_size`."""
    component_labels = members.groupBy("component").agg(
        F.min(cpe.format_vendor_product()).alias(f"{prefix}_id"),
        count("*").alias(f"{prefix}_size"),
    )
    return lookup_join(members, component_labels, ["component"])


def find_rename_components(dictionary_entries: DataFrame) -> DataFrame:
    """Return the products linked to another product by a deprecation, each with its connected `component`."""
    name_pairs = dictionary_entries.select(
        entry_cpe_name().alias("old"), explode(successor_names()).alias("new")
    )
    parsed_pairs = with_columns_evaluated_once(
        name_pairs, a=cpe.split_name(col("old")), b=cpe.split_name(col("new"))
    )
    endpoints = [col("a"), col("b")]
    edges = parsed_pairs.where(
        cpe.is_well_formed(endpoints[0]) & cpe.is_well_formed(endpoints[1])
    ).select(
        *(
            _product_node_id(*(cpe.field(endpoint, name) for name in PRODUCT_COLUMNS))
            for endpoint in endpoints
        )
    )
    vendor_product = from_json("node", "array<string>")
    return materialize(
        connected_components(edges)
        .select("component", vendor_product[0], vendor_product[1])
        .toDF("component", *PRODUCT_COLUMNS)
    )


def find_rename_families(dictionary_entries: DataFrame, cves: DataFrame) -> DataFrame:
    """Group products linked by deprecations into families and count the distinct CVEs across each family."""
    members = find_rename_components(dictionary_entries)
    member_cves = lookup_join(
        explode_cve_products(cves), members, PRODUCT_COLUMNS, "inner"
    )
    cve_counts = member_cves.groupBy("component").agg(
        count_distinct("cve_id").alias("cves")
    )
    return lookup_join(
        _label_components(members, "family"), cve_counts, ["component"]
    ).selectExpr(
        *PRODUCT_COLUMNS,
        "family_id",
        "family_size",
        "coalesce(cves, 0) AS family_cve_count",
    )


def cluster_by_shared_cves(cves: DataFrame) -> DataFrame:
    """Cluster products into connected components, linking two products if they share at least two CVEs."""
    product_cves = materialize(
        explode_cve_products(cves).select(
            *PRODUCT_COLUMNS, _product_node_id().alias("node"), "cve_id"
        )
    )
    components = connected_components(
        link_by_two_shared_elements(product_cves.select("node", "cve_id"))
    )
    products = product_cves.drop("cve_id").distinct().join(components, "node", "left")
    members = products.select(
        *PRODUCT_COLUMNS, coalesce("component", "node").alias("component")
    )
    return _label_components(members, "cluster").select(
        *PRODUCT_COLUMNS, "cluster_id", "cluster_size"
    )


def find_similar_products(
    cves: DataFrame, threshold: Fraction = Fraction(1, 2), min_cves: int = 3
) -> DataFrame:
    """Return the pairs of `cpe_pairs` values whose CVE sets have a Jaccard similarity of at least `threshold`."""
    product_cves = cves.select(
        explode(array_distinct(array_compact("cpe_pairs"))), "cve_id"
    )
    return find_similar_sets(product_cves, threshold, min_cves).withColumnsRenamed(
        {"a": "product_a", "b": "product_b"}
    )
