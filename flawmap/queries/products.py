"""Queries on products: rankings, missing dictionary entries and relationships between products."""

from pyspark.sql import DataFrame, SparkSession

from flawmap.operators import products
from flawmap.sources.archive import read_stored_cves, read_stored_entries, read_table


def product_cve_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct CVEs by vendor, product and publication year, with subtotals."""
    return products.rollup_cve_counts(read_stored_entries(spark, folder))


def top_products_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most affected products of each publication year."""
    return products.rank_top_products_by_year(read_stored_cves(spark, folder))


def products_missing_from_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Find products that are referenced by CVEs but missing from the dictionary, for curators to fix."""
    dictionary = read_table(spark, folder, "stored_dictionary")
    return products.find_missing_from_dictionary(
        read_stored_cves(spark, folder), dictionary
    )


def product_rename_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group products linked by renames or merges, with the CVEs under any of their names."""
    return products.find_rename_families(
        read_table(spark, folder, "cpe_dict_items"), read_stored_cves(spark, folder)
    )


def shared_cve_product_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster products connected by shared CVEs, which can indicate forks or bundled code."""
    return products.cluster_by_shared_cves(read_stored_cves(spark, folder))


def similar_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that share at least half of their CVEs and are likely aliases or editions."""
    return products.find_similar_products(read_table(spark, folder, "stored_cves"))
