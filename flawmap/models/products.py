"""Predicting the product for a CVE from its text, or for a package from its name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    regexp_replace,
    regexp_substr,
    struct,
)

from flawmap.columns import PRODUCT_COLUMNS
from flawmap.distributed.rows import with_columns_evaluated_once, union_by_name
from flawmap.functions.text import word_ngrams, words
from flawmap.models.voting import learn_rules, predict_by_vote

# Affixes that repositories add to a project name: language and library prefixes, split-package and slot suffixes.
_PACKAGING_PREFIX = (
    r"\A(?:(?:py|python|perl|ruby|rust|golang|node|php)[0-9]* |(?:lib ?)+)"
)
_PACKAGING_SUFFIX = (
    r"(?: ?[0-9]+)?(?: (?:bin|common|dbg|dev|devel|doc|docs|git|libs|static|svn))*\z"
)


def _with_text_features(cves: DataFrame) -> DataFrame:
    tokens = col("_tokens")
    features = concat(
        tokens, word_ngrams(tokens, 2), array(concat(lit("assigner="), "assigner"))
    )
    return with_columns_evaluated_once(cves, _tokens=words("summary")).withColumn(
        "cues", features
    )


def suggest_cve_products(
    analysed_cves: DataFrame, pending_cves: DataFrame
) -> DataFrame:
    """Predict the most likely product for each pending CVE, using only its `summary` and `assigner`.

    `analysed_cves` must also have `products`, the training labels. Each product name is added as an extra training
    example, since a summary rarely mentions all the products of its CVE.
    """
    labelled = analysed_cves.where("products IS NOT NULL").select(
        "summary", "assigner", "products"
    )
    product_name_examples = (
        labelled.select(inline("products"))
        .distinct()
        .select(
            concat_ws(" ", *PRODUCT_COLUMNS).alias("summary"),
            array(struct(*PRODUCT_COLUMNS)).alias("products"),
        )
    )
    rules = learn_rules(
        _with_text_features(union_by_name(labelled, product_name_examples))
    )
    return predict_by_vote(
        rules,
        _with_text_features(pending_cves.select("cve_id", "summary", "assigner")),
        "cve_id",
    )


def _with_name_features(packages: DataFrame) -> DataFrame:
    normalised_name = array_join(words("package_name"), " ")
    project_name = regexp_replace(
        regexp_replace(normalised_name, _PACKAGING_PREFIX, ""), _PACKAGING_SUFFIX, ""
    )

    def build_version_feature(pattern: str) -> Column:
        """Combine the project name with part of the version to disambiguate names many vendors use, such as "core"."""
        return concat(
            "_project",
            lit(f"@{pattern}="),
            regexp_substr("package_version", lit(pattern)),
        )

    full_name_features = array(
        concat(lit("name="), "package_name"),
        concat(lit("project="), "_project"),
        *map(
            build_version_feature,
            [r"[0-9]+", r"[0-9]+\.[0-9]+", r"[0-9]+(?:\.[0-9]+)*+"],
        ),
    )
    return with_columns_evaluated_once(packages, _project=project_name).withColumn(
        "cues", concat(full_name_features, words("_project"))
    )


def suggest_package_products(
    mapped_packages: DataFrame, pending_packages: DataFrame
) -> DataFrame:
    """Predict the most likely product for each pending package, using only its name and version."""
    package_columns = ["package_id", "package_name", "package_version"]
    training_data = mapped_packages.dropna(subset=PRODUCT_COLUMNS).select(
        *package_columns, array(struct(*PRODUCT_COLUMNS)).alias("products")
    )
    rules = learn_rules(_with_name_features(training_data.distinct()))
    return predict_by_vote(
        rules,
        _with_name_features(pending_packages.select(*package_columns).distinct()),
        "package_id",
    )
