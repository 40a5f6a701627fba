"""Predicting a CVE's severity from its summary."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit

from flawmap.distributed.checkpoints import materialize
from flawmap.functions.text import words

# Number of hash buckets. Every token is hashed to one, with no minimum frequency.
_NUM_FEATURES = 1 << 16
# Divided by the training set size, so the L2 penalty stays fixed relative to the total loss. A token then needs the
# same number of occurrences to gain weight, regardless of the rest of the training data.
_REGULARIZATION = 10.0


def _with_tokens(cves: DataFrame) -> DataFrame:
    return cves.withColumn("tokens", words("summary"))


def predict_severity(rated_cves: DataFrame, pending_cves: DataFrame) -> DataFrame:
    """Return `predicted_severity` and its probability for each pending CVE, by logistic regression on summary tokens.

    Both are null if no CVE in `rated_cves` has a `severity`.
    """
    training_data = materialize(
        _with_tokens(rated_cves.where("severity IS NOT NULL")).select(
            "tokens", "severity"
        )
    )
    training_count = training_data.count()
    if not training_count:
        return pending_cves.selectExpr(
            "cve_id", "string(NULL) AS predicted_severity", "double(NULL) AS confidence"
        )

    vectorizer = HashingTF(
        inputCol="tokens", outputCol="features", binary=True, numFeatures=_NUM_FEATURES
    )
    indexer = StringIndexer(
        inputCol="severity", outputCol="label", stringOrderType="alphabetAsc"
    )
    classifier = LogisticRegression(
        family="multinomial",
        regParam=_REGULARIZATION / training_count,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = Pipeline(stages=[indexer, vectorizer, classifier]).fit(training_data)

    severity_labels = lit(model.stages[0].labels)
    # Floating-point sums depend on task order; rounding to four decimals keeps the result reproducible.
    return model.transform(
        _with_tokens(pending_cves.select("cve_id", "summary"))
    ).select(
        "cve_id",
        severity_labels[col("prediction").cast("int")].alias("predicted_severity"),
        F.round(array_max(vector_to_array("probability")), 4).alias("confidence"),
    )
