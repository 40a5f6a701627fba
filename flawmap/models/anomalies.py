"""Anomaly detection for snapshots, so that suspicious ones can be held before they modify a table.

Each check measures how many standard deviations a snapshot is from the baseline of earlier snapshots. Later snapshots
have no influence, so a verdict is the same at ingestion time and when recomputed afterwards. The standard deviation
includes sampling noise, so a small snapshot is not held because of one or two outlier records.
"""

import math
from collections import deque
from collections.abc import Iterator, Mapping
from statistics import median

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    isnull,
    lit,
    log,
    nullif,
    regexp_extract,
    split,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import StructType

from flawmap.columns import ATTEMPT_KEY_COLUMNS
from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.distributed.scans import count_before, max_before, scan, sum_before
from flawmap.distributed.shipping import distribute_package
from flawmap.functions.feeds import (
    CPE_DICT,
    CVE_FEED,
    PLAIN_NAMES,
    FeedNames,
    snapshot_etag,
)
from flawmap.operators.items import with_products
from flawmap.operators.screening import validate_cve_items, validate_dictionary_items

HOLD_THRESHOLD_DEVIATIONS = 5.0

SNAPSHOT_KEY = ["source_type", *ATTEMPT_KEY_COLUMNS]

# Minimum standard deviations of log size and of a share, however stable a feed has been.
_MIN_SIZE_DEVIATION = 0.04
_MIN_SHARE_DEVIATION = 0.02

# Window size of the rolling median used as a feed's baseline size.
_BASELINE_SNAPSHOTS = 15
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826

# Prior mean and standard deviation of a share. The prior has the weight of one snapshot.
_INITIAL_DEVIATION = 0.05
# Shares are averaged in log space to limit the influence of anomalous snapshots. This offset avoids log(0).
_SHARE_OFFSET = 0.02

_SHRUNKEN_REASON = "shrunken"
_SHARE_REASONS = {"faulty_share": "many_faults", "withdrawn_share": "mass_withdrawal"}
_BASELINE_COLUMNS = [
    "source_type",
    "url",
    "size",
    "known",
    "released",
    "other_reasons",
    "settled_reasons",
]


def profile_snapshots(validated: Mapping[str, DataFrame], cves: DataFrame) -> DataFrame:
    """Compute each snapshot's `size` and shares of invalid and withdrawn records, from validated rows by source type.

    The size of a CVE snapshot is its record count. The size of a dictionary is its number of distinct product keys,
    since listing fewer releases is harmless. Snapshots without records get no profile.
    """
    common_columns = [
        *SNAPSHOT_KEY,
        "fetched_at",
        "file_id",
        "record_pos",
        "record_id",
        "size(reasons) > 0 AS faulty",
    ]
    source_dfs = []
    if CVE_FEED in validated:
        matched_cves = cves.where("matches IS NOT NULL").selectExpr(
            "cve_id", "last_modified AS matched_at"
        )
        cve_items = with_products(validated[CVE_FEED]).withColumn(
            "bare", isnull("matches")
        )
        withdrawn_expr = (
            "size(reasons) = 0 AND bare AND last_modified > matched_at AS withdrawn"
        )
        unit_expr = "xxhash64(file_id, record_pos, record_id) AS unit"
        source_dfs.append(
            lookup_join(cve_items, matched_cves, ["cve_id"]).selectExpr(
                *common_columns, withdrawn_expr, unit_expr
            )
        )
    if CPE_DICT in validated:
        unit_expr = "if(product_key IS NULL, NULL, xxhash64(product_key)) AS unit"
        source_dfs.append(
            validated[CPE_DICT].selectExpr(
                *common_columns, "NOT active AS withdrawn", unit_expr
            )
        )
    records = (
        union_by_name(*source_dfs)
        .where("record_pos IS NOT NULL OR record_id IS NOT NULL")
        .distinct()
    )
    shares = [
        (count_if(flag) / count("*")).alias(f"{flag}_share")
        for flag in ("faulty", "withdrawn")
    ]
    sizes = [count("*").alias("record_count"), count_distinct("unit").alias("size")]
    return records.groupBy(*SNAPSHOT_KEY, "fetched_at").agg(*sizes, *shares)


class _SizeBaseline:
    """Rolling window of the log sizes of one feed's most recently accepted snapshots."""

    def __init__(self) -> None:
        self._accepted: deque[float] = deque(maxlen=_BASELINE_SNAPSHOTS)

    def judge(self, snapshot: dict) -> tuple[float | None, float | None]:
        """Return the baseline size and the snapshot's shortfall in standard deviations, then update the window."""
        log_size = math.log(max(snapshot["size"], 1))
        baseline_size = None
        shrinkage = None
        if history := self._accepted or (
            [math.log(snapshot["known"])] if snapshot["known"] else []
        ):
            log_median = median(history)
            baseline_size = math.exp(log_median)
            robust_std = _MAD_SCALE_FACTOR * median(
                abs(x - log_median) for x in history
            )
            # A dictionary lists the same products each time, whereas the number of CVEs in a feed varies randomly.
            sampling_variance = (
                baseline_size**-2
                if snapshot["source_type"] == CPE_DICT
                else 2 / baseline_size
            )
            shrinkage = (log_median - log_size) / math.sqrt(
                robust_std**2 + sampling_variance + _MIN_SIZE_DEVIATION**2
            )
        if (reasons := snapshot["settled_reasons"]) is None:
            reasons = snapshot["other_reasons"] + (
                [_SHRUNKEN_REASON]
                if (shrinkage or 0) >= HOLD_THRESHOLD_DEVIATIONS
                else []
            )
        if snapshot["released"] and _SHRUNKEN_REASON in reasons:
            self._accepted.clear()
        if snapshot["released"] or not reasons:
            self._accepted.append(log_size)
        return baseline_size, shrinkage


def _compute_feed_shrinkage(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_feed, baseline = None, _SizeBaseline()
    for batch in filter(len, batches):
        results = []
        for snapshot in batch.select(_BASELINE_COLUMNS).to_pylist():
            if current_feed != (snapshot["source_type"], snapshot["url"]):
                current_feed = (snapshot["source_type"], snapshot["url"])
                baseline = _SizeBaseline()
            results.append(baseline.judge(snapshot))
        baseline_size, shrinkage = (
            pa.array(column, pa.float64()) for column in zip(*results)
        )
        yield batch.append_column("usual_size", baseline_size).append_column(
            "shrinkage", shrinkage
        )


def _with_shrinkage(
    snapshots: DataFrame, cves: DataFrame, known_products: int, names: FeedNames
) -> DataFrame:
    """Add the baseline `usual_size` and `shrinkage`, the number of standard deviations a snapshot falls below it.

    The baseline and its spread are rolling medians over accepted snapshots only, so one bad snapshot cannot mask the
    next. Until a snapshot is accepted, a yearly feed's baseline is the number of known CVEs with that year in their id,
    and a dictionary's is `known_products`. Each verdict depends on the previous ones, so a feed's snapshots are
    processed in order by a single task, at one small row per snapshot.
    """
    id_year = regexp_extract("cve_id", r"\ACVE-([0-9]{4})-", 1).try_cast("int")
    cves_per_year = cves.groupBy(id_year.alias("year")).agg(count("*").alias("known"))
    df = lookup_join(
        snapshots.withColumn("year", names.year()), cves_per_year, ["year"]
    )
    df = df.withColumn(
        "known",
        when(col("source_type") == CPE_DICT, known_products).otherwise(col("known")),
    )
    distribute_package(df.sparkSession)
    schema = StructType(
        [*df.schema, *StructType.fromDDL("usual_size double, shrinkage double")]
    )
    sorted_df = df.repartition("url").sortWithinPartitions(
        "url", "source_type", "fetch_id"
    )
    return sorted_df.mapInArrow(_compute_feed_shrinkage, schema)


def _find_reverted_fetches(attempts: DataFrame) -> DataFrame:
    """Return the fetches that revert to an earlier, superseded ETag of the same feed."""
    etags = (
        attempts.select(*ATTEMPT_KEY_COLUMNS, snapshot_etag().alias("etag"))
        .dropna()
        .distinct()
    )
    with_previous = scan(
        etags, ["url"], ["fetch_id"], previous=max_before(struct("fetch_id", "etag"))
    )
    first_seen = etags.groupBy("url", "etag").agg(F.min("fetch_id").alias("first_use"))
    reverted = lookup_join(with_previous, first_seen, ["url", "etag"]).where(
        "first_use < fetch_id AND etag != previous.etag"
    )
    return reverted.selectExpr(*ATTEMPT_KEY_COLUMNS, "true AS reverted")


def _share_anomaly_score(share_col: str) -> Column:
    """Return the z-score of a share against the baseline of earlier snapshots of the same source type."""
    weight = col("peers") + 1
    record_count = col("record_count")
    log_prior = log(lit(_INITIAL_DEVIATION + _SHARE_OFFSET))
    expected = exp((col(f"{share_col}_logs") + log_prior) / weight) - _SHARE_OFFSET
    variance = (
        (_INITIAL_DEVIATION / weight) ** 2
        + (expected + 1 / record_count) / record_count
        + _MIN_SHARE_DEVIATION**2
    )
    return (col(share_col) - expected) / sqrt(variance)


def classify_snapshots(
    profiles: DataFrame,
    attempts: DataFrame,
    cves: DataFrame,
    names: FeedNames = PLAIN_NAMES,
    released: DataFrame | None = None,
    previous_verdicts: DataFrame | None = None,
    known_products: int = 0,
) -> DataFrame:
    """Add `usual_size`, `anomaly_score`, `verdict` and `reasons` to the output of `profile_snapshots`.

    The verdict is `hold` if a snapshot is much smaller than its feed's baseline (`shrunken`), has too many invalid
    records (`many_faults`), withdraws too many matches in `cves` or dictionary entries (`mass_withdrawal`), or is a
    dictionary with a superseded ETag (`stale_dictionary`). Otherwise it is `pass`. Stale CVE snapshots are harmless
    because the merge already rejects old revisions.

    `previous_verdicts` holds the results of earlier calls, which also contribute to the baselines. They are final even
    if `cves` has changed since, and are not returned again. `released` lists attempts that were held and then applied
    manually. They count as accepted, and a shrunken one resets its feed's baseline size. `known_products` is the size
    of the existing dictionary that a first snapshot would replace.
    """
    snapshots = profiles.withColumn("settled_reasons", lit(None).cast("array<string>"))
    if previous_verdicts is not None:
        previous_reasons = coalesce(split("reasons", ","), array()).alias(
            "settled_reasons"
        )
        snapshots = union_by_name(
            snapshots, previous_verdicts.select(*profiles.columns, previous_reasons)
        )
    log_sums = {
        f"{share_col}_logs": sum_before(log(col(share_col) + _SHARE_OFFSET))
        for share_col in _SHARE_REASONS
    }
    released = (profiles.limit(0) if released is None else released).selectExpr(
        *ATTEMPT_KEY_COLUMNS, "true AS released"
    )
    snapshots = scan(
        snapshots,
        ["source_type"],
        ATTEMPT_KEY_COLUMNS,
        peers=count_before(),
        **log_sums,
    )
    snapshots = snapshots.join(
        _find_reverted_fetches(attempts), ATTEMPT_KEY_COLUMNS, "left"
    ).join(released, ATTEMPT_KEY_COLUMNS, "left")

    z_scores = {_SHRUNKEN_REASON: col("shrinkage")} | {
        reason: _share_anomaly_score(share_col)
        for share_col, reason in _SHARE_REASONS.items()
    }
    shrunken_reason, *other_reasons = (
        when(z_score >= HOLD_THRESHOLD_DEVIATIONS, reason)
        for reason, z_score in z_scores.items()
    )
    other_reasons.append(
        when(col("reverted") & (col("source_type") == CPE_DICT), "stale_dictionary")
    )
    snapshots = snapshots.withColumn(
        "other_reasons", array_compact(array(*other_reasons))
    )
    scored = _with_shrinkage(snapshots, cves, known_products, names)
    reasons = nullif(concat_ws(",", shrunken_reason, "other_reasons"), lit(""))
    return scored.where("settled_reasons IS NULL").select(
        *profiles.columns,
        F.round("usual_size").cast("bigint").alias("usual_size"),
        F.round(greatest(lit(0.0), *z_scores.values()), 2).alias("anomaly_score"),
        when(reasons.isNull(), "pass").otherwise("hold").alias("verdict"),
        reasons.alias("reasons"),
    )


def assess_snapshots(
    items: DataFrame,
    dictionary_entries: DataFrame,
    attempts: DataFrame,
    cves: DataFrame,
    names: FeedNames = PLAIN_NAMES,
) -> DataFrame:
    """Validate and profile unpacked snapshots, then classify them with `classify_snapshots`."""
    validated = {
        CVE_FEED: validate_cve_items(items),
        CPE_DICT: validate_dictionary_items(dictionary_entries),
    }
    return classify_snapshots(profile_snapshots(validated, cves), attempts, cves, names)
