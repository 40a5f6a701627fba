"""Overwrite `cpe_dictionary` from dictionary snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_distinct, isnotnull

from flawmap.columns import ATTEMPT_KEY_COLUMNS
from flawmap.distributed.checkpoints import materialize
from flawmap.functions.feeds import CPE_DICT
from flawmap.operators.screening import validate_dictionary_files
from flawmap.plans.cves import exclude_retracted
from flawmap.storage.tables import APPLIED_FILES, CPE_DICTIONARY
from flawmap.storage.warehouse import Snapshot, Transaction

_LOADED_FETCH_KEY = "cpe_dictionary.fetch_id"


def apply_snapshots(txn: Transaction, validated: DataFrame) -> DataFrame:
    """Replace the dictionary with the latest intact snapshot (no broken files), unless a newer one is loaded.

    Returns the attempt key and `num_updates`, the number of product keys, for each intact snapshot. Retracted
    snapshots are skipped.
    """
    snapshots = validated.groupBy(*ATTEMPT_KEY_COLUMNS).agg(
        bool_and("intact").alias("whole"),
        count_distinct("product_key").alias("num_updates"),
    )
    # Late-arriving files of an already applied snapshot must not be treated as a complete dictionary.
    applied_files = txn.before.read_around(APPLIED_FILES, validated).where(
        col("source_type") == CPE_DICT
    )
    candidates = exclude_retracted(txn.before, snapshots.where("whole"))
    new_snapshots = materialize(
        candidates.join(
            applied_files.select(*ATTEMPT_KEY_COLUMNS).distinct(),
            ATTEMPT_KEY_COLUMNS,
            "left_anti",
        )
    )
    latest_fetch_id = new_snapshots.agg(F.max("fetch_id")).first()[0]
    loaded_fetch_id = txn.marks.get(_LOADED_FETCH_KEY)
    if latest_fetch_id is not None and (
        loaded_fetch_id is None or latest_fetch_id > loaded_fetch_id
    ):
        _replace_dictionary(txn, validated, latest_fetch_id)
    return new_snapshots.select(*ATTEMPT_KEY_COLUMNS, "num_updates")


def restore_dictionary(
    txn: Transaction, retracted: DataFrame, files: DataFrame, first_commit: Snapshot
) -> None:
    """If the loaded snapshot's fetch id is in `retracted`, roll back to the latest intact, non-retracted snapshot.

    Of the applied `files`, only that snapshot's are read. If no such snapshot exists, the dictionary is reset to
    what `first_commit` imported, or emptied if it imported none.
    """
    loaded_fetch_id = txn.marks.get(_LOADED_FETCH_KEY)
    if (
        loaded_fetch_id is None
        or retracted.where(col("fetch_id") == loaded_fetch_id).isEmpty()
    ):
        return
    applied_files = txn.before.read(APPLIED_FILES).where(col("source_type") == CPE_DICT)
    remaining_by_attempt = applied_files.join(
        retracted, "fetch_id", "left_anti"
    ).groupBy(*ATTEMPT_KEY_COLUMNS)
    latest_fetch_id = (
        remaining_by_attempt.agg(bool_and("intact").alias("whole"))
        .where("whole")
        .agg(F.max("fetch_id"))
        .first()[0]
    )
    if latest_fetch_id is None:
        txn.replace(
            CPE_DICTIONARY,
            first_commit.read(
                CPE_DICTIONARY, [] if _LOADED_FETCH_KEY in first_commit.marks else None
            ),
        )
        del txn.marks[_LOADED_FETCH_KEY]
    else:
        _replace_dictionary(
            txn,
            validate_dictionary_files(files.where(col("fetch_id") == latest_fetch_id)),
            latest_fetch_id,
        )


def _replace_dictionary(txn: Transaction, validated: DataFrame, fetch_id: int) -> None:
    product_keys = validated.where(
        (col("fetch_id") == fetch_id) & isnotnull("product_key")
    ).select("product_key.*")
    txn.replace(CPE_DICTIONARY, product_keys.distinct())
    txn.marks[_LOADED_FETCH_KEY] = fetch_id
