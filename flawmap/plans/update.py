"""Update all tables from feed files, dictionary files and download attempts in a single commit."""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from flawmap.columns import ATTEMPT_KEY_COLUMNS, FETCH_COLUMNS
from flawmap.distributed.broadcasts import broadcast_if_small
from flawmap.distributed.checkpoints import materialize
from flawmap.distributed.jobs import run_concurrently
from flawmap.distributed.rows import lookup_join, union_by_name
from flawmap.functions.feeds import CPE_DICT, CVE_FEED, HTTP_OK
from flawmap.operators.ranges import explode_entries
from flawmap.operators.screening import (
    faults,
    validate_dictionary_files,
    validate_feed_files,
    select_valid_revisions,
)
from flawmap.plans.admission import check_snapshot_admission
from flawmap.plans.cves import apply_revisions
from flawmap.plans.dictionary import apply_snapshots
from flawmap.plans.ledger import record_outcomes
from flawmap.plans.options import DEFAULT_OPTIONS, UpdateOptions
from flawmap.plans.ranges import rebuild_ranges
from flawmap.sources.landing import read_bodies
from flawmap.storage.tables import (
    APPLIED_FILES,
    CVES,
    QUARANTINE,
    STRICT_FAULTS,
    VULNERABLE_CPES,
)
from flawmap.storage.warehouse import Transaction, Warehouse


class FaultyCycleError(Exception):
    """Raised when a strict update finds a validation fault. Only the cycles before the faulty one are committed."""

    def __init__(self, fault: Row) -> None:
        record_suffix = (
            "" if fault.record_pos is None else f", record {fault.record_pos}"
        )
        reasons = ", ".join(dict.fromkeys(fault.reasons))
        super().__init__(
            f"cycle {fault.cycle_no} rolled back: file {fault.file_id} of {fault.url}{record_suffix}: {reasons}"
        )
        self.fault = fault


def find_first_fault(fault_rows: DataFrame) -> Row | None:
    """Return the location and reasons of the earliest quarantine row, or None if there are no rows."""
    return fault_rows.agg(
        F.min(struct("cycle_no", "fetch_id", "file_id", "record_pos", "url", "reasons"))
    ).first()[0]


def apply_update(
    warehouse: Warehouse,
    feeds: DataFrame | None = None,
    dictionaries: DataFrame | None = None,
    attempts: DataFrame | None = None,
    options: UpdateOptions = DEFAULT_OPTIONS,
) -> None:
    """Apply documents and download attempts to the warehouse atomically. A failed run changes nothing.

    `feeds` and `dictionaries` have `file_id`, the fetch columns, and either a `body` or the `path` of a landed
    file. All files of a dictionary snapshot must be passed in the same run. Files that were already applied are
    skipped without being opened, so any input can be replayed. Without `attempts`, the ledger records each file
    as a download with no ETag.
    """
    with warehouse.transaction() as txn:
        validated = _validate_new_files(txn, {CVE_FEED: feeds, CPE_DICT: dictionaries})
        fault = (
            _report_first_fault(txn, union_by_name(*validated.values()))
            if options.strict and validated
            else None
        )
        if fault is not None:
            is_before_fault = col("cycle_no") < fault.cycle_no
            validated = {
                source_type: df.where(is_before_fault)
                for source_type, df in validated.items()
            }
            attempts = None if attempts is None else attempts.where(is_before_fault)

        _apply_validated_rows(
            txn,
            {
                source_type: df
                for source_type, df in validated.items()
                if not df.isEmpty()
            },
            attempts,
            options,
        )
    if fault is not None:
        raise FaultyCycleError(fault)


def _validate_new_files(
    txn: Transaction, documents: dict[str, DataFrame | None]
) -> dict[str, DataFrame]:
    """Validate the files that have not been applied yet and return their rows for each source type provided."""

    def validate_source(source_type: str) -> DataFrame:
        new_files = documents[source_type]
        join_keys = ["file_id", *ATTEMPT_KEY_COLUMNS]
        if txn.before.has(APPLIED_FILES):
            applied_files = txn.before.read_around(APPLIED_FILES, new_files).where(
                col("source_type") == source_type
            )
            new_files = new_files.join(
                broadcast_if_small(applied_files.select(*join_keys)),
                join_keys,
                "left_anti",
            )
        if source_type == CPE_DICT:
            return materialize(validate_dictionary_files(new_files))
        return materialize(
            validate_feed_files(
                new_files if "body" in new_files.columns else read_bodies(new_files)
            )
        )

    source_types = [
        source_type for source_type, df in documents.items() if df is not None
    ]
    tasks = [partial(validate_source, source_type) for source_type in source_types]
    return dict(zip(source_types, run_concurrently(txn.before.warehouse.spark, *tasks)))


def _report_first_fault(txn: Transaction, validated: DataFrame) -> Row | None:
    """Return the earliest fault, if any, and write all faults of its cycle to `strict_faults`."""
    fault_rows = faults(validated)
    first_fault = find_first_fault(fault_rows)
    if first_fault is not None:
        txn.replace(
            STRICT_FAULTS, fault_rows.where(col("cycle_no") == first_fault.cycle_no)
        )
    return first_fault


def _apply_validated_rows(
    txn: Transaction,
    validated: dict[str, DataFrame],
    attempts: DataFrame | None,
    options: UpdateOptions,
) -> None:
    ledger_inputs = [] if attempts is None else [attempts]
    quarantined = []
    if validated:
        files = union_by_name(*validated.values()).select(*FETCH_COLUMNS, "intact")
        ledger_inputs.append(
            files.withColumn("http_status", lit(HTTP_OK)) if attempts is None else files
        )
    if validated and options.hold_suspicious:
        held_keys, held_files = check_snapshot_admission(
            txn, validated, attempts, options.feed_names
        )
        quarantined.append(held_files)
        held_records = lookup_join(
            union_by_name(*validated.values()),
            held_keys,
            held_keys.columns,
            "left_semi",
        )
        ledger_inputs.append(
            held_records.selectExpr(*ATTEMPT_KEY_COLUMNS, "true AS held")
        )
        validated = {
            source_type: lookup_join(df, held_keys, held_keys.columns, "left_anti")
            for source_type, df in validated.items()
        }

    if CVE_FEED in validated:
        accepted = apply_revisions(
            txn, select_valid_revisions(validated[CVE_FEED]), options
        )
        ledger_inputs.append(
            accepted.selectExpr("arrival.fetch_id", "url", "1L AS num_updates")
        )
    if CPE_DICT in validated:
        ledger_inputs.append(apply_snapshots(txn, validated[CPE_DICT]))

    if validated:
        records = union_by_name(*validated.values())
        files = records.groupBy("source_type", "file_id", *FETCH_COLUMNS, "intact")
        txn.append(
            APPLIED_FILES,
            files.agg(expr("coalesce(max(record_pos) + 1, 0) AS record_count")),
        )
        txn.append(QUARANTINE, union_by_name(faults(records), *quarantined))
    if ledger_inputs:
        record_outcomes(txn, *ledger_inputs)

    if options.create_ranges and not txn.will_have(VULNERABLE_CPES):
        rebuild_ranges(txn, explode_entries(txn.before.read(CVES)))
