"""Configuration options for warehouse updates."""

from dataclasses import dataclass

from flawmap.functions.feeds import PLAIN_NAMES, FeedNames
from flawmap.functions.matches import PACKAGED_SYSTEMS


@dataclass(frozen=True)
class UpdateOptions:
    """Options that control how deliveries are applied.

    strict: stop at the first polling cycle with invalid data, instead of quarantining it and continuing.
    hold_suspicious: quarantine snapshots that deviate from earlier ones, such as a dictionary that has shrunk.
    create_ranges: build `vulnerable_cpes` if it does not exist yet. An existing table is always kept up to date.
    publish_range_changes: write the ranges that each refresh adds and removes to `vulnerable_cpe_changes`.
    systems: the operating systems, as `vendor:product`, whose matches are treated like application matches.
    escape_aware: preserve names containing escaped colons in `cpe_updates`.
    feed_names: naming scheme that identifies yearly feeds, whose first snapshot is suspicious if it is missing many
        known CVEs of its year. The updater takes this from its landing zone.
    """

    strict: bool = False
    hold_suspicious: bool = False
    create_ranges: bool = True
    publish_range_changes: bool = False
    systems: tuple[str, ...] = PACKAGED_SYSTEMS
    escape_aware: bool = False
    feed_names: FeedNames = PLAIN_NAMES


DEFAULT_OPTIONS = UpdateOptions()
WITHOUT_RANGES = UpdateOptions(create_ranges=False)
