"""Column groups shared across the library."""

PRODUCT_COLUMNS = ["cpe_vendor", "cpe_product"]

# A product key is a CPE name without its part, version and update fields.
PRODUCT_KEY_COLUMNS = [
    *PRODUCT_COLUMNS,
    "cpe_edition",
    "cpe_lang",
    "cpe_sw_edition",
    "cpe_target_sw",
    "cpe_target_hw",
    "cpe_other",
]

RANGE_BOUND_COLUMNS = ["start_version", "end_version"]
RANGE_FLAG_COLUMNS = ["start_version_excluded", "end_version_excluded"]
RANGE_COLUMNS = [*RANGE_BOUND_COLUMNS, *RANGE_FLAG_COLUMNS]

# An entry is a product key and a version range that a CVE lists as vulnerable.
ENTRY_COLUMNS = [*PRODUCT_KEY_COLUMNS, *RANGE_COLUMNS]

# Describes one download attempt. fetch_id determines the other three columns.
FETCH_COLUMNS = ["fetch_id", "cycle_no", "url", "fetched_at"]
# Uniquely identifies an attempt, even if two downloaders generate the same id.
ATTEMPT_KEY_COLUMNS = ["fetch_id", "url"]

# Identifies a CVE revision, regardless of how many times it is delivered.
REVISION_KEY_COLUMNS = ["cve_id", "last_modified"]
