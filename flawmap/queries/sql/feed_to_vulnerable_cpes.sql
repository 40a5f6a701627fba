SELECT unnest(entry) FROM kept_ranges WHERE stage = 'files'
