SELECT package_id, verdict FROM verdicts WHERE stage = 'stored'
