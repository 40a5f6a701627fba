"""Row-level column expressions for names, versions, timestamps, matches and feed URLs."""
