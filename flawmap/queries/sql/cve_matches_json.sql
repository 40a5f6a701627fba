SELECT cve_id, matches_json FROM written_winners WHERE unpacked
