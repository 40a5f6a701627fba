SELECT package_id, repo, old.verdict AS old_verdict, new.verdict AS new_verdict
FROM verdicts AS old JOIN verdicts AS new USING (package_id, repo)
WHERE old.stage = 'stored' AND new.stage = 'unpacked' AND old.verdict != new.verdict
