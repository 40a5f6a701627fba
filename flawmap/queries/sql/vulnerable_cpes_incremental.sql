SELECT unnest(entry), if(any_value(stage) = 'stored', 'removed', 'added') AS change_kind
FROM kept_ranges
WHERE stage IN ('stored', 'unpacked')
GROUP BY entry
HAVING count(*) = 1
