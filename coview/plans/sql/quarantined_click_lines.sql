WITH fields AS (
    SELECT log_day, line, string_split(regexp_replace(line, '@+$', ''), '@') AS f
    FROM view_log WHERE log_day BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
)
SELECT log_day, line, CASE WHEN len(f) <> 6 THEN 'field_count' ELSE 'empty_item' END AS reason
FROM fields
WHERE len(f) <> 6
   OR (contains(f[6], '/item/show?') AND coalesce(string_split(f[6], 'show?')[2], '') = '')
