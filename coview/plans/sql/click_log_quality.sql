WITH fields AS (
    SELECT log_day, line, string_split(regexp_replace(line, '@+$', ''), '@') AS f FROM view_log
),
c AS (
    SELECT log_day, line, f,
           len(f) = 6 AND contains(f[6], '/item/show?') AS item_page,
           len(f) = 6 AND contains(f[6], '/item/show?') AND coalesce(string_split(f[6], 'show?')[2], '') <> '' AS kept,
           CASE WHEN len(string_split(f[3], 'ts_id=')) < 2 OR regexp_full_match(string_split(f[3], 'ts_id=')[2], '&*')
                THEN 'NONE' ELSE split_part(string_split(f[3], 'ts_id=')[2], '&', 1) END AS session_id
    FROM fields
)
SELECT log_day, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
       count(*) FILTER (WHERE len(f) <> 6) AS bad_field_count,
       count(*) FILTER (WHERE item_page) AS item_view_lines,
       count(*) FILTER (WHERE kept) AS parsed_rows,
       count(*) FILTER (WHERE kept AND session_id = 'NONE') AS none_sessions,
       count(*) FILTER (WHERE kept AND session_id = '') AS blank_sessions
FROM c GROUP BY log_day
