WITH lists AS (SELECT patterns, count(*) AS n, sum(duration) AS duration FROM stored_phases GROUP BY patterns)
SELECT search_id, coalesce(sum(n), 0)::BIGINT AS n_matches, coalesce(sum(duration), 0)::BIGINT AS matched_duration,
       (SELECT count(*) FROM phases) AS n_total
FROM pattern_searches LEFT JOIN lists ON list_has_all(patterns, list_distinct(targets))
WHERE list_count(targets) > 0 GROUP BY search_id
