-- Steps that a statement can add to its own WITH clause by naming them in braces. They work on
-- what that clause defines: `keyed_values` (k, v), `edges` (e) or the phases in `trace`.

CREATE VIEW statistics AS
SELECT k, len(vs) AS n, vs[1] AS min_value, vs[-1] AS max_value, list_avg(vs) AS mean,
       (vs[(n + 1) // 2]::DOUBLE + vs[n // 2 + 1]) / 2 AS median,
       vs[ceil(n / 4)::BIGINT + 1] AS q1, vs[ceil(3 * n / 4)::BIGINT + 1] AS q3
FROM (SELECT k, coalesce(list(v ORDER BY v) FILTER (v IS NOT NULL), []) AS vs FROM keyed_values GROUP BY k);

CREATE VIEW histogram AS
SELECT k, (i - 1)::INT AS bucket, e[i]::DOUBLE AS lo, e[i + 1]::DOUBLE AS hi,
       count(*) FILTER (inside) AS bucket_count, coalesce(sum(v) FILTER (inside), 0)::BIGINT AS bucket_sum
FROM (SELECT *, v >= e[i] AND (v < e[i + 1] OR i + 1 = len(e) AND v = e[i + 1]) AS inside
      FROM keyed_values, (SELECT e, unnest(range(1, len(e))) AS i FROM edges))
GROUP BY ALL;

CREATE VIEW profile AS
SELECT k, bucket, lo, hi, bucket_count, n, COLUMNS(['min_value', 'max_value', 'mean', 'median', 'q1', 'q3'])::DOUBLE
FROM histogram JOIN statistics USING (k);

CREATE VIEW job_times AS
SELECT job_id, sum(duration)::BIGINT AS total_duration
FROM (SELECT unnest(jobs) AS job_id, duration FROM trace WHERE state = 'active' AND duration IS NOT NULL)
GROUP BY job_id;

CREATE VIEW pattern_times AS
SELECT pattern::INT AS pattern, coalesce(sum(duration) FILTER (len(patterns) = 1), 0)::BIGINT AS alone_duration,
       coalesce(sum(duration) FILTER (len(patterns) > 1), 0)::BIGINT AS concurrent_duration,
       (SELECT coalesce(sum(duration), 0) FROM trace WHERE state = 'active')::BIGINT AS active_duration
FROM range(22) p(pattern)
LEFT JOIN (SELECT unnest(list_distinct(patterns)) AS pattern, * FROM trace WHERE state = 'active') USING (pattern)
GROUP BY p.pattern;
