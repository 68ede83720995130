SELECT job_id, row_number() OVER ranked AS rank, total_duration,
       (sum(total_duration) OVER ranked)::BIGINT AS running_duration,
       100 * sum(total_duration) OVER ranked / sum(total_duration) OVER () AS running_pct
FROM positive_job_totals WINDOW ranked AS (ORDER BY total_duration DESC, job_id)
