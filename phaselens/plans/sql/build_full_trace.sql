WITH candidates AS (
    SELECT start_us, end_us, duration, if(list_contains(patterns, -1), 'idle', 'active') AS state, change_id,
           if(op = 'delete', 'deleted', 'feed') AS source
    FROM phase_feed WHERE op IN ('upsert', 'delete')
    UNION ALL BY NAME
    SELECT start_us, end_us, duration, state, file_name, line_no, 'text' AS source FROM text_phases
    UNION ALL BY NAME
    SELECT start_us, end_us, duration, state, 'store' AS source FROM stored_phases
), judged AS (
    SELECT *, if(row_number() OVER best_first = 1, source, 'superseded') AS fate FROM candidates
    WINDOW best_first AS (
        PARTITION BY start_us, end_us
        ORDER BY change_id DESC NULLS LAST, file_name NULLS LAST, line_no, duration DESC NULLS LAST, state
    )
)
SELECT make_timestamp(start_us)::DATE AS day, count(*) AS n_candidates,
       count(*) FILTER (fate = 'feed') AS n_from_feed, count(*) FILTER (fate = 'text') AS n_from_text,
       count(*) FILTER (fate = 'store') AS n_from_store, count(*) FILTER (fate = 'deleted') AS n_deleted,
       count(*) FILTER (fate = 'superseded') AS n_superseded,
       coalesce(sum(duration) FILTER (fate IN ('feed', 'text', 'store') AND state = 'active'), 0)::BIGINT
           AS active_duration,
       coalesce(sum(duration) FILTER (fate IN ('feed', 'text', 'store') AND state = 'idle'), 0)::BIGINT AS idle_duration
FROM judged GROUP BY day
