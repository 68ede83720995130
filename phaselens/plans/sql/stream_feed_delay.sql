SELECT make_timestamp(end_us)::DATE AS day, count(*) AS n_changes, count(*) FILTER (delay > 3600000000) AS n_over_hour,
       count(*) FILTER (delay > 86400000000) AS n_over_day, max(delay) AS max_delay_us
FROM (SELECT DISTINCT change_id, end_us, epoch_us(received_at) - end_us AS delay FROM phase_feed) GROUP BY day
