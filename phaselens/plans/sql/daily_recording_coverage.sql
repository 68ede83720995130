WITH split AS (
    SELECT *,
           unnest(range(make_timestamp(start_us)::DATE::TIMESTAMP, make_timestamp(end_us), INTERVAL 1 DAY)) AS midnight
    FROM timeline_pieces
), timed AS (
    SELECT *, least(end_us, epoch_us(midnight + INTERVAL 1 DAY)) - greatest(start_us, epoch_us(midnight)) AS inside
    FROM split
)
SELECT midnight::DATE AS day, sum(if(state = 'active', inside, 0))::BIGINT AS active_us,
       sum(if(state = 'idle', inside, 0))::BIGINT AS idle_us, 86400000000 - active_us - idle_us AS unrecorded_us,
       (active_us + idle_us) / 864000000 AS pct_recorded
FROM timed GROUP BY midnight
