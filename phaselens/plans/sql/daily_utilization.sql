WITH pieces AS (
    SELECT state, start_us, end_us,
           unnest(range(started::DATE::TIMESTAMP, make_timestamp(end_us), INTERVAL 1 DAY)) AS midnight
    FROM stored_phases WHERE end_us > start_us
), timed AS (
    SELECT *, least(end_us, epoch_us(midnight + INTERVAL 1 DAY)) - greatest(start_us, epoch_us(midnight)) AS inside
    FROM pieces
)
SELECT midnight::DATE AS day, count(*) AS n_phases, sum(if(state = 'active', inside, 0))::BIGINT AS active_us,
       sum(if(state = 'idle', inside, 0))::BIGINT AS idle_us, active_us / (active_us + idle_us) * 100 AS pct_active
FROM timed GROUP BY midnight
