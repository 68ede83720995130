WITH numbered AS (
    SELECT *,
           row_number() OVER (ORDER BY start_us) - row_number() OVER (PARTITION BY state ORDER BY start_us) AS stretch
    FROM timeline_pieces
), stretches AS (SELECT state, min(start_us) AS start_us, max(end_us) AS end_us FROM numbered GROUP BY state, stretch)
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY end_us - start_us DESC, start_us))::INT AS rank,
       start_us, end_us, end_us - start_us AS length_us
FROM stretches QUALIFY rank <= 20
