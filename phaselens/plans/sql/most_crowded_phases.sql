SELECT (dense_rank() OVER (ORDER BY njobs DESC))::INT AS rank, start_us, end_us, njobs,
       count(*) OVER (PARTITION BY njobs) > 1 AS is_tie
FROM phases WHERE njobs IS NOT NULL QUALIFY rank <= 10
