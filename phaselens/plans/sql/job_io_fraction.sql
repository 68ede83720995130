SELECT job_id, coalesce(t.total_duration, 0) AS total_duration,
       if(ended_at > started_at, epoch_us(ended_at) - epoch_us(started_at), NULL) AS run_us,
       coalesce(t.total_duration, 0) / run_us * 100 AS pct_io,
       coalesce(t.total_duration, 0)::DOUBLE * nodes / 3600000000 AS io_node_hours
FROM (SELECT DISTINCT * FROM batch_jobs) LEFT JOIN positive_job_totals t USING (job_id)
