WITH RECURSIVE links AS (
    SELECT job_id, partner_id, shared_duration / sum(shared_duration) OVER (PARTITION BY job_id) AS share FROM job_pairs
), nodes AS (
    SELECT job_id, count(*) AS n_partners, count(*) OVER () AS n FROM links GROUP BY job_id
), scores(step, job_id, n, score) AS (
    SELECT 0, job_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, partner_id, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links USING (job_id) WHERE step < 20 GROUP BY step, partner_id, n
)
SELECT job_id, n_partners, score FROM scores JOIN nodes USING (job_id) WHERE step = 20
