-- Views that several statements use. Each may use those above it.

CREATE VIEW split_lines AS
SELECT *, string_split(line, ';') AS f,
       list_filter(string_split(f[4], ','), lambda t: t != '') AS pattern_texts,
       list_filter(string_split(f[6], ','), lambda t: t != '') AS job_texts
FROM phase_lines;

CREATE VIEW classified_lines AS
SELECT *, CASE
    WHEN line IS NULL OR replace(line, ' ', '') = '' THEN 'blank'
    WHEN f[4] = 'phases' THEN 'header'
    WHEN len(f) < 9 THEN 'short'
    WHEN list_bool_and([regexp_full_match(t, '-?[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL
                        FOR t IN f[1:3] || job_texts])
     AND list_bool_and([regexp_full_match(t, '-?[0-9]+') AND try_cast(t AS INT) IS NOT NULL
                        FOR t IN [f[5], f[7], f[9]] || pattern_texts]) THEN 'phase'
    ELSE 'bad_number' END AS kind
FROM split_lines;

CREATE VIEW text_phases AS
SELECT file_name, line_no, f[1]::BIGINT AS start_us, f[2]::BIGINT AS end_us, f[3]::BIGINT AS duration,
       pattern_texts::INT[] AS patterns, f[5]::INT AS npatterns, job_texts::BIGINT[] AS jobs, f[7]::INT AS njobs,
       list_filter(string_split(f[8], ','), lambda t: t != '') AS days, f[9]::INT AS ndays,
       if(list_contains(patterns, -1), 'idle', 'active') AS state,
       '(' || f[1] || '/' || f[2] || ',' || array_to_string(f[3:9], '/') || ')' AS exported
FROM (WITH readable AS MATERIALIZED (FROM classified_lines WHERE kind = 'phase') FROM readable);

CREATE VIEW stored_phases AS
SELECT * REPLACE (list_filter(coalesce(patterns, []), lambda p: p IS NOT NULL) AS patterns,
                  list_filter(coalesce(jobs, []), lambda j: j IS NOT NULL) AS jobs),
       if(list_contains(phases.patterns, -1), 'idle', 'active') AS state,
       list_distinct(list_filter(coalesce(phases.patterns, []), lambda p: p BETWEEN 0 AND 21)) AS known_patterns,
       list_distinct(list_filter(coalesce(phases.jobs, []), lambda j: j != -1)) AS known_jobs,
       make_timestamp(start_us) AS started
FROM phases;

CREATE VIEW measured_phases AS
FROM stored_phases WHERE duration IS NOT NULL;

CREATE VIEW timed_phases AS
FROM stored_phases WHERE state = 'active' AND duration > 0;

CREATE VIEW flat_phases AS
SELECT * REPLACE (array_to_string(list_filter(patterns, lambda x: x IS NOT NULL), ',') AS patterns,
                  array_to_string(list_filter(jobs, lambda x: x IS NOT NULL), ',') AS jobs,
                  array_to_string(list_filter(days, lambda x: x IS NOT NULL), ',') AS days),
       list_filter(coalesce(phases.patterns, []), lambda p: p IS NOT NULL) AS ids
FROM phases;

CREATE VIEW positive_job_totals AS
SELECT job_id, sum(duration)::BIGINT AS total_duration FROM timed_phases, unnest(jobs) j(job_id) GROUP BY job_id;

CREATE VIEW job_pairs AS
SELECT job_id, partner_id, count(*) AS n_phases, sum(duration)::BIGINT AS shared_duration
FROM (SELECT job_id, unnest(known_jobs) AS partner_id, duration
      FROM (SELECT unnest(known_jobs) AS job_id, known_jobs, duration FROM timed_phases))
WHERE job_id != partner_id GROUP BY ALL;

CREATE VIEW winning_changes AS
FROM phase_feed WHERE op IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY start_us, end_us ORDER BY change_id DESC) = 1;

CREATE VIEW merged_phases AS
FROM phases ANTI JOIN winning_changes USING (start_us, end_us)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, received_at, op) FROM winning_changes WHERE op = 'upsert';

CREATE VIEW duration_edges AS
SELECT [0, 1, 100, 1e3, 5e3, 1e4, 2.5e4, 5e4, 7.5e4, 1e5, 5e5, 1e6, 1e7, 1e8, 2e9, 2e10] AS e;

CREATE VIEW frequent_sets AS
WITH RECURSIVE baskets AS (
    SELECT list_sort(known_patterns) AS items, count(*) AS n FROM stored_phases WHERE state = 'active' GROUP BY items
), frequent(ids, n_phases) AS (
    SELECT []::INT[], sum(n) FROM baskets
    UNION ALL
    SELECT list_append(ids, item), sum(n)
    FROM (SELECT ids, n, unnest(items) AS item FROM frequent JOIN baskets ON list_has_all(items, ids))
    WHERE item > coalesce(ids[-1], -1) GROUP BY ids, item HAVING 100 * sum(n) >= (SELECT sum(n) FROM baskets)
)
SELECT ids, n_phases::BIGINT AS n_phases, n_phases / (SELECT sum(n) FROM baskets) AS support
FROM frequent WHERE len(ids) > 0;

CREATE VIEW timeline_pieces AS
WITH intervals AS (FROM stored_phases WHERE end_us > start_us),
cuts AS (
    SELECT t AS start_us, lead(t) OVER (ORDER BY t) AS end_us
    FROM (SELECT DISTINCT unnest([start_us, end_us]) AS t FROM intervals) QUALIFY end_us IS NOT NULL
)
SELECT cuts.start_us, cuts.end_us, coalesce(min(state), 'unrecorded') AS state
FROM cuts LEFT JOIN intervals ON intervals.start_us <= cuts.start_us AND intervals.end_us >= cuts.end_us GROUP BY ALL;
