-- builds on: attack_episodes
WITH RECURSIVE episodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY first_window, threat, src_ip NULLS FIRST, dst_ip NULLS FIRST) AS episode_no
    FROM attack_episodes
), roles AS (
    SELECT episode_no, first_window, last_window, unnest([src_ip, dst_ip]) AS host FROM episodes
), links AS MATERIALIZED (
    SELECT a.episode_no, b.episode_no AS other
    FROM roles a JOIN roles b USING (host)
    WHERE a.first_window <= b.last_window + 1 AND b.first_window <= a.last_window + 1
), reached (episode_no, opener) USING KEY (episode_no) AS (
    SELECT episode_no, episode_no FROM episodes
    UNION ALL
    SELECT links.episode_no, min(changed.opener)
    FROM reached changed JOIN links ON links.other = changed.episode_no
    JOIN recurring.reached known ON known.episode_no = links.episode_no AND changed.opener < known.opener
    GROUP BY links.episode_no
), hosts AS (
    SELECT opener, count(DISTINCT host) AS n_hosts FROM roles JOIN reached USING (episode_no) GROUP BY opener
)
SELECT threat, src_ip, dst_ip, first_window, dense_rank() OVER (ORDER BY opener) AS incident_no,
       count(*) OVER incident AS n_episodes, n_hosts, count(DISTINCT threat) OVER incident AS n_threats,
       min(first_window) OVER incident AS incident_first_window, max(last_window) OVER incident AS incident_last_window
FROM episodes JOIN reached USING (episode_no) JOIN hosts USING (opener)
WINDOW incident AS (PARTITION BY opener)
