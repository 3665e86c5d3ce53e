WITH paused AS (
    SELECT *, searched_at > lag(searched_at) OVER (PARTITION BY terminal_id ORDER BY searched_at, search_id)
              + INTERVAL 30 SECONDS AS after_pause
    FROM (SELECT DISTINCT * FROM searches WHERE terminal_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY terminal_id ORDER BY searched_at, search_id) AS session
    FROM paused
)
SELECT terminal_id, min(searched_at) AS started_at, max(searched_at) AS ended_at, count(*) AS search_count,
       last(term ORDER BY searched_at, search_id) AS final_term
FROM numbered
GROUP BY terminal_id, session
