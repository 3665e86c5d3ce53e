-- uses: typed_requests
SELECT date_trunc('hour', requested_at) AS hour_start, kind, count(*) AS request_count, count(error) AS bad_count
FROM typed_requests
GROUP BY ALL
