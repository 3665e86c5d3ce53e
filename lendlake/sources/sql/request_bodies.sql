SELECT *,
       CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.*') <@ ['VARCHAR'] THEN body::JSON END
       END AS sent
FROM (SELECT DISTINCT * FROM requests)
