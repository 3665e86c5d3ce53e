-- uses: typed_requests
SELECT * EXCLUDE (requested_at) FROM typed_requests WHERE error IS NULL
UNION ALL BY NAME
SELECT seq, kind, error FROM typed_requests WHERE error IS NOT NULL
