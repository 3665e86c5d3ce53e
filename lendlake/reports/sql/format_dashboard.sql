-- uses: dashboard
SELECT COLUMNS(* EXCLUDE (pending_fines))::VARCHAR, round(pending_fines)::BIGINT::VARCHAR AS pending_fines
FROM dashboard
