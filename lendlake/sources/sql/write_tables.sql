-- uses: last_ids
SELECT *, 0::BIGINT AS differing_rows FROM last_ids
