-- uses: stored_cells, import_cells
FROM stored_cells UNION ALL FROM import_cells
