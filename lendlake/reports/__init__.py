"""Read-only views and reports over the catalogue, members, loans and fines."""
