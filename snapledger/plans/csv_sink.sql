SELECT coalesce(trim(COLUMNS(*)::VARCHAR, ' '), '') FROM stored_transactions
