SELECT unnest(raw) FROM clean
