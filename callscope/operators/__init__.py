"""DataFrame operators: baseline checks, band filters, aggregates, ordered scans and latest-per-key."""
