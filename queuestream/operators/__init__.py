"""DataFrame operators: batching, ordered scans, queue and customer analytics."""
