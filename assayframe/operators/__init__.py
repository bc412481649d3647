"""DataFrame operators: joins, cleaning, reconciliation, statistics, features and graphs."""
