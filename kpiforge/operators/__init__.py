"""General DataFrame operators, configured by column names and keys."""
