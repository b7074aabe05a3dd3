"""DataFrame operators: constraint checks, foreign-key filters, keyed writes and lookups."""
