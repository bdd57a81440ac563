"""Table-in, table-out DataFrame operators; they compose with ``DataFrame.transform``."""
