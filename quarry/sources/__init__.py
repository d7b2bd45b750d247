"""Reading staging tables, landing raw exports and writing warehouse tables."""
