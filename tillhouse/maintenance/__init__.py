"""Jobs that modify warehouse tables: restocks, corrections, repairs and derived tables."""
