"""Sources and sinks: the raw JSON inbox, staged CSV files and warehouse tables."""
