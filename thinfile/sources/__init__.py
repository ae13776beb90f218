"""Data sources and sinks: input directories, warehouse tables, versioned tables and the model registry."""
