"""I/O for warehouse tables, staged inputs and results."""
