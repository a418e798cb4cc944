"""Reading source files, materializing intermediate tables and publishing warehouse tables."""
