"""Jobs that validate rows and load them into a warehouse. Each is safe to rerun if interrupted."""
