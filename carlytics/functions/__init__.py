"""Column expressions shared by the listing jobs."""
