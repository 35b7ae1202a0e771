"""Reading the input tables and writing reports."""
