"""Column expressions shared by all jobs: timestamps, calendar fields and value cleaning."""
