"""Column expressions shared by the jobs: JSON access, time and geometry."""
