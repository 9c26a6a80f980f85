"""Column expressions shared by every job: measures, UTC times and the message format."""
