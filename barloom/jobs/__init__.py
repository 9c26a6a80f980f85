"""Batch jobs that publish messages and keep the warehouse tables up to date."""
