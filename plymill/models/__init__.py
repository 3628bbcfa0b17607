"""Models built on the warehouse tables: two staging views and three analytical models."""
