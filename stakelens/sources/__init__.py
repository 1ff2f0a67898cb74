"""Data sources and sinks: the register, CSV exports, warehouse tables and scratch space."""
