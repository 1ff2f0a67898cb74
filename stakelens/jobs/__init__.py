"""Batch jobs that read from a register and write to a warehouse. All are safe to rerun."""
