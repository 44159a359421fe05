"""Workload analysis over a database server's event trace."""
