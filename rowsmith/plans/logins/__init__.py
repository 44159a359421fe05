"""Data generation, tuning and reports for the login database of employees and their logins."""
