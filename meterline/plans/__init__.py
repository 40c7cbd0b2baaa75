"""Multi-step plans: loads, view publishing and the scheduled ETL run."""
