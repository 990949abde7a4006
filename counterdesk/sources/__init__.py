"""Fixed-schema readers for the shop tables and the CSV order snapshots."""
