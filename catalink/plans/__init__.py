"""End-to-end linkage jobs and reports."""
