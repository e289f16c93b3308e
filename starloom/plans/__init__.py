"""The job-postings model and the loads and reports built on it."""
