"""Reusable relational operators, independent of the job-postings model."""
