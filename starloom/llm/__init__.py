"""Operators for preparing text corpora: filtering, extraction, de-duplication, redaction, packing.

Each module holds one operator as functions over DataFrames, and the job that
applies it to a folder of Parquet tables.
"""
