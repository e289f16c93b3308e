"""SQL fragments for writing reference queries in DuckDB's dialect.

The reports in this package state their results as DuckDB SQL over the same
Parquet tables, which the test suite runs as an independent check. These
helpers spell the shared member rules (date keys, name casing, list order)
once, so every reference query applies them the same way.
"""

from __future__ import annotations


def date_key(text: str) -> str:
    """UTC ``yyyyMMdd`` of epoch-seconds text; NULL when unreadable or outside years 1..9999."""
    s = f"TRY_CAST(trim({text}) AS DECIMAL(38,6))"
    return (f"(CASE WHEN {s} >= -62135596800 AND {s} < 253402300800 THEN "
            f"strftime(DATE '1970-01-01' + CAST(floor({s} / 86400) AS INTEGER), '%Y%m%d') END)")


def epoch_day(text: str) -> str:
    """UTC day number of epoch-seconds text, or NULL."""
    s = f"TRY_CAST(trim({text}) AS DECIMAL(38,6))"
    return (f"(CASE WHEN {s} >= -62135596800 AND {s} < 253402300800 THEN "
            f"CAST(floor({s} / 86400) AS INTEGER) END)")


def proper_case(x: str) -> str:
    """First letter of each space-separated word upper-cased, the rest lower-cased."""
    return f"array_to_string(list_transform(string_split({x}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def sort_items(x: str) -> str:
    return f"list_sort({x}, 'ASC', 'NULLS LAST')"


def unknown(x: str) -> str:
    return f"coalesce({x}, 'Unknown')"


def in_calendar(k: str) -> str:
    return f"({k} BETWEEN '20091231' AND '20210101')"


def year_of(k: str) -> str:
    return f"CAST(substr({k}, 1, 4) AS INTEGER)"


def month_of(k: str) -> str:
    return f"CAST(substr({k}, 5, 2) AS INTEGER)"


# Posting rows with the post grain's columns.
POST_ROWS = f"""
SELECT id AS job_id, {date_key('adverts.publicationDateTime')} AS k,
       {unknown('company')} AS company, {unknown('sector')} AS sector, {unknown('city')} AS city,
       {unknown('title')} AS job_title, {sort_items('benefits')} AS benefits,
       adverts.status AS post_status, adverts.activeDays AS active_days
FROM postings"""

# Non-NULL applicant elements with their posting columns and 1-based position.
ELEMENTS = """
SELECT * FROM (
  SELECT id, company, sector, city, title, benefits, adverts, source_file,
         unnest(applicants) AS a, generate_subscripts(applicants, 1) AS position
  FROM postings)
WHERE a IS NOT NULL"""

# Dated elements as applicant members.
APPLICANT_MEMBERS = f"""
SELECT id, company, sector, city, title, benefits, adverts,
       {proper_case('a.firstName')} AS first_name, {proper_case('a.lastName')} AS last_name,
       a.age AS age, {sort_items('a.skills')} AS skills, a.applicationDate AS application_text
FROM ({ELEMENTS}) WHERE a.applicationDate IS NOT NULL"""
