"""Reports, exports and integrity checks over the stored star.

Dimension keys are unique per row of a dimension, but the calendar may hold
a day twice, so it is reduced to one row per key before any join; fact rows
whose keys match no member are left out of reports (``check_foreign_key``
reports them). Repeated fact rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.export import array_to_json
from ..functions.text import sort_items, trimmed_lower
from ..operators import checks
from ..operators.dedupe import collapse_grain
from . import sql as Q
from .model import STAR_SCHEMAS, STAR_TABLES

# Text widths, in characters, of the serving schema's varchar columns.
SERVING_WIDTHS = {
    "id_dim_time": 8,
    "company": 100, "sector": 50, "city": 50,
    "job_title": 100,
    "post_status": 10,
    "first_name": 50, "last_name": 50, "full_name": 100,
    "job_id": 50,
}
# Any other key column (named id_...) is varchar(50).
SERVING_KEY_WIDTH = 50
# Integer columns of the serving schema, which are 32-bit there.
SERVING_INT_COLUMNS = ("age", "active_days")

POST_GRAIN = ("job_id", "id_dim_time", "id_dim_company", "id_dim_job_info", "id_dim_job_post_status")
APPLICATION_GRAIN = POST_GRAIN + ("id_dim_applicant",)


def calendar_days(dim_time: DataFrame) -> DataFrame:
    """One row per stored calendar key (days stored twice count once)."""
    return dim_time.select("id_dim_time", "year", "month").dropDuplicates(["id_dim_time"])


def star_report_posts(fact: DataFrame, company: DataFrame, status: DataFrame,
                      dim_time: DataFrame) -> DataFrame:
    """Active posts and active days per sector and year, answered from the star."""
    active = status.where(F.col("post_status") == "Active").select("id_dim_job_post_status")
    rows = (fact.select("id_dim_company", "id_dim_job_post_status", "id_dim_time", "active_days")
            .join(active, "id_dim_job_post_status")
            .join(calendar_days(dim_time), "id_dim_time")
            .join(company.select("id_dim_company", "sector"), "id_dim_company"))
    return rows.groupBy("sector", "year").agg(F.count("*").alias("posts"),
                                              F.sum("active_days").alias("active_days"))


def posts_by_company_month(fact: DataFrame, company: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Posts and active days per stored company value and calendar month."""
    rows = (fact.select("id_dim_company", "id_dim_time", "active_days")
            .join(calendar_days(dim_time), "id_dim_time")
            .join(company.select("id_dim_company", "company"), "id_dim_company"))
    return rows.groupBy("company", "year", "month").agg(
        F.count("*").alias("posts"), F.sum("active_days").alias("active_days"))


def company_scorecard(posts: DataFrame, applications: DataFrame, company: DataFrame) -> DataFrame:
    """Per company: posts, applications, distinct applicants and applications per post."""
    names = company.select("id_dim_company", "company")
    p = (posts.select("id_dim_company").join(names, "id_dim_company")
         .groupBy("company").agg(F.count("*").alias("posts")))
    a = (applications.select("id_dim_company", "id_dim_applicant").join(names, "id_dim_company")
         .groupBy("company").agg(F.count("*").alias("applications"),
                                 F.count_distinct("id_dim_applicant").alias("applicants")))
    both = p.join(a, "company", "full")
    posts_n = F.coalesce("posts", F.lit(0))
    apps_n = F.coalesce("applications", F.lit(0))
    per_post = F.when(posts_n > 0, apps_n / posts_n)
    return both.select("company", posts_n.alias("posts"), apps_n.alias("applications"),
                       F.coalesce("applicants", F.lit(0)).alias("applicants"),
                       per_post.cast("double").alias("per_post"))


def top_companies_by_applications(applications: DataFrame, company: DataFrame,
                                  top: int = 10) -> DataFrame:
    """The companies with the most stored application facts, ties by name."""
    counts = (applications.select("id_dim_company")
              .join(company.select("id_dim_company", "company"), "id_dim_company")
              .groupBy("company").agg(F.count("*").alias("applications")))
    order = [F.col("applications").desc(), F.col("company").asc()]
    leaders = counts.orderBy(*order).limit(top)
    return leaders.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          "company", "applications")


def duplicate_company_members(company: DataFrame) -> DataFrame:
    """Company members stored under two or more keys."""
    return (company.groupBy("company", "sector", "city").agg(F.count("*").alias("keys"))
            .where(F.col("keys") >= 2))


def company_name_variants(company: DataFrame) -> DataFrame:
    """Company names that differ only in letter case or surrounding spaces."""
    return (company.groupBy(trimmed_lower("company").alias("name_key"))
            .agg(F.count_distinct("company").alias("variants"), F.count("*").alias("members"))
            .where(F.col("variants") >= 2))


def applicant_age_versions(applicant: DataFrame) -> DataFrame:
    """People (name and skills) stored under more than one age."""
    person = applicant.select("first_name", "last_name", sort_items("skills").alias("skills"), "age")
    return (person.groupBy("first_name", "last_name", "skills")
            .agg(F.count_distinct("age").alias("ages"), F.min("age").alias("min_age"),
                 F.max("age").alias("max_age"))
            .where(F.col("ages") >= 2))


def job_info_export_rows(job_info: DataFrame) -> DataFrame:
    """The job-info dimension with its benefit list as JSON text."""
    return job_info.select("id_dim_job_info", "job_title",
                           array_to_json("benefits").alias("benefits_json"))


def applicant_export_rows(applicant: DataFrame) -> DataFrame:
    """The applicant dimension with its skill list as JSON text."""
    return applicant.select("id_dim_applicant", "first_name", "last_name", "full_name", "age",
                            array_to_json("skills").alias("skills_json"))


def collapse_post_facts(fact: DataFrame) -> DataFrame:
    """One post fact per grain, keeping the largest active days and counting copies."""
    out = collapse_grain(fact, list(POST_GRAIN), "id_fact_job_post",
                         {"active_days": F.max("active_days")})
    return out.select("id_fact_job_post", *POST_GRAIN, "active_days", "copies")


def collapse_application_facts(fact: DataFrame) -> DataFrame:
    """One application fact per grain, counting copies."""
    out = collapse_grain(fact, list(APPLICATION_GRAIN), "id_fact_applicant")
    return out.select("id_fact_applicant", *APPLICATION_GRAIN, "copies")


# --- integrity checks ---------------------------------------------------------

def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every star table (all are NOT NULL when served)."""
    return checks.null_counts(tables)


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated or NULL values of each star table's primary key (its first column)."""
    return checks.primary_key_violations(tables)


def check_unique_grain(post_fact: tuple[str, DataFrame], app_fact: tuple[str, DataFrame]) -> DataFrame:
    """Repeated grains of both fact tables, in one layout (``id_dim_applicant`` NULL for posts)."""
    (p_name, p), (a_name, a) = post_fact, app_fact
    posts = (checks.grain_violations(p, list(POST_GRAIN))
             .select(F.lit(p_name).alias("table_name"), *POST_GRAIN,
                     F.lit(None).cast("string").alias("id_dim_applicant"), "occurrences"))
    apps = (checks.grain_violations(a, list(APPLICATION_GRAIN))
            .select(F.lit(a_name).alias("table_name"), *APPLICATION_GRAIN, "occurrences"))
    return posts.unionByName(apps)


def check_foreign_key(facts: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Orphan keys along every foreign key; ``dims`` maps a key column to its dimension."""
    parts = []
    for name, fact in facts.items():
        refs = {c: dims[c] for c in fact.columns if c in dims}
        parts.append(checks.orphan_keys(fact, refs)
                     .select(F.lit(name).alias("table_name"), "column_name", "key_value", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def serving_widths(*tables: DataFrame) -> dict[str, int]:
    """Text widths of the serving schema, those of the tables' key columns included."""
    keys = {c: SERVING_KEY_WIDTH for df in tables for c in df.columns if c.startswith("id_")}
    return keys | SERVING_WIDTHS


def check_column_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its serving width, and integers outside 32 bits."""
    return checks.bound_violations(tables, serving_widths(*tables.values()), SERVING_INT_COLUMNS)


# --- reference SQL (DuckDB) ---------------------------------------------------
# Each constant states a result over the stored ``wh_`` tables; the test suite
# compares the Spark job with it.

def _stored(name: str) -> str:
    return "wh_" + name


STAR_REPORT_POSTS_SQL = """
WITH days AS (SELECT DISTINCT id_dim_time, year FROM wh_dim_time)
SELECT c.sector, d.year, count(*) AS posts, CAST(sum(f.active_days) AS BIGINT) AS active_days
FROM wh_fact_job_post f
JOIN wh_dim_job_post_status s ON s.id_dim_job_post_status = f.id_dim_job_post_status
JOIN days d ON d.id_dim_time = f.id_dim_time
JOIN wh_dim_company c ON c.id_dim_company = f.id_dim_company
WHERE s.post_status = 'Active'
GROUP BY 1, 2"""

POSTS_BY_COMPANY_MONTH_SQL = """
WITH days AS (SELECT DISTINCT id_dim_time, year, month FROM wh_dim_time)
SELECT c.company, d.year, d.month, count(*) AS posts, CAST(sum(f.active_days) AS BIGINT) AS active_days
FROM wh_fact_job_post f
JOIN days d ON d.id_dim_time = f.id_dim_time
JOIN wh_dim_company c ON c.id_dim_company = f.id_dim_company
GROUP BY 1, 2, 3"""

COMPANY_SCORECARD_SQL = """
WITH p AS (
  SELECT c.company, count(*) AS posts FROM wh_fact_job_post f
  JOIN wh_dim_company c USING (id_dim_company) GROUP BY 1),
a AS (
  SELECT c.company, count(*) AS applications, count(DISTINCT f.id_dim_applicant) AS applicants
  FROM wh_fact_job_applicant f JOIN wh_dim_company c USING (id_dim_company) GROUP BY 1)
SELECT coalesce(p.company, a.company) AS company, coalesce(p.posts, 0) AS posts,
       coalesce(a.applications, 0) AS applications, coalesce(a.applicants, 0) AS applicants,
       CASE WHEN coalesce(p.posts, 0) > 0 THEN coalesce(a.applications, 0) / p.posts END AS per_post
FROM p FULL JOIN a ON p.company = a.company"""

TOP_COMPANIES_BY_APPLICATIONS_SQL = """
WITH c AS (
  SELECT d.company, count(*) AS applications FROM wh_fact_job_applicant f
  JOIN wh_dim_company d USING (id_dim_company) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY applications DESC, company) AS INTEGER) AS rank, company, applications
FROM c ORDER BY applications DESC, company LIMIT 10"""

DIM_COMPANY_DUPLICATE_MEMBERS_SQL = """
SELECT company, sector, city, count(*) AS keys FROM wh_dim_company
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

COMPANY_NAME_VARIANTS_SQL = """
SELECT lower(trim(company)) AS name_key, count(DISTINCT company) AS variants, count(*) AS members
FROM wh_dim_company GROUP BY 1 HAVING count(DISTINCT company) >= 2"""

DIM_APPLICANT_AGE_VERSIONS_SQL = f"""
SELECT first_name, last_name, {Q.sort_items('skills')} AS skills, count(DISTINCT age) AS ages,
       min(age) AS min_age, max(age) AS max_age
FROM wh_dim_applicant GROUP BY 1, 2, 3 HAVING count(DISTINCT age) >= 2"""

JOB_INFO_EXPORT_ROWS_SQL = """
SELECT id_dim_job_info, job_title, CAST(to_json(benefits) AS VARCHAR) AS benefits_json FROM wh_dim_job_info"""

APPLICANT_EXPORT_ROWS_SQL = """
SELECT id_dim_applicant, first_name, last_name, full_name, age,
       CAST(to_json(skills) AS VARCHAR) AS skills_json FROM wh_dim_applicant"""

COLLAPSED_POST_FACTS_SQL = f"""
SELECT min(id_fact_job_post) AS id_fact_job_post, {', '.join(POST_GRAIN)},
       max(active_days) AS active_days, count(*) AS copies
FROM wh_fact_job_post GROUP BY {', '.join(POST_GRAIN)}"""

COLLAPSED_APPLICATION_FACTS_SQL = f"""
SELECT min(id_fact_applicant) AS id_fact_applicant, {', '.join(APPLICATION_GRAIN)}, count(*) AS copies
FROM wh_fact_job_applicant GROUP BY {', '.join(APPLICATION_GRAIN)}"""

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{_stored(t)}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {_stored(t)}"
    for t in STAR_TABLES for c in STAR_SCHEMAS[t].fieldNames())

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{_stored(t)}' AS table_name, key_value, count(*) AS occurrences FROM "
    f"(SELECT CAST({STAR_SCHEMAS[t].fieldNames()[0]} AS VARCHAR) AS key_value FROM {_stored(t)}) "
    f"GROUP BY key_value HAVING count(*) >= 2 OR key_value IS NULL"
    for t in STAR_TABLES)

CHECK_UNIQUE_GRAIN_SQL = f"""
SELECT 'wh_fact_job_post' AS table_name, {', '.join(POST_GRAIN)},
       CAST(NULL AS VARCHAR) AS id_dim_applicant, count(*) AS occurrences
FROM wh_fact_job_post GROUP BY {', '.join(POST_GRAIN)} HAVING count(*) >= 2
UNION ALL
SELECT 'wh_fact_job_applicant', {', '.join(APPLICATION_GRAIN)}, count(*)
FROM wh_fact_job_applicant GROUP BY {', '.join(APPLICATION_GRAIN)} HAVING count(*) >= 2"""

_FOREIGN_KEYS = {"id_dim_time": "dim_time", "id_dim_company": "dim_company",
                 "id_dim_job_info": "dim_job_info", "id_dim_job_post_status": "dim_job_post_status",
                 "id_dim_applicant": "dim_applicant"}

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{_stored(f)}' AS table_name, '{c}' AS column_name, f.{c} AS key_value, count(*) AS rows "
    f"FROM {_stored(f)} f WHERE f.{c} IS NOT NULL AND f.{c} NOT IN "
    f"(SELECT {c} FROM {_stored(d)} WHERE {c} IS NOT NULL) GROUP BY 3"
    for f in ("fact_job_post", "fact_job_applicant")
    for c, d in _FOREIGN_KEYS.items() if c in STAR_SCHEMAS[f].fieldNames())


def _bound_sql(table: str, column: str, dtype: str) -> str | None:
    if column in SERVING_INT_COLUMNS:
        bad = f"\"{column}\" NOT BETWEEN -2147483648 AND 2147483647"
    elif dtype == "string":
        width = SERVING_WIDTHS.get(column, SERVING_KEY_WIDTH if column.startswith("id_") else None)
        if width is None:
            return None
        bad = f"length(\"{column}\") > {width}"
    else:
        return None
    return (f"SELECT '{_stored(table)}' AS table_name, '{column}' AS column_name, "
            f"count(*) FILTER (WHERE {bad}) AS violations FROM {_stored(table)}")


CHECK_COLUMN_BOUNDS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    q for t in STAR_TABLES for f in STAR_SCHEMAS[t].fields
    if (q := _bound_sql(t, f.name, f.dataType.simpleString())) is not None) + "\n) WHERE violations > 0"


def applicant_name_variants(applicant: DataFrame) -> DataFrame:
    """Applicant names that differ only in letter case or surrounding spaces.

    Names are normalised on load, so variants here point at members stored
    before normalisation or at stray spaces; ``members`` counts the stored rows.
    """
    key_first = trimmed_lower("first_name").alias("first_key")
    key_last = trimmed_lower("last_name").alias("last_key")
    return (applicant.groupBy(key_first, key_last)
            .agg(F.count_distinct(F.struct("first_name", "last_name")).alias("variants"),
                 F.count("*").alias("members"))
            .where(F.col("variants") >= 2))


APPLICANT_NAME_VARIANTS_SQL = """
SELECT lower(trim(first_name)) AS first_key, lower(trim(last_name)) AS last_key,
       count(DISTINCT (first_name, last_name)) AS variants, count(*) AS members
FROM wh_dim_applicant GROUP BY 1, 2 HAVING count(DISTINCT (first_name, last_name)) >= 2"""
