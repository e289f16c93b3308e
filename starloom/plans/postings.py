"""Reports over raw postings (the parsed lake), before or without a warehouse.

Every function is a pure transform: it takes DataFrames and returns a lazy
DataFrame. Members, grains and date keys follow ``plans.model``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import (CALENDAR_FIRST_KEY, CALENDAR_LAST_KEY, date_key, date_key_of, epoch_day, in_calendar, key_month, key_year,
                               utc_day_number)
from ..functions.keys import hash_key
from ..functions.text import fill_unknown, proper_case, join_words
from ..operators.components import connected_components
from . import sql as Q
from .model import (applicant_cols, application_elements, company_cols, dated_applications,
                    job_info_cols, publication_key, status_cols)

DOCUMENTED_STATUSES = ("Active", "Inactive", "Deleted")
POST_GRAIN = ("job_id", "id_dim_time", "company", "sector", "city", "job_title", "benefits",
              "post_status")
APPLICANT_MEMBER = ("first_name", "last_name", "age", "skills")
APPLICATION_GRAIN = POST_GRAIN + APPLICANT_MEMBER


def _count_distinct_with_null(col: Column) -> Column:
    """Distinct values of a column, NULL counted as one more value when present."""
    return F.count_distinct(col) + F.max(F.when(col.isNull(), 1).otherwise(0))


# --- posts on their grain -----------------------------------------------------

def post_rows(postings: DataFrame) -> DataFrame:
    """One row per posting with the post grain's columns and its ``active_days``."""
    return postings.select(F.col("id").alias("job_id"), publication_key().alias("id_dim_time"),
                           *company_cols(), *job_info_cols(), *status_cols(),
                           F.col("adverts.activeDays").alias("active_days"))


def post_grains(rows: DataFrame) -> DataFrame:
    """Collapse post rows to one per grain (NULL equal to NULL), keeping the largest active days."""
    return rows.groupBy(*POST_GRAIN).agg(F.max("active_days").alias("active_days"))


def application_rows(postings: DataFrame) -> DataFrame:
    """One row per dated applicant element with the application grain's columns."""
    elems = dated_applications(postings, "id", "company", "sector", "city", "title", "benefits",
                               "adverts")
    return elems.select(F.col("id").alias("job_id"),
                        date_key(F.col("a.applicationDate")).alias("id_dim_time"),
                        *company_cols(), *job_info_cols(), *status_cols(), *applicant_cols())


def report_posts(postings: DataFrame) -> DataFrame:
    """Active posts and their active days per sector and publication year.

    Posts are collapsed to their grain first, as the post fact would store
    them; only ``'Active'`` posts dated inside the calendar count.
    """
    kept = (post_rows(postings)
            .where((F.col("post_status") == "Active") & in_calendar(F.col("id_dim_time"))))
    return (post_grains(kept)
            .groupBy("sector", key_year(F.col("id_dim_time")).alias("year"))
            .agg(F.count("*").alias("posts"), F.sum("active_days").alias("active_days")))


def posts_rollup_sector_year(postings: DataFrame) -> DataFrame:
    """``report_posts`` with per-sector subtotals and a grand total (a ROLLUP)."""
    kept = (post_rows(postings)
            .where((F.col("post_status") == "Active") & in_calendar(F.col("id_dim_time"))))
    grains = post_grains(kept).select("sector", key_year(F.col("id_dim_time")).alias("year"),
                                      "active_days")
    rolled = (grains.rollup("sector", "year")
              .agg(F.count("*").alias("posts"), F.sum("active_days").alias("active_days"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "sector_year").when(F.col("gid") == 1, "sector")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "sector", "year", "posts", "active_days")


def top_companies_per_sector(postings: DataFrame, top: int = 3) -> DataFrame:
    """Within each sector, the companies whose posts add up to the most active days.

    The rank filter lets Spark keep only the leading rows per sector on the
    map side before the shuffle, so a sector with very many companies stays cheap.
    """
    grains = post_grains(post_rows(postings))
    per_company = (grains.groupBy("sector", "company")
                   .agg(F.count("*").alias("posts"), F.sum("active_days").alias("active_days")))
    order = Window.partitionBy("sector").orderBy(F.col("active_days").desc_nulls_last(),
                                                 F.col("company").asc())
    return (per_company.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("sector", F.col("rank").cast("int").alias("rank"), "company", "posts",
                    "active_days"))


def monthly_post_trend(postings: DataFrame) -> DataFrame:
    """Posts per publication month (all statuses, inside the calendar) and the change from the month before."""
    grains = post_grains(post_rows(postings).where(in_calendar(F.col("id_dim_time"))))
    monthly = (grains.groupBy(key_year(F.col("id_dim_time")).alias("year"),
                              key_month(F.col("id_dim_time")).alias("month"))
               .agg(F.count("*").alias("posts"))
               .withColumn("idx", F.col("year") * 12 + F.col("month")))
    prev = monthly.select((F.col("idx") + 1).alias("idx"), F.col("posts").alias("prev_posts"))
    return (monthly.join(prev, "idx", "left")
            .select("year", "month", "posts",
                    (F.col("posts") - F.coalesce("prev_posts", F.lit(0))).alias("change")))


def open_posts_per_day(postings: DataFrame) -> DataFrame:
    """Posts open on each calendar day, per sector.

    A post is open from its publication day for as many days as it is active.
    Only the days on which posts open or close are counted; a running total
    over them (a few thousand days per sector at most) gives every day between.
    """
    def day(key: Column) -> Column:
        return F.unix_date(F.to_date(key, "yyyyMMdd"))
    published = day(F.col("id_dim_time"))
    # No span in years 1 to 9999 is longer, and a larger number could overflow.
    after = published + F.least(F.col("active_days"), F.lit(4_000_000)).cast("int")
    spans = (post_grains(post_rows(postings)).where("id_dim_time IS NOT NULL AND active_days >= 1")
             .select("sector", F.greatest(published, day(F.lit(CALENDAR_FIRST_KEY))).alias("opens"),
                     F.least(after, day(F.lit(CALENDAR_LAST_KEY)) + 1).alias("closes"))
             .where("opens < closes"))
    changes = (spans.select("sector", F.explode(F.array(
        F.struct(F.col("opens").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("closes").alias("day"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("sector", "c.day").agg(F.sum("c.change").alias("change")))
    in_order = Window.partitionBy("sector").orderBy("day")
    return (changes.select("sector", "day", F.sum("change").over(in_order).alias("open_posts"),
                           F.lead("day").over(in_order).alias("next"))
            .where("open_posts > 0")
            .select("sector", F.explode(F.sequence("day", F.col("next") - 1)).alias("day"), "open_posts")
            .select("sector", date_key_of(F.date_from_unix_date("day")).alias("id_dim_time"), "open_posts"))


def report_applicants(postings: DataFrame) -> DataFrame:
    """Applications (one per application grain) per sector and application year, inside the calendar."""
    rows = application_rows(postings).where(in_calendar(F.col("id_dim_time")))
    grains = rows.select(*APPLICATION_GRAIN).distinct()
    return (grains.groupBy("sector", key_year(F.col("id_dim_time")).alias("year"))
            .agg(F.count("*").alias("applications")))


def status_pivot_by_sector(postings: DataFrame) -> DataFrame:
    """Posting rows per sector with one column per documented status and one for the rest.

    The status values are listed up front, so the pivot needs no pass to find
    them and stays one aggregation.
    """
    status = F.col("adverts.status")
    bucket = F.when(status.isin(*DOCUMENTED_STATUSES), status).otherwise(F.lit("other"))
    rows = postings.select(fill_unknown("sector").alias("sector"), bucket.alias("bucket"))
    values = [*DOCUMENTED_STATUSES, "other"]
    pivoted = rows.groupBy("sector").pivot("bucket", values).agg(F.count(F.lit(1)))
    return pivoted.select("sector", *[F.coalesce(F.col(v), F.lit(0)).alias(v.lower()) for v in values])


# --- raw-value profiles -----------------------------------------------------

def status_mix_by_year(postings: DataFrame) -> DataFrame:
    """Posting rows per publication year and raw status (NULL a value), dated rows only."""
    keyed = postings.select(publication_key().alias("k"), F.col("adverts.status").alias("post_status"))
    return (keyed.where(F.col("k").isNotNull())
            .groupBy(key_year(F.col("k")).alias("year"), "post_status")
            .agg(F.count("*").alias("rows")))


def status_value_counts(postings: DataFrame) -> DataFrame:
    """Raw status values with their row counts and whether each is a documented status."""
    counts = postings.groupBy(F.col("adverts.status").alias("post_status")).agg(F.count("*").alias("rows"))
    known = F.coalesce(F.col("post_status").isin(*DOCUMENTED_STATUSES), F.lit(False))
    return counts.select("post_status", "rows", known.alias("known"))


POSTING_FIELDS = ("id", "company", "sector", "city", "title", "benefits", "adverts",
                  "adverts.status", "adverts.publicationDateTime", "adverts.activeDays",
                  "applicants", "source_file", "file_modification_time")


def posting_null_profile(postings: DataFrame) -> DataFrame:
    """NULL count per field path, nested fields included, in one pass; ``rows`` is the row count."""
    aggs = [F.count_if(F.col(p).isNull()).alias(p.replace(".", "__")) for p in POSTING_FIELDS]
    counted = postings.agg(F.count("*").alias("rows"), *aggs)
    names = [p.replace(".", "__") for p in POSTING_FIELDS]
    return (counted.unpivot(["rows"], names, "field", "nulls")
            .select(F.regexp_replace("field", "__", ".").alias("field"), "nulls", "rows"))


def publication_date_keys(postings: DataFrame) -> DataFrame:
    """Each posting's publication text and its UTC ``yyyyMMdd`` key (NULL when unreadable)."""
    text = F.col("adverts.publicationDateTime")
    return postings.select(F.col("id").alias("job_id"), text.alias("publication_text"),
                           date_key(text).alias("id_dim_time"))


def unparseable_dates(postings: DataFrame) -> DataFrame:
    """Publication and application dates that are NULL, unreadable or outside the calendar."""
    def reasons(text: Column) -> Column:
        k = date_key(text)
        return (F.when(text.isNull(), "null").when(k.isNull(), "invalid")
                .when(~in_calendar(k), "outside_calendar"))

    pub = (postings.select(reasons(F.col("adverts.publicationDateTime")).alias("reason"))
           .where(F.col("reason").isNotNull())
           .groupBy("reason").agg(F.count("*").alias("rows"))
           .select(F.lit("publicationDateTime").alias("field"), "reason", "rows"))
    app = (application_elements(postings)
           .select(reasons(F.col("a.applicationDate")).alias("reason"))
           .where(F.col("reason").isNotNull())
           .groupBy("reason").agg(F.count("*").alias("rows"))
           .select(F.lit("applicationDate").alias("field"), "reason", "rows"))
    return pub.unionByName(app)


def late_postings(postings: DataFrame, max_lag_days: int = 365) -> DataFrame:
    """Postings whose file arrived more than ``max_lag_days`` after their publication day."""
    pub_day = epoch_day(F.col("adverts.publicationDateTime"))
    lag = (utc_day_number(F.col("file_modification_time")) - pub_day).cast("int")
    return (postings.select(F.col("id").alias("job_id"), "source_file",
                            publication_key().alias("id_dim_time"), lag.alias("lag_days"))
            .where(F.col("id_dim_time").isNotNull() & (F.col("lag_days") > max_lag_days)))


# --- deliveries of the same job id -------------------------------------------

def posting_redeliveries(postings: DataFrame) -> DataFrame:
    """Job ids delivered more than once, with their file and status counts."""
    status = F.col("adverts.status")
    return (postings.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count("*").alias("deliveries"),
                 F.count_distinct("source_file").alias("files"),
                 _count_distinct_with_null(status).alias("statuses"))
            .where(F.col("deliveries") >= 2))


def posting_status_changes(postings: DataFrame) -> DataFrame:
    """Job ids seen with two or more statuses, with the first and latest status by file time."""
    status = F.col("adverts.status")
    fmt = F.col("file_modification_time")
    return (postings.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(_count_distinct_with_null(status).alias("statuses"),
                 F.min(fmt).alias("first_time"), F.max(fmt).alias("last_time"),
                 F.min_by(status, fmt).alias("first_status"),
                 F.max_by(status, fmt).alias("last_status"))
            .where(F.col("statuses") >= 2))


def posting_current_state(postings: DataFrame) -> DataFrame:
    """The latest delivery of each job id (by file time) and how many deliveries it had.

    ``max_by`` is an ordinary aggregate, so the choice is combined on the map
    side and no job id's rows are ever gathered in one place.
    """
    fmt = F.col("file_modification_time")
    latest = F.max_by(F.struct("source_file", "file_modification_time", "adverts"), fmt)
    chosen = (postings.where(F.col("id").isNotNull())
              .groupBy("id").agg(latest.alias("r"), F.count("*").alias("deliveries")))
    return chosen.select("id", F.col("r.source_file").alias("source_file"),
                         F.col("r.file_modification_time").alias("file_modification_time"),
                         F.col("r.adverts.status").alias("status"),
                         F.col("r.adverts.publicationDateTime").alias("publication_text"),
                         F.col("r.adverts.activeDays").alias("active_days"), "deliveries")


def top_posts_by_applicants(postings: DataFrame, top: int = 20) -> DataFrame:
    """The job ids with the most applicants on any one delivery, ties by id."""
    n = F.coalesce(F.size(F.filter("applicants", lambda a: a.isNotNull())), F.lit(0))
    per_id = (postings.where(F.col("id").isNotNull())
              .groupBy(F.col("id").alias("job_id")).agg(F.max(n).cast("long").alias("applicants")))
    leaders = per_id.orderBy(F.col("applicants").desc(), F.col("job_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("applicants").desc(), F.col("job_id").asc()))
    return leaders.select(rank.cast("int").alias("rank"), "job_id", "applicants")


# --- applicants -------------------------------------------------------------

def applications_flat(postings: DataFrame) -> DataFrame:
    """One row per non-NULL applicant element, with its posting id, file and 1-based position."""
    elems = application_elements(postings, "id", "source_file")
    return elems.select(F.col("id").alias("job_id"), "source_file", "position",
                        F.col("a.firstName").alias("first_name"),
                        F.col("a.lastName").alias("last_name"), F.col("a.age").alias("age"),
                        F.col("a.skills").alias("skills"),
                        F.col("a.applicationDate").alias("application_text"))


def applicant_names(postings: DataFrame) -> DataFrame:
    """Distinct raw name pairs and what they normalise to, with element counts."""
    pairs = (application_elements(postings)
             .groupBy(F.col("a.firstName").alias("raw_first_name"),
                      F.col("a.lastName").alias("raw_last_name"))
             .agg(F.count("*").alias("elements")))
    first = proper_case(F.col("raw_first_name"))
    last = proper_case(F.col("raw_last_name"))
    return pairs.select("raw_first_name", "raw_last_name", first.alias("first_name"),
                        last.alias("last_name"), join_words(first, last).alias("full_name"),
                        "elements")


def repeat_applicants(postings: DataFrame, min_posts: int = 5) -> DataFrame:
    """Applicant members found on at least ``min_posts`` distinct job ids."""
    members = dated_applications(postings, "id").select("id", *applicant_cols())
    return (members.groupBy(*APPLICANT_MEMBER)
            .agg(F.count_distinct("id").alias("posts"))
            .where(F.col("posts") >= min_posts))


def time_to_apply(postings: DataFrame) -> DataFrame:
    """Per sector: dated applications, and the mean and largest days from publication to application."""
    elems = dated_applications(postings, "sector", "adverts")
    days = epoch_day(F.col("a.applicationDate")) - epoch_day(F.col("adverts.publicationDateTime"))
    pairs = (elems.select(fill_unknown("sector").alias("sector"), days.alias("days"))
             .where(F.col("days").isNotNull()))
    return pairs.groupBy("sector").agg(F.count("*").alias("applications"),
                                       F.avg("days").alias("avg_days"),
                                       F.max("days").cast("int").alias("max_days"))


def skill_demand(postings: DataFrame) -> DataFrame:
    """Applications listing each skill, per application year."""
    elems = dated_applications(postings).select(
        date_key(F.col("a.applicationDate")).alias("k"),
        F.explode(F.array_distinct(F.col("a.skills"))).alias("skill"))
    return (elems.where(F.col("k").isNotNull() & F.col("skill").isNotNull())
            .groupBy("skill", key_year(F.col("k")).alias("year"))
            .agg(F.count("*").alias("applications")))


def benefit_frequency(postings: DataFrame) -> DataFrame:
    """Postings rows listing each benefit, and their share of all postings rows.

    The total is one number, counted first (Parquet answers it from footers).
    """
    total = postings.count()
    listed = (postings.select(F.explode(F.array_distinct("benefits")).alias("benefit"))
              .where(F.col("benefit").isNotNull())
              .groupBy("benefit").agg(F.count("*").alias("posts")))
    share = F.col("posts") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return listed.select("benefit", "posts", share.alias("share"))


def talent_pool_components(postings: DataFrame) -> DataFrame:
    """Postings joined, directly or through others, by a shared applicant member.

    Each dated applicant element links its job id to its member (hashed to a
    fixed-width key); components are found without forming posting pairs.
    """
    members = (dated_applications(postings, "id").where(F.col("id").isNotNull())
               .select("id", *applicant_cols()))
    links = members.select(F.col("id").alias("node"),
                           hash_key(*APPLICANT_MEMBER).alias("via"))
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count("*").alias("pool_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("job_id"),
                                                F.col("component").alias("pool"), "pool_size")


def applicant_retention(postings: DataFrame) -> DataFrame:
    """Per month of first application: applicant members, and how many applied again later.

    A member's months come from its dated elements with a readable date key.
    Each member is reduced to its first and last month in one aggregation
    (combined on the map side), so a member applying very often costs no more
    than its rows; ``returning`` counts members whose last month is later than
    their first.
    """
    k = date_key(F.col("a.applicationDate"))
    month = (key_year(k) * 100 + key_month(k)).alias("month")
    members = (dated_applications(postings).select(*applicant_cols(), month)
               .where(F.col("month").isNotNull()))
    spans = members.groupBy(*APPLICANT_MEMBER).agg(F.min("month").alias("first"),
                                                   F.max("month").alias("last"))
    return (spans.groupBy((F.col("first") / 100).cast("int").alias("year"),
                          (F.col("first") % 100).cast("int").alias("month"))
            .agg(F.count("*").alias("applicants"),
                 F.count_if(F.col("last") > F.col("first")).alias("returning")))


# --- estimates --------------------------------------------------------------

#: Size of the distinct-count sketches (2^14 registers): exact for small groups, under 1 % off for large.
SKETCH_SIZE = 14


def approx_distinct_applicants_per_company(postings: DataFrame) -> DataFrame:
    """Estimated distinct applicant members per company, from one sketch per company.

    The sketches are merged from one per task, so a company with a large share
    of the rows sends a few kilobytes per task.
    """
    elems = dated_applications(postings, "company").select(
        fill_unknown("company").alias("company"), *applicant_cols())
    sketch = F.hll_sketch_agg(hash_key(*APPLICANT_MEMBER), F.lit(SKETCH_SIZE))
    return (elems.groupBy("company")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_applicants")))


def approx_active_days_quantiles(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of active days per sector."""
    days = F.col("adverts.activeDays")
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (postings.where(days.isNotNull())
            .groupBy(fill_unknown("sector").alias("sector")).agg(q.alias("q"))
            .select("sector", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def approx_distinct_posts_per_month(postings: DataFrame) -> DataFrame:
    """Sketch-based estimate of distinct job ids per publication month."""
    keyed = postings.select("id", publication_key().alias("k")).where(
        F.col("id").isNotNull() & F.col("k").isNotNull())
    return (keyed.groupBy(key_year(F.col("k")).alias("year"), key_month(F.col("k")).alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(SKETCH_SIZE))).cast("double").alias("distinct_posts")))


def approx_top_titles(postings: DataFrame, top: int = 20) -> DataFrame:
    """The most frequent raw titles with their counts, in one aggregation pass.

    Counts are combined on the map side, so the shuffle carries one row per
    title and partition; the leaders are then taken without a global sort.
    """
    counts = (postings.where(F.col("title").isNotNull())
              .groupBy("title").agg(F.count("*").cast("double").alias("est_rows")))
    order = [F.col("est_rows").desc(), F.col("title").asc()]
    leaders = counts.orderBy(*order).limit(top)
    return leaders.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          "title", "est_rows")


# --- reference SQL (DuckDB) ---------------------------------------------------
# Each constant states a report's result over the ``postings`` table; the test
# suite compares the Spark job with it.

REPORT_POSTS_SQL = f"""
WITH grains AS (
  SELECT job_id, k, company, sector, city, job_title, benefits, post_status,
         max(active_days) AS active_days
  FROM ({Q.POST_ROWS}) WHERE post_status = 'Active' AND {Q.in_calendar('k')}
  GROUP BY job_id, k, company, sector, city, job_title, benefits, post_status)
SELECT sector, {Q.year_of('k')} AS year, count(*) AS posts, CAST(sum(active_days) AS BIGINT) AS active_days
FROM grains GROUP BY 1, 2"""

POSTS_ROLLUP_SECTOR_YEAR_SQL = f"""
WITH grains AS (
  SELECT job_id, k, company, sector, city, job_title, benefits, post_status,
         max(active_days) AS active_days
  FROM ({Q.POST_ROWS}) WHERE post_status = 'Active' AND {Q.in_calendar('k')}
  GROUP BY job_id, k, company, sector, city, job_title, benefits, post_status)
SELECT CASE grouping(sector, {Q.year_of('k')}) WHEN 0 THEN 'sector_year' WHEN 1 THEN 'sector' ELSE 'all' END AS level,
       sector, {Q.year_of('k')} AS year, count(*) AS posts, CAST(sum(active_days) AS BIGINT) AS active_days
FROM grains GROUP BY ROLLUP (sector, {Q.year_of('k')})"""

TOP_COMPANIES_PER_SECTOR_SQL = f"""
WITH grains AS (
  SELECT job_id, k, company, sector, city, job_title, benefits, post_status,
         max(active_days) AS active_days
  FROM ({Q.POST_ROWS})
  GROUP BY job_id, k, company, sector, city, job_title, benefits, post_status),
per AS (
  SELECT sector, company, count(*) AS posts, CAST(sum(active_days) AS BIGINT) AS active_days
  FROM grains GROUP BY sector, company),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sector ORDER BY active_days DESC NULLS LAST, company ASC) AS rank
  FROM per)
SELECT sector, CAST(rank AS INTEGER) AS rank, company, posts, active_days FROM ranked WHERE rank <= 3"""

MONTHLY_POST_TREND_SQL = f"""
WITH grains AS (
  SELECT DISTINCT job_id, k, company, sector, city, job_title, benefits, post_status
  FROM ({Q.POST_ROWS}) WHERE {Q.in_calendar('k')}),
monthly AS (
  SELECT {Q.year_of('k')} AS year, {Q.month_of('k')} AS month, count(*) AS posts
  FROM grains GROUP BY 1, 2)
SELECT m.year, m.month, m.posts, m.posts - coalesce(p.posts, 0) AS change
FROM monthly m LEFT JOIN monthly p ON p.year * 12 + p.month = m.year * 12 + m.month - 1"""

REPORT_APPLICANTS_SQL = f"""
WITH grains AS (
  SELECT DISTINCT id AS job_id, {Q.date_key('application_text')} AS k,
         {Q.unknown('company')} AS company, {Q.unknown('sector')} AS sector, {Q.unknown('city')} AS city,
         {Q.unknown('title')} AS job_title, {Q.sort_items('benefits')} AS benefits,
         adverts.status AS post_status, first_name, last_name, age, skills
  FROM ({Q.APPLICANT_MEMBERS}))
SELECT sector, {Q.year_of('k')} AS year, count(*) AS applications
FROM grains WHERE {Q.in_calendar('k')} GROUP BY 1, 2"""

STATUS_MIX_BY_YEAR_SQL = f"""
SELECT {Q.year_of('k')} AS year, post_status, count(*) AS rows
FROM ({Q.POST_ROWS}) WHERE k IS NOT NULL GROUP BY 1, 2"""

STATUS_VALUE_COUNTS_SQL = """
SELECT adverts.status AS post_status, count(*) AS rows,
       coalesce(adverts.status IN ('Active', 'Inactive', 'Deleted'), false) AS known
FROM postings GROUP BY 1, 3"""

POSTING_NULL_PROFILE_SQL = """
SELECT field, nulls, (SELECT count(*) FROM postings) AS rows FROM (
  SELECT 'id' AS field, count(*) FILTER (WHERE id IS NULL) AS nulls FROM postings UNION ALL
  SELECT 'company', count(*) FILTER (WHERE company IS NULL) FROM postings UNION ALL
  SELECT 'sector', count(*) FILTER (WHERE sector IS NULL) FROM postings UNION ALL
  SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM postings UNION ALL
  SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM postings UNION ALL
  SELECT 'benefits', count(*) FILTER (WHERE benefits IS NULL) FROM postings UNION ALL
  SELECT 'adverts', count(*) FILTER (WHERE adverts IS NULL) FROM postings UNION ALL
  SELECT 'adverts.status', count(*) FILTER (WHERE adverts.status IS NULL) FROM postings UNION ALL
  SELECT 'adverts.publicationDateTime', count(*) FILTER (WHERE adverts.publicationDateTime IS NULL) FROM postings UNION ALL
  SELECT 'adverts.activeDays', count(*) FILTER (WHERE adverts.activeDays IS NULL) FROM postings UNION ALL
  SELECT 'applicants', count(*) FILTER (WHERE applicants IS NULL) FROM postings UNION ALL
  SELECT 'source_file', count(*) FILTER (WHERE source_file IS NULL) FROM postings UNION ALL
  SELECT 'file_modification_time', count(*) FILTER (WHERE file_modification_time IS NULL) FROM postings)"""

PUBLICATION_DATE_KEYS_SQL = f"""
SELECT id AS job_id, adverts.publicationDateTime AS publication_text,
       {Q.date_key('adverts.publicationDateTime')} AS id_dim_time
FROM postings"""

UNPARSEABLE_DATES_SQL = f"""
WITH v AS (
  SELECT 'publicationDateTime' AS field, adverts.publicationDateTime AS t FROM postings
  UNION ALL
  SELECT 'applicationDate', a.applicationDate FROM ({Q.ELEMENTS})),
r AS (
  SELECT field, CASE WHEN t IS NULL THEN 'null'
                     WHEN {Q.date_key('t')} IS NULL THEN 'invalid'
                     WHEN NOT {Q.in_calendar(Q.date_key('t'))} THEN 'outside_calendar' END AS reason
  FROM v)
SELECT field, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2"""

LATE_POSTINGS_SQL = f"""
SELECT * FROM (
  SELECT id AS job_id, source_file, {Q.date_key('adverts.publicationDateTime')} AS id_dim_time,
         CAST(floor(epoch(file_modification_time) / 86400) AS INTEGER)
           - {Q.epoch_day('adverts.publicationDateTime')} AS lag_days
  FROM postings)
WHERE id_dim_time IS NOT NULL AND lag_days > 365"""

POSTING_REDELIVERIES_SQL = """
SELECT id, count(*) AS deliveries, count(DISTINCT source_file) AS files,
       count(DISTINCT adverts.status) + max(CASE WHEN adverts.status IS NULL THEN 1 ELSE 0 END) AS statuses
FROM postings WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

TOP_POSTS_BY_APPLICANTS_SQL = """
WITH per AS (
  SELECT id AS job_id,
         max(coalesce(len(list_filter(applicants, lambda x: x IS NOT NULL)), 0)) AS applicants
  FROM postings WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY applicants DESC, job_id) AS INTEGER) AS rank, job_id,
       CAST(applicants AS BIGINT) AS applicants
FROM per ORDER BY applicants DESC, job_id LIMIT 20"""

APPLICATIONS_FLAT_SQL = f"""
SELECT id AS job_id, source_file, CAST(position AS INTEGER) AS position,
       a.firstName AS first_name, a.lastName AS last_name, a.age AS age, a.skills AS skills,
       a.applicationDate AS application_text
FROM ({Q.ELEMENTS})"""

APPLICANT_NAMES_SQL = f"""
SELECT a.firstName AS raw_first_name, a.lastName AS raw_last_name,
       {Q.proper_case('a.firstName')} AS first_name, {Q.proper_case('a.lastName')} AS last_name,
       concat_ws(' ', {Q.proper_case('a.firstName')}, {Q.proper_case('a.lastName')}) AS full_name,
       count(*) AS elements
FROM ({Q.ELEMENTS}) GROUP BY 1, 2"""

REPEAT_APPLICANTS_SQL = f"""
SELECT first_name, last_name, age, skills, count(DISTINCT id) AS posts
FROM ({Q.APPLICANT_MEMBERS}) GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT id) >= 5"""

TIME_TO_APPLY_SQL = f"""
WITH p AS (
  SELECT {Q.unknown('sector')} AS sector,
         {Q.epoch_day('application_text')} - {Q.epoch_day('adverts.publicationDateTime')} AS days
  FROM ({Q.APPLICANT_MEMBERS}))
SELECT sector, count(*) AS applications, avg(days) AS avg_days, CAST(max(days) AS INTEGER) AS max_days
FROM p WHERE days IS NOT NULL GROUP BY sector"""

SKILL_DEMAND_SQL = f"""
WITH e AS (
  SELECT {Q.date_key('a.applicationDate')} AS k, list_distinct(a.skills) AS skills
  FROM ({Q.ELEMENTS}) WHERE a.applicationDate IS NOT NULL),
s AS (SELECT k, unnest(skills) AS skill FROM e WHERE k IS NOT NULL)
SELECT skill, {Q.year_of('k')} AS year, count(*) AS applications
FROM s WHERE skill IS NOT NULL GROUP BY 1, 2"""

BENEFIT_FREQUENCY_SQL = """
WITH b AS (SELECT unnest(list_distinct(benefits)) AS benefit FROM postings)
SELECT benefit, count(*) AS posts, count(*) / (SELECT count(*) FROM postings) AS share
FROM b WHERE benefit IS NOT NULL GROUP BY benefit"""

APPROX_TOP_TITLES_SQL = """
WITH c AS (SELECT title, CAST(count(*) AS DOUBLE) AS est_rows FROM postings
           WHERE title IS NOT NULL GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY est_rows DESC, title) AS INTEGER) AS rank, title, est_rows
FROM c ORDER BY est_rows DESC, title LIMIT 20"""

STATUS_PIVOT_BY_SECTOR_SQL = """
SELECT coalesce(sector, 'Unknown') AS sector,
       count(*) FILTER (WHERE adverts.status = 'Active') AS active,
       count(*) FILTER (WHERE adverts.status = 'Inactive') AS inactive,
       count(*) FILTER (WHERE adverts.status = 'Deleted') AS deleted,
       count(*) FILTER (WHERE adverts.status IS NULL OR adverts.status NOT IN ('Active', 'Inactive', 'Deleted')) AS other
FROM postings GROUP BY 1"""

APPLICANT_RETENTION_SQL = f"""
WITH m AS (
  SELECT first_name, last_name, age, skills,
         {Q.year_of(Q.date_key('application_text'))} * 100 + {Q.month_of(Q.date_key('application_text'))} AS month
  FROM ({Q.APPLICANT_MEMBERS})),
spans AS (
  SELECT first_name, last_name, age, skills, min(month) AS first, max(month) AS last
  FROM m WHERE month IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT CAST(first // 100 AS INTEGER) AS year, CAST(first % 100 AS INTEGER) AS month,
       count(*) AS applicants, count(*) FILTER (WHERE last > first) AS returning
FROM spans GROUP BY 1, 2"""

OPEN_POSTS_PER_DAY_SQL = f"""
WITH posts AS (
  SELECT sector, CAST(strptime(k, '%Y%m%d') AS DATE) AS published, max(active_days) AS n
  FROM ({Q.POST_ROWS}) WHERE k IS NOT NULL
  GROUP BY job_id, k, company, sector, city, job_title, benefits, post_status),
days AS (SELECT CAST(unnest(generate_series(DATE '2009-12-31', DATE '2021-01-01', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT sector, strftime(d, '%Y%m%d') AS id_dim_time, count(*) AS open_posts
FROM posts JOIN days ON d >= published AND d - published < n GROUP BY 1, 2"""
