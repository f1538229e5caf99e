"""Ready-to-run jobs over a folder of source tables.

Every function here takes a ``SparkSession`` and the folder holding the
source tables (``<root>/<name>.parquet``) and returns a DataFrame.  They are
thin: they read the tables with their declared schemas and call the
operators and plans of the library.  Jobs that write (ingest, exports,
streams, merges) return what they wrote, read back.  They write to ``out_dir``,
where another call continues; without it each call takes a fresh folder under the
session's shared checkpoint folder (:func:`learnview.session.run_folder`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnview.functions.dates import date_range_filter as keep_date_range
from learnview.functions.dates import utc_date
from learnview.functions.urls import browse_url_condition, full_url, last_path_piece, path_piece
from learnview.operators import approx, traffic
from learnview.operators.lookups import lookup_table
from learnview.plans import activity, anomalies, audits, catalog, corrections, engagement, recommendations, reports, search
from learnview.plans import term_matches
from learnview.session import run_folder
from learnview.sources import export
from learnview.sources.ingest import page_views_ingest as ingest_page_views
from learnview.sources.responses import report_ingest as flatten_responses
from learnview.sources.runs import RUN, publish
from learnview.sources.tables import read_table, table_path
from learnview.streaming import daily_upsert, streams


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- tables and lookups ---------------------------------------------------------------


def collections_table(spark, root):
    """Catalogue collections with ids as hex."""
    return catalog.collections_table(_t(spark, root, "collections"))


def learning_objects_table(spark, root):
    """Every stored version of every learning object, ids as hex, topic and tag ids kept."""
    return catalog.learning_objects_table(_t(spark, root, "objects"))


def catalogue_index_table(spark, root):
    """The search index with topic and tag names and the collection field renamed."""
    return catalog.catalogue_index_table(_t(spark, root, "objects_index"), _t(spark, root, "topics"), _t(spark, root, "tags"))


def downloads_table(spark, root):
    """Downloads as when, which cuid and which user (hex)."""
    return catalog.downloads_table(_t(spark, root, "downloads"))


def ratings_table(spark, root):
    """Ratings with renamed columns, values unchanged."""
    return catalog.ratings_table(_t(spark, root, "ratings"))


def organizations_table(spark, root):
    """Partner organization names and types."""
    return catalog.organizations_table(_t(spark, root, "organizations"))


def card_users_table(spark, root):
    """Registry users with their organization named and creation time from the id."""
    return catalog.card_users_table(_t(spark, root, "card_users"), _t(spark, root, "organizations"))


def card_resources_table(spark, root):
    """Registry resources with organization names and creation time from the id."""
    return catalog.card_resources_table(_t(spark, root, "card_resources"), _t(spark, root, "organizations"))


def topic_lookup(spark, root):
    """Topic id (hex) to name."""
    return lookup_table(_t(spark, root, "topics"))


def tag_lookup(spark, root):
    """Tag id (hex) to name."""
    return lookup_table(_t(spark, root, "tags"))


def organization_lookup(spark, root):
    """Organization id (hex) to name."""
    return lookup_table(_t(spark, root, "organizations"))


def object_topic_names(spark, root):
    """Topic names of each index entry, with placeholders."""
    return catalog.object_topic_names(_t(spark, root, "objects_index"), _t(spark, root, "topics"))


def object_tag_names(spark, root):
    """Tag names of each index entry, with placeholders."""
    return catalog.object_tag_names(_t(spark, root, "objects_index"), _t(spark, root, "tags"))


def resource_organization_names(spark, root):
    """Organization names listed on each registry resource, with placeholders."""
    return catalog.resource_organization_names(_t(spark, root, "card_resources"), _t(spark, root, "organizations"))


def user_organization_name(spark, root):
    """The named organization of each registry user."""
    return catalog.user_organization_name(_t(spark, root, "card_users"), _t(spark, root, "organizations"))


def object_id_strings(spark, root):
    """Download ids and user references as hex text."""
    return catalog.object_id_strings(_t(spark, root, "downloads"))


def object_id_created_at(spark, root):
    """Registry users dated by the time held in their ids."""
    return catalog.object_id_created_at_table(_t(spark, root, "card_users"))


def normalize_dates(spark, root):
    """Stored date text of each version parsed to the calendar date it names."""
    return catalog.normalize_dates(_t(spark, root, "objects"))


def latest_object_versions(spark, root):
    """The newest stored version of each learning object."""
    return catalog.latest_object_versions(_t(spark, root, "objects"))


def object_version_history(spark, root):
    """Versions, highest version, date span and unparsable dates per learning object."""
    return catalog.object_version_history(_t(spark, root, "objects"))


def catalogue_status_summary(spark, root):
    """Index entries, learning objects and authors per status."""
    return catalog.catalogue_status_summary(_t(spark, root, "objects_index"))


def released_authors(spark, root):
    """cuid and author of every released index entry."""
    return traffic.released_authors(_t(spark, root, "objects_index"))


def detail_paths(spark, root):
    """Detail-page path of every released index entry."""
    return traffic.detail_paths(_t(spark, root, "objects_index"))


# --- page-view filters and counts -----------------------------------------------------


def date_range_filter(spark, root, start_date="2024-02-01", end_date="2024-02-29", today=None):
    """Page views in a closed UTC date range (by default February 2024)."""
    return keep_date_range(_t(spark, root, "page_views"), start_date, end_date, today)


def relative_date_range_filter(spark, root, start_date="7daysAgo", end_date="yesterday", today="2024-06-15"):
    """Page views from 7daysAgo to yesterday, resolved against a given today."""
    return keep_date_range(_t(spark, root, "page_views"), start_date, end_date, today)


def browse_dimension_filter(spark, root):
    """Page views whose full URL mentions the browse page and is not local traffic."""
    pv = _t(spark, root, "page_views")
    return pv.select("ts", "page_path", "page_query", full_url().alias("url")).where(browse_url_condition(F.col("url")))


def clean_browse_urls(spark, root):
    """Visits per full URL with a usable query string."""
    return traffic.clean_browse_urls(_t(spark, root, "page_views"))


def drop_error_pages(spark, root):
    """Views per page path without error pages."""
    return traffic.drop_error_pages(traffic.page_view_counts_by_path(_t(spark, root, "page_views")))


def page_view_counts_by_path(spark, root):
    """Views per page path."""
    return traffic.page_view_counts_by_path(_t(spark, root, "page_views"))


def page_view_counts_by_url(spark, root):
    """Views per full URL."""
    return traffic.page_view_counts_by_url(_t(spark, root, "page_views"))


def report_top_rows(spark, root, n=10_000):
    """The most viewed page paths, capped at n rows in a fixed order, ranked."""
    counts = traffic.page_view_counts_by_path(_t(spark, root, "page_views"))
    return traffic.report_limit(counts, n)


def path_keys(spark, root):
    """The cuid piece and last piece of each viewed path."""
    paths = _t(spark, root, "page_views").select("page_path").distinct()
    return paths.select(
        "page_path", path_piece("page_path", 3).alias("cuid_segment"), last_path_piece("page_path").alias("last_segment")
    )


def duplicate_view_audit(spark, root):
    """Page-view rows recorded more than once, with their copies."""
    return audits.duplicate_view_audit(_t(spark, root, "page_views"))


# --- released learning objects --------------------------------------------------------


def released_page_views(spark, root):
    """Viewed paths containing the detail path of a released learning object."""
    counts = traffic.page_view_counts_by_path(_t(spark, root, "page_views"))
    return traffic.released_page_paths(counts, _t(spark, root, "objects_index"))


def released_views_by_cuid(spark, root):
    """Released detail-page views per cuid, error pages dropped."""
    return traffic.released_views_by_cuid(_t(spark, root, "page_views"), _t(spark, root, "objects_index"))


def views_with_objects(spark, root):
    """Per-cuid released views joined to every stored version, ids unmapped."""
    views = traffic.released_views_by_cuid(_t(spark, root, "page_views"), _t(spark, root, "objects_index"))
    objects = catalog.learning_objects_table(_t(spark, root, "objects"))
    return traffic.views_with_objects(views, objects)


def released_objects_without_views(spark, root):
    """Released learning objects whose detail page was never viewed."""
    return traffic.released_objects_without_views(_t(spark, root, "objects_index"), _t(spark, root, "page_views"))


def daily_object_views(spark, root):
    """Released detail-page views per UTC day and cuid."""
    return engagement.daily_object_views(_t(spark, root, "page_views"), _t(spark, root, "objects_index"))


def traffic_anomalies(spark, root):
    """Days on which a learning object's views leave their weekly pattern."""
    return anomalies.traffic_anomalies(_t(spark, root, "page_views"), _t(spark, root, "objects_index"))


def views_by_author(spark, root):
    """Released detail-page views per author."""
    return engagement.views_by_author(_t(spark, root, "page_views"), _t(spark, root, "objects_index"))


def views_by_topic(spark, root):
    """Released detail-page views per topic name."""
    return engagement.views_by_topic(_t(spark, root, "page_views"), _t(spark, root, "objects_index"), _t(spark, root, "topics"))


def object_engagement_summary(spark, root):
    """Views, downloads and ratings per learning object."""
    return engagement.object_engagement_summary(
        _t(spark, root, "page_views"),
        _t(spark, root, "objects_index"),
        _t(spark, root, "objects"),
        _t(spark, root, "downloads"),
        _t(spark, root, "ratings"),
    )


def collection_impact_monthly(spark, root):
    """Submissions, views, downloads and ratings per collection and month."""
    names = ("collections", "objects_index", "objects", "page_views", "downloads", "ratings", "submissions")
    return engagement.collection_impact_monthly(*(_t(spark, root, name) for name in names))


def orphan_detail_views(spark, root):
    """Views of detail pages whose cuid matches no stored learning object."""
    return audits.orphan_detail_views(_t(spark, root, "page_views"), _t(spark, root, "objects"))


def approx_object_view_quantiles(spark, root):
    """Estimated median, 90th and 99th percentile of per-object released views."""
    views = traffic.released_views_by_cuid(_t(spark, root, "page_views"), _t(spark, root, "objects_index"))
    return approx.approx_quantiles(views, "views")


# --- collections ----------------------------------------------------------------------


def collection_pages(spark, root):
    """Views of collection landing pages with the collection they belong to."""
    return traffic.collection_pages(_t(spark, root, "page_views"), _t(spark, root, "collections"))


def monthly_collection_views(spark, root):
    """Collection landing-page views per UTC month."""
    return engagement.monthly_collection_views(_t(spark, root, "page_views"), _t(spark, root, "collections"))


def collection_summary(spark, root):
    """Released entries filed under and landing-page views of each collection."""
    return engagement.collection_summary(
        _t(spark, root, "collections"), _t(spark, root, "objects_index"), _t(spark, root, "page_views")
    )


def daily_traffic_summary(spark, root):
    """Daily views with the detail, browse and collection page views among them."""
    return engagement.daily_traffic_summary(_t(spark, root, "page_views"), _t(spark, root, "collections"))


# --- the three reports ----------------------------------------------------------------


def browse_search_report(spark, root, start_date="2015-08-14", end_date="today", today=None, keys=()):
    """What visitors searched for on the browse page; parameters named in keys get columns."""
    return reports.browse_search_report(
        _t(spark, root, "page_views"), _t(spark, root, "topics"), _t(spark, root, "tags"), start_date, end_date, today, keys
    )


def browse_search_report_wide(spark, root, start_date="2015-08-14", end_date="today", today=None):
    """The browse report with one column per query parameter found."""
    return reports.browse_search_report_wide(
        _t(spark, root, "page_views"), _t(spark, root, "topics"), _t(spark, root, "tags"), start_date, end_date, today
    )


def detail_views_report(spark, root, start_date="2015-08-14", end_date="today", today=None):
    """Views per released learning object joined to its stored versions."""
    return reports.detail_views_report(
        _t(spark, root, "page_views"),
        _t(spark, root, "objects_index"),
        _t(spark, root, "objects"),
        _t(spark, root, "topics"),
        _t(spark, root, "tags"),
        start_date,
        end_date,
        today,
    )


def collection_views_report(spark, root, start_date="2015-08-14", end_date="today", today=None):
    """Views of each collection landing-page form."""
    return reports.collection_views_report(_t(spark, root, "page_views"), _t(spark, root, "collections"), start_date, end_date, today)


def browse_report_from_responses(spark, root):
    """The browse report per saved report-service response."""
    return reports.browse_report_from_responses(
        _t(spark, root, "report_responses"), _t(spark, root, "topics"), _t(spark, root, "tags")
    )


def detail_report_from_responses(spark, root):
    """The detail report per saved report-service response."""
    return reports.detail_report_from_responses(
        _t(spark, root, "report_responses"),
        _t(spark, root, "objects_index"),
        _t(spark, root, "objects"),
        _t(spark, root, "topics"),
        _t(spark, root, "tags"),
    )


def collection_report_from_responses(spark, root):
    """Collection landing-page rows of saved report-service responses."""
    return reports.collection_report_from_responses(_t(spark, root, "report_responses"), _t(spark, root, "collections"))


def report_ingest(spark, root, out_dir=None):
    """Saved report-service responses flattened to one row per reported value.

    Responses whose body is not valid JSON are written to ``<out_dir>/quarantine``.
    """
    rows, quarantine = flatten_responses(_t(spark, root, "report_responses"))
    publish(quarantine.select("response_id"), f"{out_dir or run_folder(spark, 'report_ingest')}/quarantine")
    return rows


# --- search analytics -----------------------------------------------------------------


def expand_query_params(spark, root):
    """The parsed query string of each distinct URL."""
    return search.expand_query_params(_t(spark, root, "page_views"))


def explode_search_params(spark, root):
    """Browse URLs as one row per search text and result page pair."""
    return search.explode_search_params(_t(spark, root, "page_views"))


def top_search_terms(spark, root):
    """The 100 most visited normalised search terms."""
    return search.top_search_terms(_t(spark, root, "page_views"))


def search_term_coverage(spark, root):
    """Search terms with their visits and the released learning objects that match."""
    return term_matches.search_term_coverage(_t(spark, root, "page_views"), _t(spark, root, "objects"))


def ranked_search_results(spark, root):
    """The ten best matching released learning objects of every search term."""
    return term_matches.ranked_search_results(_t(spark, root, "page_views"), _t(spark, root, "objects"))


def search_term_corrections(spark, root):
    """Catalogue words one edit away from search words that match nothing."""
    return corrections.search_term_corrections(_t(spark, root, "page_views"), _t(spark, root, "objects"))


def search_terms_by_topic(spark, root):
    """Visits per topic filter and search term."""
    return search.search_terms_by_topic(_t(spark, root, "page_views"), _t(spark, root, "topics"))


def search_paging_depth(spark, root):
    """Visits per browse result-page number."""
    return search.search_paging_depth(_t(spark, root, "page_views"))


def approx_distinct_urls_daily(spark, root):
    """Estimated distinct URLs viewed per UTC day."""
    return approx.approx_distinct_urls_daily(_t(spark, root, "page_views"))


def approx_top_pages(spark, root):
    """The 100 most viewed page paths."""
    return approx.approx_top_pages(_t(spark, root, "page_views"))


# --- downloads, ratings and registry ---------------------------------------------------


def download_daily_counts(spark, root):
    """Downloads, downloaders and learning objects per UTC day."""
    return activity.download_daily_counts(_t(spark, root, "downloads"))


def object_download_counts(spark, root):
    """Downloads, downloaders, first and last download per learning object."""
    return activity.object_download_counts(_t(spark, root, "downloads"))


def user_download_activity(spark, root):
    """Downloads, objects, first and last download per user."""
    return activity.user_download_activity(_t(spark, root, "downloads"))


def related_objects(spark, root):
    """The ten learning objects whose downloading users overlap most with each one's."""
    return recommendations.related_objects(_t(spark, root, "downloads"))


def version_at_download(spark, root):
    """The version each download got and the newest there is now."""
    return recommendations.version_at_download(_t(spark, root, "downloads"), _t(spark, root, "objects"))


def object_rating_summary(spark, root):
    """Rating counts, mean valid score and comments per rated version."""
    return activity.object_rating_summary(_t(spark, root, "ratings"), _t(spark, root, "objects"))


def access_group_counts(spark, root):
    """Registry users per access group."""
    return activity.access_group_counts(_t(spark, root, "card_users"))


def organization_user_counts(spark, root):
    """Registry users per organization, named."""
    return activity.organization_user_counts(_t(spark, root, "card_users"), _t(spark, root, "organizations"))


def card_resource_org_counts(spark, root):
    """Registry resources per listed organization, named."""
    return activity.card_resource_org_counts(_t(spark, root, "card_resources"), _t(spark, root, "organizations"))


def unresolved_reference_audit(spark, root):
    """Topic, tag and organization references that resolve to nothing."""
    return audits.unresolved_reference_audit(
        _t(spark, root, "objects_index"),
        _t(spark, root, "objects"),
        _t(spark, root, "card_users"),
        _t(spark, root, "card_resources"),
        _t(spark, root, "topics"),
        _t(spark, root, "tags"),
        _t(spark, root, "organizations"),
    )


def source_readiness(spark, root):
    """Row counts of the required source tables and whether each is empty."""
    return audits.source_readiness(audits.read_sources(spark, root))


# --- jobs that write ------------------------------------------------------------------


def page_views_ingest(spark, root, out_dir=None):
    """Validated page views written as a date-partitioned table, read back."""
    written, _ = ingest_page_views(spark, table_path(root, "page_views"), out_dir or run_folder(spark, "page_views_ingest"))
    return written


def detail_report_csv_export(spark, root):
    """The detail report written as CSV and read back as text."""
    report = detail_views_report(spark, root)
    columns = report.columns
    path = export.export_table(report, run_folder(spark, "detail_report_csv"), "csv")
    return export.read_csv_export(spark, path, columns)


def collection_views_stream(spark, root, out_dir=None):
    """Views per collection landing page kept up to date by a stream."""
    out = out_dir or run_folder(spark, "collection_views_stream")
    query = streams.start_collection_views(spark, table_path(root, "page_views"), _t(spark, root, "collections"), out)
    streams.run_until_caught_up(query)
    return streams.collection_views_table(spark, out)


def detail_views_stream(spark, root, out_dir=None):
    """Released detail-page views per cuid kept up to date by a stream."""
    out = out_dir or run_folder(spark, "detail_views_stream")
    query = streams.start_detail_views(spark, table_path(root, "page_views"), _t(spark, root, "objects_index"), out)
    streams.run_until_caught_up(query)
    return streams.detail_views_table(spark, out)


def daily_page_views_stream(spark, root, out_dir=None):
    """Views per UTC day and page path kept up to date by a stream."""
    out = out_dir or run_folder(spark, "daily_page_views_stream")
    query = streams.start_daily_page_views(spark, table_path(root, "page_views"), out)
    streams.run_until_caught_up(query)
    return streams.daily_page_views_table(spark, out)


def download_counts_stream(spark, root, out_dir=None):
    """Downloads and last download per cuid kept up to date by a stream."""
    out = out_dir or run_folder(spark, "download_counts_stream")
    query = streams.start_download_counts(spark, table_path(root, "downloads"), out)
    streams.run_until_caught_up(query)
    return streams.download_counts_table(spark, out)


def daily_object_views_upsert(spark, root, out_dir=None):
    """Fill the daily table by merging out-of-order, overlapping and repeated date ranges.

    The data's date span is merged as its second half, then its first half,
    then a month straddling the two halves, then the last week again; the
    result must equal one full computation.
    """
    pv = _t(spark, root, "page_views")
    index = _t(spark, root, "objects_index")
    span = pv.agg(F.min(utc_date("ts")).alias("lo"), F.max(utc_date("ts")).alias("hi")).first()
    if span["lo"] is None:
        return engagement.daily_object_views(pv, index)
    lo, hi = span["lo"], span["hi"]
    mid = lo + (hi - lo) // 2
    day = dt.timedelta(days=1)
    runs = [
        (mid + day, hi),
        (lo, mid),
        (max(lo, mid - dt.timedelta(days=15)), min(hi, mid + dt.timedelta(days=15))),
        (max(lo, hi - dt.timedelta(days=6)), hi),
    ]
    target = (out_dir or run_folder(spark, "daily_object_views")) + "/table"
    for start, end in runs:
        if start <= end:
            daily_upsert.merge_daily_object_views(pv, index, target, start, end)
    return daily_upsert.read_daily_object_views(spark, target)


def author_download_counts(spark, root):
    """Downloads, downloaders and objects per released author."""
    return activity.author_download_counts(_t(spark, root, "downloads"), _t(spark, root, "objects_index"))


def rating_daily_counts(spark, root):
    """Ratings, valid scores, mean score and raters per UTC day."""
    return activity.rating_daily_counts(_t(spark, root, "ratings"))


# --- accounts, files and submissions ---------------------------------------------------


def users_table(spark, root):
    """Site user accounts with ids as hex."""
    return catalog.users_table(_t(spark, root, "users"))


def files_table(spark, root):
    """Stored files with their extension."""
    return catalog.files_table(_t(spark, root, "files"))


def submissions_table(spark, root):
    """Submissions of learning objects to collections."""
    return catalog.submissions_table(_t(spark, root, "submissions"))


def account_activity(spark, root):
    """Released objects, downloads, ratings and activity dates of every account."""
    return activity.account_activity(
        _t(spark, root, "users"), _t(spark, root, "objects_index"), _t(spark, root, "downloads"), _t(spark, root, "ratings")
    )


def submission_review_status(spark, root):
    """Submitted learning objects per collection and review status."""
    return activity.submission_review_status(_t(spark, root, "submissions"), _t(spark, root, "objects"))


def download_retention_cohorts(spark, root):
    """Users who download again in later months, by the month of their first download."""
    return activity.download_retention_cohorts(_t(spark, root, "downloads"))


def traffic_reports_run(spark, root, start_date="2015-08-14", end_date="today", today=None, keys=(), out_dir=None):
    """Write the three traffic reports for a date range, unless a source is empty or unreadable."""
    audits.check_source_readiness(spark, root, audits.REPORT_SOURCES)
    out = out_dir or run_folder(spark, "traffic_reports")
    bounds = {"start_date": start_date, "end_date": end_date, "today": today}
    tables = {
        "browse": (browse_search_report(spark, root, **bounds, keys=keys), "visits"),
        "detail": (detail_views_report(spark, root, **bounds), "views"),
        "collection": (collection_views_report(spark, root, **bounds), "views"),
    }
    totals = []
    for name, (report, metric) in tables.items():
        number = publish(report, f"{out}/{name}")
        written = spark.read.schema(report.schema).parquet(f"{out}/{name}/{RUN}={number}")
        total = F.coalesce(F.sum(metric), F.lit(0)).cast("long")
        totals.append(written.agg(F.lit(name).alias("report"), F.count("*").alias("n_rows"), total.alias("total")))
    return totals[0].unionByName(totals[1]).unionByName(totals[2])
