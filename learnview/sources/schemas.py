"""Declared schemas of the source tables.

Each job declares the columns it needs; columns a source has beyond these are
passed through unchanged (see :func:`learnview.sources.tables.conform`).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
ID = T.BinaryType()
TS = T.TimestampType()
STRINGS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TOPICS = _struct(("_id", ID), ("name", S), ("description", S))
TAGS = _struct(("_id", ID), ("name", S), ("type", S))
ORGANIZATIONS = _struct(("_id", ID), ("name", S), ("type", S))
COLLECTIONS = _struct(("_id", ID), ("abvName", S), ("name", S), ("description", S))
OBJECTS_INDEX = _struct(
    ("_id", ID),
    ("cuid", S),
    ("status", S),
    ("author", _struct(("username", S))),
    ("topics", STRINGS),
    ("tags", STRINGS),
    ("objectCollection", S),
)
OBJECTS = _struct(
    ("_id", ID),
    ("cuid", S),
    ("version", T.IntegerType()),
    ("name", S),
    ("status", S),
    ("date", S),
    ("length", S),
    ("levels", STRINGS),
    ("description", S),
    ("topics", STRINGS),
    ("tags", STRINGS),
)
PAGE_VIEWS = _struct(("ts", TS), ("page_path", S), ("page_query", S))
REPORT_RESPONSES = _struct(
    ("response_id", T.LongType()),
    ("report", S),
    ("dimension", S),
    ("start_date", S),
    ("end_date", S),
    ("fetched_at", TS),
    ("body", S),
)
DOWNLOADS = _struct(
    ("_id", ID),
    ("timestamp", TS),
    ("learningObject", _struct(("cuid", S))),
    ("downloadedBy", ID),
)
RATINGS = _struct(
    ("_id", ID),
    ("value", T.IntegerType()),
    ("comment", S),
    ("user", S),
    ("source", S),
    ("date", TS),
)
CARD_USERS = _struct(("_id", ID), ("name", S), ("email", S), ("organization", S), ("accessGroups", STRINGS))
CARD_RESOURCES = _struct(
    ("_id", ID),
    ("name", S),
    ("status", S),
    ("url", S),
    ("notes", S),
    ("organizations", STRINGS),
    ("category", STRINGS),
)
USERS = _struct(("_id", ID), ("username", S), ("name", S))
FILES = _struct(("_id", ID), ("extension", S))
SUBMISSIONS = _struct(("_id", ID), ("learningObjectId", S), ("collection", S), ("timestamp", TS))

# Structure of a saved page-view report response body (JSON text).
REPORT_BODY = _struct(
    (
        "rows",
        T.ArrayType(
            _struct(
                ("dimensionValues", T.ArrayType(_struct(("value", S)))),
                ("metricValues", T.ArrayType(_struct(("value", S)))),
            )
        ),
    )
)

TABLES: dict[str, T.StructType] = {
    "topics": TOPICS,
    "tags": TAGS,
    "organizations": ORGANIZATIONS,
    "collections": COLLECTIONS,
    "objects_index": OBJECTS_INDEX,
    "objects": OBJECTS,
    "page_views": PAGE_VIEWS,
    "report_responses": REPORT_RESPONSES,
    "downloads": DOWNLOADS,
    "ratings": RATINGS,
    "card_users": CARD_USERS,
    "card_resources": CARD_RESOURCES,
    "users": USERS,
    "files": FILES,
    "submissions": SUBMISSIONS,
}
