"""Schemas for every table the library reads or writes.

A *record* is one officer-subject pair within an incident and is keyed by ``uniqueid``.
Incident, officer and subject IDs all repeat across records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

KEY = "uniqueid"

# Column that defines the arrival order of raw records. It can be of any sortable type.
ARRIVAL = "arrival"

# Sentinel stored when a required value is missing from the feed.
MISSING = "None"

# Feed record fields, in the publisher's order and spelling.
FEED_FIELDS = (
    "uniqueid",
    "incident_num",
    "incident_type",
    "occured_date_time",
    "precinct",
    "sector",
    "beat",
    "officer_id",
    "subject_id",
    "subject_race",
    "subject_gender",
)
ENTITY_IDS = ("incident_num", "officer_id", "subject_id")

# Composite keys for a download (one endpoint within one refresh) and for one of its pages.
DOWNLOAD_KEYS = ["pull_id", "source_id"]
PAGE_KEYS = [*DOWNLOAD_KEYS, "page_offset"]


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Lookup:
    """A star schema dimension: its table, ID and name columns, source feed field and attribute columns."""

    table: str
    id: str
    name: str
    field: str
    attributes: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return struct_of(
            **{self.id: NUMBER, self.name: TEXT},
            **dict.fromkeys(self.attributes, NUMBER),
        )


TYPES = Lookup(
    "incident_types", "type_id", "type_name", "incident_type", ("force_level",)
)
PRECINCTS = Lookup("precincts", "precinct_id", "precinct_name", "precinct")
SECTORS = Lookup("sectors", "sector_id", "sector_name", "sector")
RACES = Lookup("races", "race_id", "race_name", "subject_race")
GENDERS = Lookup("genders", "gender_id", "gender_name", "subject_gender")
LOOKUPS = (TYPES, PRECINCTS, SECTORS, RACES, GENDERS)

FACTS = "incidents"
UPDATE_LOG = "update_log"
STAR_TABLES = (FACTS, *(lookup.table for lookup in LOOKUPS))
STORED_TABLES = (*STAR_TABLES, UPDATE_LOG)

# Final run statuses.
SUCCESS, FAILED = "success", "failed"

REQUIRED_FACT_COLUMNS = (KEY, "incident_num", "type_id", "officer_id", "subject_id")

_FEED = dict.fromkeys(FEED_FIELDS, TEXT)
FEED_RECORD = struct_of(**_FEED)

CLEANED_RECORD = struct_of(
    **{name: TEXT for name in FEED_FIELDS if name != "occured_date_time"},
    incident_date=DATE,
    incident_time=TEXT,
    incident_year=NUMBER,
    incident_month=NUMBER,
    day_of_week=TEXT,
    hour_of_day=NUMBER,
    incident_type_raw=TEXT,
    force_level=NUMBER,
    force_level_label=TEXT,
)

STAR_VIEW = struct_of(
    uniqueid=TEXT,
    incident_num=TEXT,
    type_name=TEXT,
    force_level=NUMBER,
    incident_date=DATE,
    incident_time=TEXT,
    incident_year=NUMBER,
    day_of_week=TEXT,
    hour_of_day=NUMBER,
    precinct_name=TEXT,
    sector_name=TEXT,
    beat=TEXT,
    officer_id=TEXT,
    subject_id=TEXT,
    race_name=TEXT,
    gender_name=TEXT,
)

TABLE_SCHEMAS = {
    "feed_records": struct_of(feed_seq=NUMBER, **_FEED),
    "feed_batches": struct_of(
        arrival_seq=NUMBER,
        batch_id=NUMBER,
        fetched_at=TIMESTAMP,
        modified_at=TIMESTAMP,
        **_FEED,
    ),
    "feed_pages": struct_of(
        response_id=NUMBER,
        pull_id=NUMBER,
        source_id=NUMBER,
        page_offset=NUMBER,
        page_limit=NUMBER,
        attempt=NUMBER,
        requested_at=TIMESTAMP,
        http_status=NUMBER,
        body=TEXT,
    ),
    "raw_files": struct_of(file_id=NUMBER, file_name=TEXT, file_text=TEXT),
    "sql_requests": struct_of(request_id=NUMBER, sql_text=TEXT),
    FACTS: struct_of(
        uniqueid=TEXT,
        incident_num=TEXT,
        type_id=NUMBER,
        incident_date=DATE,
        incident_time=TEXT,
        incident_year=NUMBER,
        day_of_week=TEXT,
        hour_of_day=NUMBER,
        precinct_id=NUMBER,
        sector_id=NUMBER,
        beat=TEXT,
        officer_id=TEXT,
        subject_id=TEXT,
        race_id=NUMBER,
        gender_id=NUMBER,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    **{lookup.table: lookup.schema for lookup in LOOKUPS},
    UPDATE_LOG: struct_of(
        log_id=NUMBER,
        run_timestamp=TIMESTAMP,
        records_fetched=NUMBER,
        records_new=NUMBER,
        records_updated=NUMBER,
        errors=TEXT,
        status=TEXT,
    ),
}
