"""DuckDB statements of the streaming jobs: each ends at its batch answer."""

from dwellkit.plans.ingest_sql import INGEST_EVENT_PAYLOADS_SQL, PAYLOADS_TO_REPORT_SQL
from dwellkit.plans.reports_sql import AVG_TIME_ON_FLYER_SQL

REPORT_FULL_REFRESH_STREAM_SQL = AVG_TIME_ON_FLYER_SQL
REPORT_INCREMENTAL_REFRESH_STREAM_SQL = AVG_TIME_ON_FLYER_SQL
INGEST_PAYLOAD_STREAM_SQL = INGEST_EVENT_PAYLOADS_SQL
LIVE_INGEST_AND_REFRESH_SQL = PAYLOADS_TO_REPORT_SQL
