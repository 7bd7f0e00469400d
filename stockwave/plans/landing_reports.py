"""Reports over the ``landing_lines`` table (CSV files as delivered)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwave.operators.landing import landing_file_report as _report
from stockwave.sources.tables import read_table


def landing_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: kind, line counts, header check, bad field counts."""
    return _report(read_table(spark, folder, "landing_lines"))


LANDING_FILE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT file_name, line_no, regexp_replace(line, '\\r$', '') AS line
           FROM landing_lines),
k AS (SELECT *, regexp_extract(file_name, '([^/]+)/[^/]+$', 1) AS kind FROM d),
h AS (SELECT * FROM (VALUES ('amounts', 'positionId,amount,eventTime'),
                            ('positions', 'positionId,warehouse,product,eventTime'),
                            ('RETWEET', 'USER_ID,SUBSCRIBER_ID,MESSAGE_ID'),
                            ('MESSAGE', 'USER_ID,MESSAGE_ID'),
                            ('MESSAGE_DIR', 'MESSAGE_ID,TEXT'),
                            ('USER_DIR', 'USER_ID,FIRST_NAME,LAST_NAME')) v(kind, header))
SELECT k.file_name, k.kind, count(*) AS lines,
       count(*) FILTER (WHERE line = '') AS blank_lines,
       count(*) FILTER (WHERE line_no <> 1 AND line <> '') AS data_lines,
       coalesce(bool_or(line_no = 1 AND regexp_replace(line, '^\ufeff', '') = h.header), false)
         AS header_ok,
       count(*) FILTER (WHERE line_no <> 1 AND line <> ''
                        AND length(regexp_replace(regexp_replace(line, '"[^"]*("|$)', '', 'g'), '[^,]', '', 'g'))
                            <> length(regexp_replace(h.header, '[^,]', '', 'g'))) AS bad_field_lines
FROM k LEFT JOIN h ON k.kind = h.kind
GROUP BY k.file_name, k.kind
"""
