"""Structured Streaming jobs, run until the input that has arrived is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areamail.jobs import sql_parts as q
from areamail.session import work_dir
from areamail.streaming import receipts


def mail_receipt_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the vendor receipts into one current row per record and returns that table."""
    root = out_dir or work_dir(spark, "mail-receipt-stream")
    query = receipts.start_receipt_stream(spark, f"{tables_dir.rstrip('/')}/mail_receipts.parquet",
                                          f"{root}/changes", f"{root}/checkpoint")
    query.awaitTermination()
    return receipts.current_receipts(spark, f"{root}/changes")


_MAIL_DATE = "mail_date"
MAIL_RECEIPT_STREAM_SQL = f"""
SELECT {q.trim('record_id')} AS record_id,
       min(coalesce(CASE WHEN regexp_full_match({_MAIL_DATE}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                         THEN try_strptime({_MAIL_DATE}, '%Y-%m-%d')::DATE END,
                    CASE WHEN regexp_full_match({_MAIL_DATE}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                         THEN try_strptime({_MAIL_DATE}, '%m/%d/%Y')::DATE END)) AS first_mail_date,
       count(*) AS receipts, max(received_at) AS last_received_at
FROM mail_receipts GROUP BY 1
"""
