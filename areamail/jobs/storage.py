"""Jobs that save tables to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areamail.session import work_dir
from areamail.sources import catalog
from areamail.sources.tables import read_table


def table_overwrite(spark: SparkSession, tables_dir: str, name: str = "areamail_plan_pbp") -> DataFrame:
    """Saves the plan table as a catalog table (twice, replacing itself) and returns the table.

    The table's files go to a fresh folder of this run under the shared checkpoint folder.
    """
    plans = read_table(spark, tables_dir, "plan_pbp")
    location = f"{work_dir(spark, 'table-overwrite')}/{name}"
    catalog.drop_table(spark, name)
    catalog.table_overwrite(plans, name, location)
    return catalog.table_overwrite(plans, name, location)


TABLE_OVERWRITE_SQL = "SELECT * FROM plan_pbp"


def staged_publish(spark: SparkSession, tables_dir: str, target: str = "areamail_member_status") -> DataFrame:
    """Publishes the status table to a catalog target through a checked work table."""
    return catalog.staged_publish(read_table(spark, tables_dir, "member_status"), target,
                                  location=work_dir(spark, "staged-publish"))


STAGED_PUBLISH_SQL = "SELECT * FROM member_status"
