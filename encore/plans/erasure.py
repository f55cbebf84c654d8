"""Erasure of users from every stored table, as a request to be forgotten asks for.

New versions of the tables that hold the users are written first, and only when all of them are
complete do they take the old ones' places. A stop before that changes nothing; a stop in between is
ended by the next run. Tables without a row of the users are not rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.plans.warehouse import LOAD_ERRORS_TABLE, Warehouse
from encore.schemas import SONGPLAY, STAGING_EVENTS, TIME, USERS


def _times_left(time: DataFrame, erased: DataFrame) -> DataFrame:
    """``time`` less one row for each erased play."""
    gone = erased.groupBy("start_time").agg(F.count("*").alias("_gone"))
    order = Window.partitionBy("start_time").orderBy(F.lit(1))
    touched = (time.join(gone, "start_time").withColumn("_nth", F.row_number().over(order))
               .where(F.col("_nth") > F.col("_gone")).select(*time.columns))
    return time.join(gone, "start_time", "left_anti").select(*time.columns).unionByName(touched)


def erase_users(wh: Warehouse, user_ids: Sequence[str]) -> DataFrame:
    """Remove the users' events, plays and attributes, one time row for each of their plays, and
    the rejected lines that name one of them in double quotes. Ids are compared exactly. Returns
    table_name, rows_removed and rows_kept; a repeated run removes nothing."""
    wh.finish_replacing()

    def listed(column: str) -> Column:
        return F.coalesce(F.col(column).isin(*user_ids), F.lit(False))

    named = F.lit(False)
    for user in user_ids:
        named |= F.coalesce(F.col("raw_line").contains(f'"{user}"'), F.lit(False))
    marks = {STAGING_EVENTS.name: listed("userId"), SONGPLAY.name: listed("user_id"),
             USERS.name: listed("user_id"), LOAD_ERRORS_TABLE: named}
    before = {name: wh.table(name).count() for name in (*marks, TIME.name)}
    written = {}
    for spec in (STAGING_EVENTS, SONGPLAY, USERS):
        table = wh.table(spec.name)
        if not table.where(marks[spec.name]).isEmpty():
            written[spec.name] = wh.write_next(spec, table.where(~marks[spec.name]),
                                               as_stored=True)
    if SONGPLAY.name in written:
        written[TIME.name] = wh.write_next(TIME, _times_left(
            wh.table(TIME.name), wh.table(SONGPLAY.name).where(marks[SONGPLAY.name])))
    rejects = wh.table(LOAD_ERRORS_TABLE)
    if not rejects.where(named).isEmpty():
        written[LOAD_ERRORS_TABLE] = f"{LOAD_ERRORS_TABLE}__next"
        wh.drop_table(written[LOAD_ERRORS_TABLE])
        rejects.where(~named).write.saveAsTable(wh.fq(written[LOAD_ERRORS_TABLE]))
    if written:
        wh.replace_together(written)
    rows = []
    for name, n in before.items():
        kept = wh.table(name).count() if name in written else n
        rows.append((name, n - kept, kept))
    return wh.spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_kept bigint")
