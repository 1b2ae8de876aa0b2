"""Yearly files of ticket records loaded one after another into stored tables, with a log of what each changed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import us_date
from ..operators.fines import with_fine
from ..session import fresh_dir
from ..sources.schemas import SUMMONSES
from ..sources.tables import read_table
from ..sources.upserts import CurrentTable
from . import sqlparts as q

KEY, VERSION = "summons_number", "recorded_at"
LOAD = "issue_day date, tickets long, revenue long, new_tickets long, replaced long, records long"


class TicketTables:
    """A table of current tickets and, in step with it, the tickets and fines of each issue day.

    A load first writes what it will change per issue day, then merges its records.  The same
    commit makes both visible, so a stopped load leaves no trace and is done again, and a finished one is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, fines: DataFrame):
        self.spark, self.path, self.fines = spark, path.rstrip("/"), fines
        self.current = CurrentTable(spark, f"{self.path}/current", KEY, VERSION)

    def _changes(self, records: DataFrame) -> DataFrame:
        """Per issue day: tickets and fines that come and go, new and replaced tickets, and records read."""
        new = self.current.newest([records], records.count())
        row = F.struct(VERSION, *[c for c in records.columns if c not in (KEY, VERSION)])

        def signed(rows: DataFrame, sign: int, first: bool | None) -> DataFrame:
            return rows.select("issue_date", "violation_code", F.lit(sign).alias("sign"), F.lit(first).cast("boolean").alias("first"))

        held = self.current.replaced_by(records)
        if held is None:
            changed = signed(new, 1, True)
        else:
            keys, stored = held
            pairs = new.join(keys, KEY, "left_semi").select(KEY, row.alias("new")).join(stored.select(KEY, row.alias("old")), KEY)
            taken = pairs.where(F.col("new") > F.col("old"))
            changed = signed(new.join(keys, KEY, "left_anti"), 1, True).unionByName(
                signed(taken.select("new.*"), 1, False)).unionByName(signed(taken.select("old.*"), -1, None))
        moved = with_fine(changed, self.fines).groupBy(us_date("issue_date").alias("issue_day")).agg(
            F.sum("sign").alias("tickets"), F.sum(F.col("sign") * F.col("fine")).alias("revenue"),
            F.count_if("first").alias("new_tickets"), F.count_if(~F.col("first")).alias("replaced"),
            F.lit(0).cast("long").alias("records"))
        none = [F.lit(0).cast("long").alias(c) for c in ("tickets", "revenue", "new_tickets", "replaced")]
        return moved.unionByName(records.agg(F.count("*").alias("records")).select(
            F.lit(None).cast("date").alias("issue_day"), *none, "records"))

    def load(self, records: DataFrame, name: str) -> None:
        """Load a file's records.  Loading a file of the same name again changes nothing."""
        if name in self.current.merged():
            return
        folder = f"load-{uuid.uuid4().hex}"
        self._changes(records).write.parquet(f"{self.path}/{folder}")
        self.current.merge(records, name, folder)

    def _loads(self) -> DataFrame:
        """The changes of all loads, with each load's name and its place."""
        loads = self.spark.createDataFrame([], f"{LOAD}, load string, place int")
        for place, (name, folder) in enumerate(self.current.merged().items()):
            loads = loads.unionByName(self.spark.read.schema(LOAD).parquet(f"{self.path}/{folder}").select(
                "*", F.lit(name).alias("load"), F.lit(place).alias("place")))
        return loads

    def days(self) -> DataFrame:
        """Current tickets and their fines per issue day; those without a readable day have a null day."""
        return (self._loads().groupBy("issue_day").agg(F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"))
                .where("tickets > 0"))

    def log(self) -> DataFrame:
        """One row per load: what it read, added, replaced and changed, and the table's size and fines after it."""
        per_load = self._loads().groupBy("load", "place").agg(
            *[F.sum(c).alias(c) for c in ("records", "new_tickets", "replaced", "revenue")],
            F.count_if(F.col("issue_day").isNotNull() & (F.col("tickets") != 0)).alias("changed_days"))
        so_far = Window.orderBy("place")  # one row per load
        return per_load.select("load", "records", "new_tickets", "replaced", "changed_days",
                               F.sum("new_tickets").over(so_far).alias("current_tickets"),
                               F.sum("revenue").over(so_far).alias("revenue"))


def refresh_ticket_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load each fiscal year's records into stored tables, oldest year first, and return the log."""
    records = read_table(spark, base_dir, "summonses").select(*SUMMONSES.fieldNames())
    tables = TicketTables(spark, fresh_dir(spark, "ticket-tables"), read_table(spark, base_dir, "fines"))
    for year in sorted(r[0] for r in records.select("fiscal_year").distinct().collect()):
        tables.load(records.where(F.col("fiscal_year") == year), str(year))
    return tables.log().select(F.col("load").cast("int").alias("fiscal_year"), "records", "new_tickets", "replaced",
                               "changed_days", "current_tickets", "revenue")


_OTHERS = [c for c in q.SUMMONS_COLUMNS if c != "summons_number"]
_DIFFER = " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in _OTHERS)
REFRESH_TICKET_TABLES_SQL = f"""
WITH years AS (SELECT DISTINCT fiscal_year AS y FROM summonses),
stored AS (
  SELECT * FROM (SELECT y, s.*, {q.us_date("s.issue_date")} AS day,
      row_number() OVER (PARTITION BY y, summons_number ORDER BY recorded_at DESC, {q._TIEBREAK}) AS _rn
    FROM years JOIN summonses s ON s.fiscal_year <= y) WHERE _rn = 1),
steps AS (SELECT y, lag(y) OVER (ORDER BY y) AS before FROM years),
compared AS (
  SELECT s.y, count(*) FILTER (WHERE o.summons_number IS NULL) AS new_tickets,
    count(*) FILTER (WHERE o.summons_number IS NOT NULL AND ({_DIFFER})) AS replaced, count(*) AS current_tickets,
    sum(coalesce(f.fine_other_streets, 0))::BIGINT AS revenue
  FROM steps s JOIN stored n ON n.y = s.y LEFT JOIN stored o ON o.y = s.before AND o.summons_number = n.summons_number
  LEFT JOIN fines f ON f.violation_code = n.violation_code GROUP BY s.y),
days AS (SELECT y, day, count(*) AS n FROM stored WHERE day IS NOT NULL GROUP BY y, day),
changed AS (
  SELECT s.y, count(*) AS changed_days FROM steps s JOIN days d ON d.y = s.y
  LEFT JOIN days o ON o.y = s.before AND o.day = d.day WHERE d.n <> coalesce(o.n, 0) GROUP BY s.y),
vanished AS (
  SELECT s.y, count(*) AS gone FROM steps s JOIN days o ON o.y = s.before
  WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.y = s.y AND d.day = o.day) GROUP BY s.y)
SELECT y AS fiscal_year, (SELECT count(*) FROM summonses WHERE fiscal_year = y) AS records, new_tickets, replaced,
  coalesce(changed_days, 0) + coalesce(gone, 0) AS changed_days, current_tickets, revenue
FROM compared LEFT JOIN changed USING (y) LEFT JOIN vanished USING (y)"""
