"""Stored tables kept current by landed release files, each applied once.

Layout under a table's root (shared storage):

    builds/<build_id>/changes              what this build's release files contribute
    builds/<build_id>/rows/part_year=Y     current rows of the years that this build rewrote
    builds/<build_id>/years                per year, the build that holds its current rows
    builds/<build_id>/applied_files        release files applied so far
    _published/                            one small JSON record per finished build

An update reads the new release files and the stored rows of the years that they
touch, and leaves all other years where they are. Most quotes are a few months
older than their release, so an update costs about one or two years of the table
however long its history is. A stop before the record is written leaves the table
as it was, and the rerun applies the same files again from there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestline.plans.build import Publication, current_publication, new_build, publish, write_table
from harvestline.schemas import PRICES_SCHEMA
from harvestline.sources.price_csv import file_status, scan_prices_csv

_QUOTES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *PRICES_SCHEMA.fields])


@dataclass(frozen=True)
class ReleaseTable:
    """A stored table made of quotes.

    ``summarise`` turns quotes into rows. ``merge`` unites stored and new rows;
    it must give the same result in whatever order releases arrive. Rows are
    stored by the year of their column ``dated``.
    """

    root: str
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    dated: str

    def _year(self) -> Column:
        return F.coalesce(F.year(self.dated), F.lit(0)).alias("part_year")

    def _stored(self, spark: SparkSession, parts: dict[int, str]) -> DataFrame:
        """Current rows of the given years, each with the build that holds it."""
        if not parts:
            return self.merge(self.summarise(spark.createDataFrame([], _QUOTES_SCHEMA)))
        return spark.read.parquet(*[f"{Publication(self.root, build).table('rows')}/part_year={year}" for year, build in sorted(parts.items())])

    def _years(self, spark: SparkSession, pub: Publication | None) -> dict[int, str]:
        """One entry per calendar year with quotes."""
        return {} if pub is None else {r["part_year"]: r["build_id"] for r in spark.read.parquet(pub.table("years")).toLocalIterator()}

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as last published; empty before the first update."""
        return self._stored(spark, self._years(spark, current_publication(spark, self.root, "years")))

    def update(self, spark: SparkSession, release_lines: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Apply the release files not applied yet and return the table.

        ``history`` holds quotes from before the releases; only the first update reads it.
        A rejected file is not recorded, so it may land again, corrected.
        """
        pub = current_publication(spark, self.root, "years")
        fresh = release_lines
        if pub is not None:
            applied = spark.read.parquet(pub.table("applied_files"))
            fresh = release_lines.join(applied, "file_name", "left_anti")
        files = file_status(fresh).where("accepted").select("file_name")
        if pub is not None and files.isEmpty():
            return self.read(spark)
        nxt = new_build(self.root)
        write_table(spark, files if pub is None else applied.unionByName(files), nxt.table("applied_files"))
        changes = self.summarise(scan_prices_csv(fresh))
        if pub is None and history is not None:
            changes = changes.unionByName(self.summarise(history))
        changes = write_table(spark, changes, nxt.table("changes"))
        years = self._years(spark, pub)
        touched = {r["part_year"] for r in changes.select(self._year()).distinct().toLocalIterator()}
        before = {year: build for year, build in years.items() if year in touched}
        rows = changes
        if before:
            rows = self._stored(spark, before).select(*changes.columns).unionByName(changes)
        self.merge(rows).withColumn("part_year", self._year()).write.partitionBy("part_year").parquet(nxt.table("rows"))
        years |= dict.fromkeys(touched, nxt.build_id)
        write_table(spark, spark.createDataFrame(list(years.items()), "part_year int, build_id string").coalesce(1), nxt.table("years"))
        publish(spark, nxt)
        return self.read(spark)
