"""Shared steps of the spreadsheet import jobs: the cell table and its split."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.text import name_key
from storeflow.operators.numbering import last_document_number
from storeflow.sources import sinks, workbooks
from storeflow.sources.tables import Tables


#: The table in which import runs keep what they add to each master.
MASTER_ADDITIONS = {"product_master": "products", "category_master": "parent_categories", "supplier_master": "suppliers"}


class FormsRun:
    """Upload cells of one folder of tables, split by layout once per run.

    ``cells`` defaults to the ``form_cells`` table; the import jobs accept
    cells decoded from workbooks instead (``workbooks.read_workbooks``).
    Files in ``done`` (``file_path``) are left out; new numbers continue above
    those in ``taken`` (``trans_num``) as well as the ERP's. ``store`` writes the
    split forms once, for imports whose many checks all read them.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, cells: DataFrame | None = None,
                 done: DataFrame | None = None, taken: DataFrame | None = None, store: bool = False):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self._cells, self._done, self._taken, self._store = cells, done, taken, store

    @cached_property
    def cells(self) -> DataFrame:
        cells = self._cells if self._cells is not None else self.t.form_cells
        return cells if self._done is None else cells.join(self._done.distinct(), "file_path", "left_anti")

    @cached_property
    def split(self) -> DataFrame:
        """The forms split by the layout of their folder."""
        split = workbooks.sheet_split(self.cells)
        return sinks.cut_lineage(self.spark, split, "sheet-split") if self._store else split

    @cached_property
    def files(self) -> DataFrame:
        return workbooks.form_files(self.cells)

    @cached_property
    def last_numbers(self) -> DataFrame:
        numbers = self.t.erp_docs.select("trans_num")
        return last_document_number(numbers if self._taken is None else numbers.union(self._taken))

    def extend_masters(self, target: str, run_id: str) -> None:
        """Count what earlier runs into ``target`` added to the masters as known."""
        for table, name in MASTER_ADDITIONS.items():
            self.extend_master(table, sinks.earlier_rows(self.spark, target, name, run_id))

    def extend_master(self, table: str, rows: DataFrame | None) -> None:
        if rows is not None:
            setattr(self.t, table, getattr(self.t, table).unionByName(rows, allowMissingColumns=True))

    def lines(self, folder: str) -> DataFrame:
        return self.split.filter((F.col("folder") == folder) & (F.col("section") == "line"))

    def headers(self, folder: str) -> DataFrame:
        return self.split.filter((F.col("folder") == folder) & (F.col("section") == "header"))


def cells_from_workbooks(spark: SparkSession, upload_dir: str | None, folder: str, root: str, run_id: str,
                         tables_dir: str | None = None, submitted_by: str | None = None) -> DataFrame | None:
    """Cells of the workbooks uploaded to ``upload_dir`` for one form folder,
    shaped like the ``form_cells`` table; files that do not decode are
    written to the workbook rejects. None without a folder.

    ``submitted_by`` is the login of who uploaded them. Their branch is looked
    up in ``app_users`` ignoring case; of several users the first counts.
    """
    if upload_dir is None:
        return None
    branch = None
    if submitted_by is not None:
        users = Tables(spark, tables_dir).app_users
        branch = users.filter(name_key("user_name") == name_key(F.lit(submitted_by))) \
            .agg(F.min_by("branch_id", "user_id")).first()[0]
    cells, rejects = workbooks.workbook_cells(spark, upload_dir)
    sinks.write_rejects(rejects.withColumn("run_id", F.lit(run_id)), f"{root}/rejects/workbooks")
    return cells.select(F.col("file").alias("file_path"), F.lit(folder).alias("folder"),
                        F.lit(submitted_by).cast("string").alias("submitted_by"),
                        F.lit(branch).cast("long").alias("submitter_branch_id"),
                        F.lit(None).cast("timestamp_ntz").alias("uploaded_at"),
                        "sheet_row", "sheet_col", F.lit(None).cast("string").alias("cell_type"), "value")
