"""Headerless CSV for a database's bulk loader, such as PostgreSQL's `COPY ... WITH CSV`."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, count_if

from airlattice import storage
from airlattice.functions.names import column
from airlattice.functions.text import format_csv_field
from airlattice.session import CODEGEN_SETTINGS, unless_set
from airlattice.sources.csv_records import read_stored_files
from airlattice.sources.database import quoted
from airlattice.sources.files import list_files
from airlattice.workspace import locate

COLUMN_LIST_FILE = "columns.txt"
RECORDS_FOLDER = "records"


def write_bulk_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write a new export: first `records/part-*`, then the loader's column list `columns.txt`.

    Returns the records read back from the written files, in a single `line` column.
    """
    spark = df.sparkSession
    records_path = f"{folder}/{RECORDS_FOLDER}"
    line = concat_ws(
        ",",
        *(format_csv_field(column(field.name), field.dataType) for field in df.schema),
    )
    observation = Observation()
    lines = df.select(line.alias("line")).observe(
        observation, count_if(col("line").contains("\n")).alias("broken")
    )
    with unless_set(spark, CODEGEN_SETTINGS):
        lines.write.text(records_path)
    with storage.AtomicFileWriter(locate(spark, folder)) as writer, writer.create(
        COLUMN_LIST_FILE
    ) as columns_file:
        columns_file.write((", ".join(map(quoted, df.columns)) + "\n").encode())

    if observation.get.get("broken"):
        part_files = list_files(spark, records_path).where(
            col("file_path").startswith("part-") & (col("size") > 0)
        )
        return read_stored_files(part_files, keep=[]).select(col("raw").alias("line"))
    return spark.read.text(records_path, lineSep="\n").toDF("line")
