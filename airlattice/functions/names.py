"""Column expressions that build names and paths for archives, published graphs and airports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    right,
    url_encode,
    when,
)

from airlattice.storage import MAX_FILE_NAME_BYTES

# Characters that are invalid in file names, mapped to their percent-encodings.
_ENCODED_IN_FILE_NAMES = {"/": "%2F", "\\": "%5C", "\0": "%00"}


def year_folder(year: Column) -> Column:
    """Return the directory for a year's archives and extracted files, relative to the root."""
    return concat(lit("data/"), year.cast("string"))


def period_stem(prefix: str, year: Column, quarter: Column) -> Column:
    """Return the file name stem for a period: `<prefix>_<year>_<quarter>`."""
    return concat_ws("_", lit(prefix), year, quarter)


def extracted_csv_name(archive_name: Column) -> Column:
    """Return the name of the CSV file that an archive is expected to contain."""
    return regexp_replace(archive_name, r"\.zip\z", ".csv")


def graph_name(*parts: Column | str, extension: str) -> Column:
    """Join the parts with underscores and append the extension, e.g. `2019_Acme Air_120_4000_miles.text`."""
    return concat(concat_ws("_", *parts), lit(f".{extension}"))


def file_name(name: Column) -> Column:
    """Sanitize `name` for use as a file name: percent-encode separators and shorten long names with a digest."""
    for character, encoded in _ENCODED_IN_FILE_NAMES.items():
        name = replace(name, lit(character), lit(encoded))
    shortened = concat_ws("~", left(name, lit(28)), md5(name), right(name, lit(26)))
    return when(octet_length(name) <= MAX_FILE_NAME_BYTES, name).otherwise(shortened)


def partition_path(*keys: str) -> Column:
    """Build a Hive-style partition path from the key columns, e.g. `year=2019/carrier=UA`."""
    segments = [
        concat(lit(f"{key}="), url_encode(col(key).cast("string"))) for key in keys
    ]
    return concat_ws("/", *map(file_name, segments))


def airport_label(name: Column, city: Column) -> Column:
    """Format an airport as `<name>-<city>`, leaving null parts empty."""
    return concat_ws("", name, lit("-"), city)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots, backticks and other special characters."""
    return col("`" + name.replace("`", "``") + "`")
