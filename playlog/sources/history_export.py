"""Account history export files: a JSON array of flat records per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.sources.tables import spread_objects

from playlog.functions import record_text
from playlog.schemas import EXPORT_RECORDS

#: Files directly inside a listener's ``history/l<id>/`` folder, named ``*.json``.
EXPORT_FILE_PATTERN = r"^history/l[0-9]+/[^/]+\.json$"


def history_export_files(files: DataFrame) -> DataFrame:
    """The export files a history load reads; nested copies and other names are skipped."""
    return files.where(F.col("file_name").rlike(EXPORT_FILE_PATTERN))


#: A number as the value of a field.  A quote inside a string has a backslash before it, so none matches in there.
_NUMBER_FIELD = r'(?<!\\)("\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
#: Put before the text of a number that is parsed as a string, to keep its digits as written.
_NUMBER_MARK = "\0number "


def parse_history_files(files: DataFrame, marked_numbers: bool = False) -> DataFrame:
    """One row per read file with ``records``, an array of open records.

    Each record maps every key present to its JSON value (a variant), so a key
    that is absent stays apart from a key holding null, and a boolean stays
    apart from the text "true".  ``readable`` is false, and
    ``records`` NULL, when the body is not a JSON array.  With ``marked_numbers``
    a number becomes a string: a mark and its text in the file.
    """
    body = F.col("body")
    if marked_numbers:
        body = F.regexp_replace(body, _NUMBER_FIELD, r'$1"\\u0000number $2"')
    records = F.when(F.ltrim(body, F.lit(" \t\r\n")).startswith("["), F.from_json(body, EXPORT_RECORDS))
    return (spread_objects(history_export_files(files), "file_name")
            .select("file_name", "listener_id", "last_modified", records.alias("records"))
            .withColumn("readable", F.col("records").isNotNull()))


def read_history_export(files: DataFrame) -> DataFrame:
    """One row per record of each readable file: ``file_name, pos, listener_id, record``.

    ``record`` maps every key present to its value as text: a string as its
    text, a number or boolean as its JSON text (``1.50`` stays ``1.50``), a null as NULL.
    """
    return (parse_history_files(files, marked_numbers=True)
            .select("file_name", "listener_id", F.posexplode("records").alias("pos", "record"))
            .select("file_name", F.col("pos").cast("int").alias("pos"), "listener_id",
                    F.transform_values(record_text(F.col("record")), lambda _, v: F.regexp_replace(v, f"^{_NUMBER_MARK}", "")).alias("record")))
