"""Readers for delimited files: raw station weather files and headed feature files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructType

from gridsight.functions.parsing import comma_to_point

# Station file headers of the columns used, and the names they take.
STATION_HEADERS = {
    "Data": "DATA_REFERENCIA",
    "Hora UTC": "hora_utc",
    "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)": "precipitacao_mm",
    "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)": "temp_c",
    "UMIDADE RELATIVA DO AR, HORARIA (%)": "umidade_relativa",
    "VENTO, VELOCIDADE HORARIA (m/s)": "vento_velocidade_ms",
}
DAY_PATTERN = r"^\d{4}[/-]\d{1,2}[/-]\d{1,2}$"


def read_station_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows of every ``.csv`` / ``.CSV`` station file under ``folder`` (recursively).

    Files are Latin-1, ``;``-separated, with decimal commas, a preamble of
    ``KEY:;value`` lines and then a header. Every line is read as text fields;
    each file's header line is found by its content (first field ``Data``),
    its column positions travel to that file's data lines by a join on the
    file path, and data lines are those whose first field is a day. No row
    order is relied on.
    """
    lines = (
        spark.read.schema("line string")
        .option("sep", "\u0001")
        .option("quote", "")
        .option("encoding", "ISO-8859-1")
        .option("header", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.{csv,CSV}")
        .csv(folder)
        .select("line", F.col("_metadata.file_path").alias("_path"), F.url_decode(F.col("_metadata.file_name")).alias("file_name"))
    )
    # Separators inside quotes belong to their field; a line may have any number of fields.
    fields = F.split("line", r';(?=(?:[^"]*"[^"]*")*[^"]*$)')
    cells = F.transform(fields, lambda c: F.regexp_replace(F.trim(c), r'^"|"$', ""))
    lines = lines.withColumn("_cells", cells).withColumn("_c0", F.get("_cells", F.lit(0)))
    headers = lines.filter(F.trim("_c0") == "Data").select(
        "_path", *[F.array_position(F.transform("_cells", lambda c: F.trim(c)), h).alias(f"_pos_{i}")
                   for i, h in enumerate(STATION_HEADERS)]
    )
    data = lines.filter(F.trim("_c0").rlike(DAY_PATTERN)).select("_path", "file_name", "_cells")
    # One header row per file: a small table next to the data lines.
    joined = data.join(headers, ["_path"])

    def field(i: int):
        pos = F.col(f"_pos_{i}")
        value = F.when(pos > 0, F.get("_cells", pos.cast("int") - 1))
        return F.when(F.trim(value) != "", F.trim(value))

    day = field(0)
    numbers = [
        comma_to_point(field(i)).try_cast(DoubleType()).alias(name)
        for i, name in enumerate(STATION_HEADERS.values()) if i >= 2
    ]
    return joined.select(
        "file_name",
        F.coalesce(F.try_to_date(day, "yyyy/M/d"), F.try_to_date(day, "yyyy-M-d")).alias("DATA_REFERENCIA"),
        field(1).alias("hora_utc"),
        *numbers,
    )


def read_feature_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed comma-separated file read with a declared schema, matching columns by header name.

    Every field is read as text (nothing is inferred) and cast to its declared
    type; declared columns missing from the file are NULL, extra columns are
    ignored.
    """
    text = spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8").csv(path)
    present = set(text.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.dataType.simpleString() == "date":
            cols.append(F.try_to_date(F.col(f"`{f.name}`"), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
    return text.select(*cols)


def feature_file_schema(features: Sequence[str]) -> StructType:
    """Day, integer label and the features as doubles."""
    schema = StructType().add("DATA_REFERENCIA", DateType()).add("label", IntegerType())
    for f in features:
        schema = schema.add(f, DoubleType())
    return schema
