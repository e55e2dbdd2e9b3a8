"""Readers and writers for the files the shop exchanges.

- CSV exports of the shop tables, with blanks around header names and
  numbers spelled as decimals (``15.0``).
- Tab-separated transaction files: one basket of item names per line, any
  width, with CSV quoting.
- The segment export, ``user_id,cluster`` lines where a later line wins.
- Mined relations as JSON lines, pair rules as a fixed-decimal TSV, and
  table rows as JSON records without null fields.

Readers never infer types: text is read as text and cast by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import fixed_decimals
from shelfwise.operators.segments import read_user_segments
from shelfwise.tables import distinct_lines

RELATIONS_SCHEMA = T.StructType(
    [
        T.StructField("items", T.ArrayType(T.LongType())),
        T.StructField("support", T.DoubleType()),
        T.StructField(
            "ordered_statistics",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("items_base", T.ArrayType(T.LongType())),
                        T.StructField("items_add", T.ArrayType(T.LongType())),
                        T.StructField("confidence", T.DoubleType()),
                        T.StructField("lift", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)


# ---------------------------------------------------------------- CSV tables


def _cast_text(text, target: T.DataType):
    """Cast CSV text to ``target``; integers may be spelled as ``15.0``."""
    trimmed = F.trim(text)
    blank = trimmed.isNull() | (trimmed == "")
    if isinstance(target, (T.IntegerType, T.LongType, T.ShortType)):
        direct = trimmed.try_cast(target)
        via_decimal = trimmed.try_cast("decimal(38,9)")
        whole = F.when(via_decimal == F.floor(via_decimal), via_decimal.try_cast(target))
        value = F.coalesce(direct, whole)
    elif isinstance(target, T.BooleanType):
        value = F.when(trimmed.isin("1", "true", "True", "TRUE", "t"), F.lit(True)).when(
            trimmed.isin("0", "false", "False", "FALSE", "f"), F.lit(False)
        )
    elif isinstance(target, T.StringType):
        return F.when(text.isNull() | (text == ""), F.lit(None).cast("string")).otherwise(text)
    else:
        value = trimmed.try_cast(target)
    return F.when(blank, F.lit(None).cast(target)).otherwise(value)


def read_retail_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a header into ``schema``, matching columns by name.

    Header names are stripped of surrounding blanks. Every field is read as
    text (quoted fields may hold commas and doubled quotes) and cast to the
    target type by name; an empty field is NULL, and an integer column
    accepts decimals with no fraction such as ``15.0``.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=False)
    renamed = raw.toDF(*[c.strip() for c in raw.columns])
    return renamed.select(*[_cast_text(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- transactions

# One field of a tab-separated line: a quoted field (doubled quotes inside),
# or a run of non-tab characters; each field starts the line or follows a tab.
# The possessive repeats never step back, so a field can be of any width.
_FIELD = r'(?:^|(?<=\t))("(?:[^"]++|"")*+"|[^\t]*+)'


def parse_transactions(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line into its tab-separated fields as ``items``.

    A field that starts with a double quote runs to the matching closing
    quote and may hold tabs; a doubled quote inside stands for one quote and
    the enclosing quotes are removed. A blank line gives ``['']``, a
    trailing tab an empty last item; repeated items stay. Parsing is a Java
    regular expression, so it runs inside the JVM.
    """
    fields = F.regexp_extract_all(F.col(line_col), F.lit(_FIELD), 1)
    unquoted = F.transform(
        fields,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return lines.withColumn("items", unquoted)


def read_transactions(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read transaction text files: ``(line_no, items)``, one row per line.

    ``line_no`` increases in file order (it is not dense across files).
    """
    text = spark.read.text(paths).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
    return parse_transactions(text).select("line_no", "items")


# ---------------------------------------------------------------- segment export


def read_user_segments_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``user_id,cluster`` export file; the later line wins for a user."""
    text = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
    parts = text.select(
        "line_no",
        F.split("line", ",").getItem(0).alias("user_id"),
        F.split("line", ",").getItem(1).alias("cluster"),
    )
    return read_user_segments(parts)


def write_user_segments_file(user_segments: DataFrame, path: str) -> None:
    """Write ``user_id,cluster`` CSV files with a header, for the shop to load."""
    user_segments.select("user_id", "cluster").write.mode("errorifexists").csv(path, header=True)


# ---------------------------------------------------------------- relations and rules


def write_relations_json(relations: DataFrame, path: str) -> None:
    """One JSON object per relation and line: items, support, ordered_statistics.

    Sets are written as sorted lists of numbers; non-ASCII text is kept.
    """
    relations.select("items", "support", "ordered_statistics").write.mode("errorifexists").json(path)


def read_relations_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RELATIONS_SCHEMA).json(path)


def pair_rules(rules: DataFrame) -> DataFrame:
    """One-item to one-item rules as ``base, add`` and 8-decimal text numbers."""
    pairs = rules.where((F.size("antecedent") == 1) & (F.size("consequent") == 1))
    return pairs.select(
        F.col("antecedent")[0].alias("base"),
        F.col("consequent")[0].alias("add"),
        fixed_decimals("support").alias("support"),
        fixed_decimals("confidence").alias("confidence"),
        fixed_decimals("lift").alias("lift"),
    )


def write_pair_rules_tsv(rules: DataFrame, path: str) -> None:
    """Write the pair rules as one headerless tab-separated file.

    Pair rules are bounded by the square of the number of frequent items,
    not by the number of baskets, so one output file is safe.
    """
    pair_rules(rules).repartition(1).write.mode("errorifexists").csv(path, sep="\t", header=False, quote="")


def read_pair_rules_tsv(spark: SparkSession, path: str) -> DataFrame:
    schema = "base bigint, add bigint, support string, confidence string, lift string"
    return spark.read.csv(path, sep="\t", header=False, schema=schema)


# ---------------------------------------------------------------- records


def clean_nested_json(text) -> "F.Column":
    """JSON text with, in a list, non-objects and null fields left out.

    ``[{"a":1,"b":null},3]`` becomes ``[{"a":1}]``; a value that is not a
    list (``{"a":null}``) is left as it is, and so are objects nested deeper.
    Values keep their JSON types (they pass through Spark's variant type).
    """
    items = F.from_json(text, "array<string>")
    objects = F.filter(items, lambda e: F.ltrim(e).startswith("{"))
    cleaned = F.transform(
        objects,
        lambda e: F.map_filter(F.from_json(e, "map<string,variant>"), lambda k, v: ~F.is_variant_null(v)),
    )
    return F.when(F.ltrim(text).startswith("["), F.to_json(cleaned)).otherwise(text)


def json_records(
    df: DataFrame,
    key: str,
    drop_nulls: bool = True,
    date_format: str = "yyyy-MM-dd",
    nested: tuple[str, ...] = (),
) -> DataFrame:
    """``(key, record)``: each row as a JSON object.

    With ``drop_nulls`` a NULL (or NaN) value leaves its field out, so no
    field is ever null. Dates are written with ``date_format``. Columns
    named in ``nested`` hold JSON text and are inlined as JSON, cleaned as
    :func:`clean_nested_json` describes.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        elif isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, date_format)
        if f.name in nested:
            c = F.try_parse_json(clean_nested_json(c))
        cols.append(c.alias(f.name))
    options = {"ignoreNullFields": "true" if drop_nulls else "false"}
    return df.select(F.col(key), F.to_json(F.struct(*cols), options).alias("record"))


def order_records(orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """``(order_id, record)``: each order as a JSON object with its ``lines`` as a list.

    Lines come in cart order, with the product's name if the catalog has it;
    exact copies count once. An order without lines has an empty list. No
    value is ever null: its field is left out.
    """
    names = F.broadcast(products.select("product_id", "product_name"))
    line = F.struct("add_to_cart_order", "product_id", "reordered", "eval_set", "product_name")
    lines = distinct_lines(order_lines).join(names, "product_id", "left")
    lines = lines.groupBy("order_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    nested = orders.join(lines, "order_id", "left").withColumn("lines", F.coalesce("lines", F.array()))
    return json_records(nested, "order_id")


def write_json_records(records: DataFrame, path: str) -> None:
    """Write the records as JSON lines (one object per line), gzipped."""
    records.select("record").write.mode("errorifexists").option("compression", "gzip").text(path)
