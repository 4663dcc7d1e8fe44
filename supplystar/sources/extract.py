"""Parsing raw CSV extracts delivered as numbered lines.

Input rows are ``(file_name, line_number, line)``: each file's physical
lines. Records follow RFC 4180: quoted fields may hold commas, doubled
quotes and line breaks, so one record can span several lines. Each file has
its own header, and files may order their columns differently.

The parse is distributed end to end:

* A quote opens a field only at the field's start. Each line therefore turns
  the state before it (inside or outside quotes) into the state after it, and
  a line continues the previous record when the state before it is "inside".
  The states are chained in two levels (per block of lines, then within a
  block), so no file is ever ordered inside a single task.
* Lines are grouped into records by the line number that starts them, fields
  are split on commas outside quotes, and values are mapped to columns by
  the file's header.
* Values are converted with the same rules as staging retyping. A record
  with the wrong number of fields or a value that does not convert goes to
  quarantine with its reason instead of failing the batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplystar.functions import casts
from supplystar.operators.ordering import checkpoint_folder
from supplystar.sources.tables import spread
from supplystar.plans.staging import STAGING_SCHEMA

# Unquoted field texts that mean NULL.
NULL_TOKENS = ["", "NA", "N/A", "null", "NaN", "#N/A"]

BYTE_ORDER_MARK = "\ufeff"
LINES_PER_BLOCK = 100_000
# One field per match, each preceded by a comma (one is put before the
# record): a quoted field with doubled quotes inside, or text that doesn't
# start with a quote. Loops are possessive, so a field may have any length.
CLOSED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf',({CLOSED}(?=,|\z)|(?!")[^,]*+)'
# A line, read from outside quotes, that ends inside a quoted field.
ENDS_OPEN = rf'\A(?:,(?:{CLOSED}[^,]*+|(?!")[^,]*+))*+,"[^"]*+(?:""[^"]*+)*+\z'
# The rest of a quoted field that an earlier line opened.
CLOSES = r'\A[^"]*+(?:""[^"]*+)*+"'
WHOLE = r"^-?\d+$"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)


def _open_after(line: Column) -> Column:
    """Whether a line read from outside quotes ends inside them."""
    return F.concat(F.lit(","), line).rlike(ENDS_OPEN)


def assemble_records(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Group physical lines into records: (source_file, source_line, record).

    ``source_line`` is the record's first line; a record's lines are joined
    with line breaks in line order. Every line belongs to one record.
    """
    outside = _open_after(F.col("line"))
    rest = F.concat(F.lit("x"), F.regexp_replace("line", CLOSES, ""))
    inside = ~F.col("line").rlike(CLOSES) | _open_after(rest)
    base = (
        lines.select("file_name", "line_number", "line")
        .distinct()
        .withColumn(
            "line",
            F.when(F.col("line_number") == 1, F.regexp_replace("line", f"^{BYTE_ORDER_MARK}", "")).otherwise(
                F.coalesce("line", F.lit(""))
            ),
        )
        .withColumn("__outside", outside)
        .withColumn("__inside", inside)
        .withColumn("__block", F.floor(F.col("line_number") / F.lit(lines_per_block)))
    )
    # A line either swaps the state, keeps it, or sets it whatever it was. The
    # state after some lines is what the last setting line left, swapped as
    # often as lines after it say; swaps are counted from the block's start.
    swaps = (F.col("__outside") & ~F.col("__inside")).cast("int")
    upto = Window.partitionBy("file_name", "__block").orderBy("line_number")
    counted = base.withColumn("__swaps", F.sum(swaps).over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sets = F.when(
        F.col("__outside") == F.col("__inside"),
        F.struct("line_number", ((F.col("__outside").cast("int") + F.col("__swaps")) % 2).alias("state")),
    )
    counted = counted.withColumn("__set", sets)
    # one row per block: its swaps, and its last setting line
    per_block = counted.groupBy("file_name", "__block").agg(F.max("__swaps").alias("n"), F.max("__set").alias("last"))
    by_block = Window.partitionBy("file_name").orderBy("__block")
    upto_block = by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    totals = per_block.withColumn("total", F.sum("n").over(upto_block))
    left = F.when(
        F.col("last").isNotNull(), F.struct("__block", ((F.col("last.state") + F.col("total") - F.col("n")) % 2).alias("state"))
    )
    totals = totals.withColumn("left", left)
    before = totals.select(
        "file_name",
        "__block",
        (
            (F.coalesce(F.max("left").over(earlier)["state"], F.lit(0)) + F.coalesce(F.max("total").over(earlier), F.lit(0))) % 2
        ).alias("__before"),
    )
    preceding = upto.rowsBetween(Window.unboundedPreceding, -1)
    state = F.coalesce(F.max("__set").over(preceding)["state"], F.col("__before")) + F.coalesce(
        F.max("__swaps").over(preceding), F.lit(0)
    )
    marked = counted.join(before, ["file_name", "__block"]).select(
        "file_name", "line_number", "line", "__block", (state % 2 == 0).alias("__starts")
    )
    # the record start of each line: the last starting line at or before it, in any block
    last_start_in_block = marked.groupBy("file_name", "__block").agg(
        F.max(F.when(F.col("__starts"), F.col("line_number"))).alias("__last_start")
    )
    start_offsets = last_start_in_block.select(
        "file_name", "__block", F.max("__last_start").over(earlier).alias("__start_before_block")
    )
    running = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_start = marked.join(start_offsets, ["file_name", "__block"], "left").select(
        "file_name",
        "line_number",
        "line",
        F.coalesce(
            F.max(F.when(F.col("__starts"), F.col("line_number"))).over(running), F.col("__start_before_block")
        ).alias("source_line"),
    )
    # lines before the first record start of a file cannot occur: line 1 always starts one
    return with_start.groupBy(F.col("file_name").alias("source_file"), "source_line").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_number", "line"))), lambda s: s["line"]), "\n"
        ).alias("record")
    )


def raw_fields(record: Column) -> Column:
    """The record's fields as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)


def well_formed(record: Column) -> Column:
    """Whether the fields make up the whole record: no text after a closing quote, no open quote."""
    return F.array_join(raw_fields(record), ",") == record


def split_fields(record: Column) -> Column:
    """Fields of a record: split on commas outside quotes, quotes removed,
    doubled quotes undone, unquoted NULL tokens turned into NULL."""

    def value(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return (
            F.when(field.startswith('"'), inner)
            .when(field.isin(NULL_TOKENS), F.lit(None).cast("string"))
            .otherwise(field)
        )

    return F.transform(raw_fields(record), value)


def _header_names(record: Column) -> Column:
    return F.transform(split_fields(record), lambda f: F.coalesce(f, F.lit("")))


def _convert(text: Column, target: T.DataType) -> Column:
    if isinstance(target, T.StringType):
        return text
    if isinstance(target, T.TimestampNTZType):
        return casts.try_text_timestamp(text)
    if isinstance(target, T.DecimalType):
        return casts.try_decimal(F.trim(text), target.precision, target.scale)
    if isinstance(target, (T.LongType, T.IntegerType, T.ShortType)):
        return F.when(text.rlike(WHOLE), casts.try_whole(text, T.StringType(), target.simpleString()))
    if isinstance(target, T.DoubleType):
        return F.when(text.rlike(NUMBER), text.try_cast("double"))
    return text.try_cast(target)


def parse_extract(lines: DataFrame, schema: T.StructType = STAGING_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Parse extract lines into (typed rows, quarantined records).

    Typed rows carry the staging columns plus ``source_file`` and
    ``source_line``; quarantine rows carry file, first line, reason and the
    record text. The assembled records and the verdicts are checkpointed, so
    each is computed once although two outputs read them.
    """
    checkpoint_folder(lines.sparkSession)
    # records feed both the headers and the bodies: freeze them once
    records = spread(assemble_records(lines).checkpoint())
    names = _header_names(F.col("record"))
    headers = records.where(F.col("source_line") == 1).select(F.col("source_file").alias("__hfile"), names.alias("__header"))
    # Where each column stands in the file's fields; other columns may repeat or have no name.
    headers = headers.select(
        "*",
        F.array(*[F.array_position("__header", F.lit(f.name)) for f in schema.fields]).alias("__places"),
        F.filter(F.array(*[F.lit(f.name) for f in schema.fields]), lambda name: F.size(F.filter("__header", lambda h: h == name)) > 1)
        .alias("__repeated"),
        F.concat_ws(",", *[F.when(~F.array_contains("__header", F.lit(f.name)), F.lit(f.name)) for f in schema.fields]).alias("__missing"),
    )
    body = records.where(F.col("source_line") > 1).select(
        "*", split_fields(F.col("record")).alias("__fields"), well_formed(F.col("record")).alias("__whole")
    )
    body = body.join(headers, F.col("source_file") == F.col("__hfile"), "left")
    fits = (F.size("__fields") == F.size("__header")) & F.col("__whole")
    # raw texts by place, then converted values, each carried as one struct
    # column so the plan stays narrow; every value is looked up and converted
    # once per record
    values = [F.get("__fields", (F.col("__places")[i] - 1).cast("int")).alias(f.name) for i, f in enumerate(schema.fields)]
    raw = body.select(
        "source_file",
        "source_line",
        "record",
        "__header",
        "__repeated",
        "__missing",
        "__whole",
        fits.alias("__fits"),
        F.size("__header").alias("__n_header"),
        F.size("__fields").alias("__n_fields"),
        F.when(fits, F.struct(*values)).alias("__raw"),
    )
    typed = raw.select(
        "*",
        F.struct(*[_convert(F.col(f"__raw.{f.name}"), f.dataType).alias(f.name) for f in schema.fields]).alias("__t"),
    )
    failed = F.concat_ws(
        ",",
        *[
            F.when(F.col(f"__raw.{f.name}").isNotNull() & F.col(f"__t.{f.name}").isNull(), F.lit(f.name))
            for f in schema.fields
        ],
    )
    reason = (
        F.when(F.col("__header").isNull(), F.lit("no header"))
        .when(~F.col("__whole"), F.lit("quotes don't match"))
        .when(
            ~F.col("__fits"),
            F.format_string("expected %d fields, found %d", F.col("__n_header"), F.col("__n_fields")),
        )
        .when(F.size("__repeated") > 0, F.concat(F.lit("repeated column: "), F.array_join("__repeated", ",")))
        .when(F.col("__missing") != "", F.concat(F.lit("missing column: "), F.col("__missing")))
        .when(failed != "", F.concat(F.lit("bad value: "), failed))
    )
    # only a quarantined record keeps its text beside its values
    checked = typed.select("source_file", "source_line", "record", reason.alias("reason"), "__t")
    checked = checked.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
    checked = checked.checkpoint()
    good = checked.where(F.col("reason").isNull()).select(
        *[F.col(f"__t.{f.name}").alias(f.name) for f in schema.fields],
        "source_file",
        F.col("source_line").cast("bigint"),
    )
    bad = checked.where(F.col("reason").isNotNull()).select(
        "source_file", F.col("source_line").cast("bigint"), "reason", "record"
    )
    return good, bad


def latest_extract_rows(parsed: DataFrame, key: str = "order_item_id") -> DataFrame:
    """One record per non-NULL key (the one from the greatest file, then line);
    records with a NULL key all stay."""
    keyed = parsed.where(F.col(key).isNotNull())
    latest = F.max_by(F.struct(*[F.col(c) for c in parsed.columns]), F.struct("source_file", "source_line"))
    winners = keyed.groupBy(key).agg(latest.alias("__r")).select("__r.*")
    return winners.unionByName(parsed.where(F.col(key).isNull()))


def upsert_staging(staging: DataFrame, parsed: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Staging with the extract merged in: rows whose key the extract carries
    are replaced by the extract's latest record for that key; new keys are
    added; untouched repeats stay as they are. Extract records with a NULL key
    are added as often as staging lacks them, so merging twice changes nothing."""
    columns = staging.columns
    incoming = latest_extract_rows(parsed, key)
    kept = staging.join(incoming.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    known, unknown = (df.select(*columns).where(F.col(key).isNull()) for df in (staging, incoming))
    replaced = incoming.where(F.col(key).isNotNull()).select(*columns)
    return kept.select(*columns).unionByName(replaced).unionByName(unknown.exceptAll(known))


def change_report(staging: DataFrame, parsed: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Per staging column, what merging the extract would change, without merging it.

    An item counts as changed in a column if none of its staging rows holds
    the extract's value, NULL being a value like others, and as emptied if
    that value is NULL. ``matched_items`` and ``new_items`` are the keys on
    both sides and those only in the extract.
    """
    columns = [c for c in staging.columns if c != key]
    incoming = latest_extract_rows(parsed, key).where(F.col(key).isNotNull())
    incoming = incoming.select(F.col(key).alias("__key"), *[F.col(c).alias(f"__{c}") for c in columns])
    joined = incoming.join(staging, F.col("__key") == F.col(key), "left")

    def as_bits(flags: list[Column]) -> Column:
        """One number with a bit for each column."""
        return reduce(Column.bitwiseOR, [F.when(flag, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, flag in enumerate(flags)])

    per_item = joined.select(
        "__key", F.col(key).isNotNull().alias("matched"),
        as_bits([F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]).alias("same"),
        as_bits([F.col(f"__{c}").isNull() for c in columns]).alias("empty"),
    ).groupBy("__key").agg(F.bool_or("matched").alias("matched"), F.bit_or("same").alias("same"), F.bit_or("empty").alias("empty"))

    def counts(i: int) -> list[Column]:
        changed = F.col("matched") & (F.getbit("same", F.lit(i)) == 0)
        return [F.count_if(changed).alias(f"changed_{i}"), F.count_if(changed & (F.getbit("empty", F.lit(i)) == 1)).alias(f"emptied_{i}")]

    totals = per_item.agg(
        F.count_if("matched").alias("matched_items"), F.count_if(~F.col("matched")).alias("new_items"),
        *[c for i in range(len(columns)) for c in counts(i)],
    )
    rows = [
        F.struct(
            F.lit(name).alias("column_name"), "matched_items", "new_items",
            F.col(f"changed_{i}").alias("changed_items"), F.col(f"emptied_{i}").alias("emptied_items"),
        )
        for i, name in enumerate(columns)
    ]
    return totals.select(F.inline(F.array(*rows)))
